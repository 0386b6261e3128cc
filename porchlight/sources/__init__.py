"""Readers and writers for input tables, snapshots, ledgers, logs and text exports."""
