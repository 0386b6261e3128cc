"""Batch jobs that write tables or send messages. All are safe to rerun."""
