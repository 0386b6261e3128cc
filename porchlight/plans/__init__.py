"""Predefined queries and jobs over a directory of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Run
times and the campaign are keyword arguments, with defaults in :mod:`.defaults`. Plans write any
output under ``out_dir``, which defaults to a new directory in shared storage; input tables are
never modified. Send plans run in dry-run mode and deliver no messages.
"""
