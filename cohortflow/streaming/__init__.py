"""Structured Streaming jobs over arriving activity and snapshot rows.

Every job reads a folder of arriving Parquet files as a stream with the
table's declared schema, keeps its progress in a checkpoint folder, and
writes what each micro-batch produces into a log folder under
``batch_id=N``. A replayed batch after a restart rewrites its own folder, so
nothing is lost or counted twice. The result table is resolved from the log
(latest value per key, or the sum of deltas) and published as a catalog
table.
"""
