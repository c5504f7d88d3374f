"""Structured Streaming versions of the ingest and the running aggregates.

Every job reads a raw log folder as a file stream with a declared schema and
records its progress in a checkpoint, so it can be stopped and restarted at
any point. Aggregates keep their running totals in Spark's state store; each
micro-batch's changed rows are written by ``foreachBatch`` into a log
partitioned by batch id, replacing that batch's partition when a batch is
replayed after a failure. The current table is the newest row per key.
"""
