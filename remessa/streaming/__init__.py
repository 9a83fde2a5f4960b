"""Continuous versions of the daily jobs on Structured Streaming.

Each job reads a stream, keeps its progress in a checkpoint folder and writes
with an exactly-once sink: Spark's file sink, or ``foreachBatch`` writes that
replace the batch's own output when a batch is replayed after a restart.
"""
