"""Structured Streaming jobs: incremental ingestion and continuous refresh.

Every job reads a Parquet folder as a stream and writes with ``foreachBatch``
into a sink partitioned by batch id.  A batch that Spark replays after a
failure overwrites exactly its own partitions (dynamic partition overwrite),
so replays are idempotent; the checkpoint records progress, so a restart
neither loses nor repeats batches.
"""
