"""Structured Streaming jobs over arriving transactions and changes.

Sources are folders that receive Parquet files in arrival order; each file
is one micro-batch. Progress lives in checkpoint folders under the shared
folder, so a stopped or failed query restarts where it left off. Sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writers that are
idempotent when a batch is replayed.
"""
