"""Structured Streaming jobs over landed payload files.

Each job reads a folder of landed Parquet files as a file stream and handles
every micro-batch with ``foreachBatch``, reusing the batch loaders.  Progress
is checkpointed, and every batch step is idempotent (anti joins on stored
keys, upserts by id), so a replayed batch after a restart adds nothing twice.
No watermark is set: late payloads are accepted however late they land.
"""
