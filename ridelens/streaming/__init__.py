"""Streaming and incremental jobs over the arriving booking export.

Each job reads raw lines as they land (a file stream over Parquet files),
cleans them with the batch cleaning expressions, keeps its state in Spark's
checkpointed state store or in committed tables, and writes every
micro-batch idempotently (a replayed batch overwrites its own output), so a
restart after a lost executor or driver resumes without loss or repeats.
"""
