"""Incremental ingestion with Structured Streaming.

Landed files are read as a file stream with an explicit schema and processed
with ``foreachBatch``.  Row-based windows are not allowed on a streaming
DataFrame, so each micro-batch runs the batch operators against the stored
tables as they stand; the stored tables are the only state.
"""
