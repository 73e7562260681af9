"""Structured Streaming jobs that incrementally update warehouse tables.

Each ``start_*`` function starts and returns the streaming queries for its tables. The corresponding ``run_*``
job processes all available input in a data directory and returns the output table. When rerun with the same
``target``, it resumes from its checkpoint and reads only new data.

Late-arriving rows are never dropped, so no watermark is set and keys are never evicted from the state store.
State is stored on disk in RocksDB and distributed across the shuffle partitions.
"""
