"""Structured Streaming jobs over the booking change log.

Each job processes the files added to ``rental_changes.parquet`` since its last run with the same
``out_dir``, and returns its stored result. With a ``trigger`` interval, it runs continuously.

Changes can arrive weeks late and must not be dropped, so there is no event-time watermark.
As a result, state grows with the log and is stored in RocksDB rather than on the heap. Most of it
is change IDs retained for deduplication, for which ``forget_after`` sets a TTL.
"""
