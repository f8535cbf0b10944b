"""Structured Streaming jobs that update tables incrementally as files arrive.

Results are independent of batch boundaries, arrival order and restarts. Late data is never dropped, so there
are no watermarks and state grows with the data; `start_session` therefore uses the RocksDB state store.
"""
