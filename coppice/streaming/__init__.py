"""Streaming jobs whose results are independent of batch boundaries, arrival order and restarts.

No job sets an event-time watermark, because late data must still be processed. Unbounded state
is therefore kept on disk: in RocksDB for Spark's stateful operators, and otherwise in tables.
"""
