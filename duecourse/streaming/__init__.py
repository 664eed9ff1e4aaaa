"""Structured Streaming jobs whose output is independent of arrival order, micro-batch boundaries and restarts.

No job sets a watermark, because late data must never be dropped. State therefore grows with the number of
distinct keys, and is stored in RocksDB rather than on the heap.
"""
