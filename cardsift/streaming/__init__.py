"""Structured Streaming jobs. They reuse the batch operators, so streaming and batch results match.

No job sets a watermark: duplicates and corrections are handled no matter how late they arrive. State is
therefore limited to narrow keys and stored in RocksDB on the executors' disks.
"""
