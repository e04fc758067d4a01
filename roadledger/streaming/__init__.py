"""Streaming jobs that update tables incrementally as records arrive.

Records can arrive months late and must still be counted, so no job uses a watermark. Per-key state
is kept small and stored in RocksDB rather than on the heap.
"""
