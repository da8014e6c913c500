"""Structured Streaming jobs that update tables as results, rankings and requests arrive.

Data can arrive weeks late and must not be dropped, so no job sets a watermark. State has a fixed
size per key and is stored in RocksDB or in the job's own tables, not on the heap.
"""
