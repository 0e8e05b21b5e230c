"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes all available data, stops, and returns its table. When rerun with the same
``output_dir``, it resumes from its checkpoint and reads only new files. No job sets a watermark:
late rows are never dropped, so state is retained indefinitely, on disk in RocksDB.
"""
