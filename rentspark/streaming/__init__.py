"""Structured Streaming jobs that process files as they arrive in the input tables.

Each job has two entry points. `start_*` accepts any trigger and returns the running query. `stream_*` processes all
available data, stops, and returns the result so far. Given the same `output_dir`, both resume from the checkpoint.

Rows can arrive weeks late and must not be dropped, so no job uses a watermark. State is stored in RocksDB, or in
tables where each micro-batch reads and rewrites only the affected partitions.
"""
