"""Data I/O: table schemas, Parquet stores, CSV files and incrementally written tables."""
