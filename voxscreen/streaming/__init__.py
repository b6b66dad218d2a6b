"""Structured Streaming jobs over landing folders of Parquet files."""
