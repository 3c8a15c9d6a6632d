"""I/O for Parquet tables, topics, replays and the shared scratch directory."""
