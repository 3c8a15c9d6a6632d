"""Batch jobs that write tables. Each can be rerun without creating duplicate rows."""
