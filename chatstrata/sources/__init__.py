"""Input sources: batch and streaming Parquet tables, and raw SQLite archive files."""
