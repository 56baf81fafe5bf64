"""Output sinks: scratch tables, published Parquet tables and CSV files."""
