"""Table storage in plain Parquet folders, supporting overwrite and merge without deleting any files."""
