"""Input readers: Parquet tables and the strict JSON loaders."""
