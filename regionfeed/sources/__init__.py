"""Input sources: paginated feeds, landed files, Parquet tables and published snapshots."""
