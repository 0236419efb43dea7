"""Output sinks: Parquet tables, snapshot files and key-value stores."""
