"""Sources and sinks: Parquet landing tables, CSV export files, JDBC databases."""
