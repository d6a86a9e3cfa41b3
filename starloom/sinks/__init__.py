"""Data sinks: Parquet tables, the key registry, the Spark catalog and JDBC databases."""
