"""Reading the source tables: Parquet by declared schema, JDBC split by key, schema checks."""
