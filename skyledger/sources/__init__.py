"""Data sources and sinks: Parquet inputs, the store, HTTP and JDBC."""
