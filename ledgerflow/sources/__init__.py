"""I/O for Parquet tables, the versioned store, scratch space and JDBC."""
