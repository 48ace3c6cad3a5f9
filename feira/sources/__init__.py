"""Data I/O: explicit schemas, Parquet, CSV, JDBC, stored tables and scratch space."""
