"""Readers and writers: Parquet tables, arriving CSV lines, JDBC and stores."""
