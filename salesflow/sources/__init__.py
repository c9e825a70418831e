"""Sources: Parquet, JSON, CSV and JDBC scans, file listings and the dimension loader."""
