"""Raw data readers and table writers for Parquet, CSV and JDBC."""
