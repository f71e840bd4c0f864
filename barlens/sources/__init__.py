"""Sources and sinks: Parquet tables, headed bar CSV files, Parquet and CSV writers."""
