"""Sources and sinks: Parquet tables, CSV warehouse loads and report files."""
