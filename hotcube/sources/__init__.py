"""Table sources and sinks: Parquet folders, CSV files and directories, scratch space."""
