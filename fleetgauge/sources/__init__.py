"""Data sources and sinks: landed files, Parquet tables and the serving database."""
