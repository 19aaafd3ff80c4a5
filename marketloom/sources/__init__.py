"""Data I/O: source schemas, Parquet tables, raw text file ingestion and versioned output tables."""
