"""Data sources for the billing tables: Parquet folders, databases, snapshots and CSV files."""
