"""Claims extracts, data quality checks and revenue reports for laboratory billing data on Spark."""

__version__ = "0.1.0"
