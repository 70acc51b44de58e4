"""IT operations analytics on Spark: feed ingestion, reconciliation and reporting."""

__version__ = "0.1.0"
