"""Spark pipelines for marketplace sales data: order ingestion, billing reports, sign-ins and sales analytics."""

__version__ = "0.1.0"
