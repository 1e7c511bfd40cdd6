"""Tillhouse: an incremental sales warehouse on Apache Spark.

Purchases are loaded by date, enriched from the product catalog, stored in a history table that supports
idempotent reloads, and aggregated into data marts.
"""

from tillhouse.sources import ParquetFolder
from tillhouse.storage import History, Warehouse

__all__ = ["History", "ParquetFolder", "Warehouse"]
