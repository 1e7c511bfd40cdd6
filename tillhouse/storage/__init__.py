"""Warehouse storage: managed Parquet tables in the Spark catalog and safe write operations on them."""

from tillhouse.storage.day_table import DayTable
from tillhouse.storage.history import History
from tillhouse.storage.warehouse import Warehouse

__all__ = ["DayTable", "History", "Warehouse"]
