"""Data sources and sinks: Parquet directories, SQL databases and CSV files."""

from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.stores import RepairedDates, Sink, Source

__all__ = ["ParquetFolder", "RepairedDates", "Sink", "Source"]
