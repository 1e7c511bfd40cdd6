"""Source and sink protocols, and typed read helpers that work with any source."""

from collections.abc import Mapping, Sequence
from string import Formatter
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_valid_date, normalize_date
from tillhouse.operators.conform import conform_or_fail
from tillhouse.operators.frames import with_column_no_pushdown
from tillhouse.operators.sales import filter_by_dates
from tillhouse.schemas import (
    PRODUCT_SCHEMA,
    PRODUCTS,
    PURCHASE_CHANGES,
    PURCHASE_SCHEMA,
    PURCHASES,
)


class Source(Protocol):
    """Interface for reading tables by name, implemented by ``ParquetFolder``, ``Database`` and ``Warehouse``."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read a table lazily, so that filters and projections can be pushed down."""


class Sink(Protocol):
    """Interface for writing tables by name, implemented by ``Database`` and ``Warehouse``."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating it if it does not exist."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``."""


class RepairedDates:
    """A source wrapper that normalizes non-standard purchase dates, so that jobs load those rows too.

    Date filters can no longer be pushed down, so every read scans all purchases. Use it for all of a warehouse's
    jobs or for none: a job without it treats the recovered rows as deleted from the source.
    """

    def __init__(self, source: Source):
        self.spark = source.spark
        self._source = source

    def read(self, table: str) -> DataFrame:
        """Read a table, normalizing purchase dates. Unparseable dates are left unchanged."""
        df = self._source.read(table)
        if table not in (PURCHASES, PURCHASE_CHANGES):
            return df
        normalized_date = F.coalesce(
            F.when(~is_valid_date(), normalize_date()), "purchase_date"
        )
        return with_column_no_pushdown(df, "purchase_date", normalized_date)


def read_products(source: Source) -> DataFrame:
    """Read the current product catalog, conformed to the warehouse schema."""
    return conform_or_fail(source.read(PRODUCTS), PRODUCT_SCHEMA)


def read_purchases(source: Source, days: Sequence[str] | None = None) -> DataFrame:
    """Read the purchases for ``days`` (all by default), conformed to the warehouse schema."""
    return conform_or_fail(
        source.read(PURCHASES) if days is None else read_raw_purchases(source, days),
        PURCHASE_SCHEMA,
    )


def read_raw_purchases(source: Source, days: Sequence[str]) -> DataFrame:
    """Read the purchases for ``days`` without casting, pushing the filter down via ``read_days`` if supported."""
    read_days = getattr(source, "read_days", None)
    return filter_by_dates(
        read_days(PURCHASES, days) if read_days else source.read(PURCHASES), days
    )


def query_source(
    source: Source, query: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL against a source. ``{table}`` refers to a source table and ``:name`` to a key in ``params``.

    Parameters are bound after parsing, which prevents SQL injection. Spark pushes filters and projections down
    to the source.
    """
    tables = {
        name: source.read(name) for _, name, _, _ in Formatter().parse(query) if name
    }
    return source.spark.sql(query, args=dict(params or {}), **tables)
