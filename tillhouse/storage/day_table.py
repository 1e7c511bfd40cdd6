"""A table partitioned by day, so that updating one date only rewrites that partition."""

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import UNDATED, is_date_key
from tillhouse.schemas import METADATA_COLUMNS, LOAD_DAY
from tillhouse.storage.layout import rows_per_day, repartition_by_day, with_load_day
from tillhouse.storage.warehouse import TableLayoutError, Warehouse

logger = logging.getLogger(__name__)


class DayTable:
    """A warehouse table partitioned by ``load_day``. It is created on first use.

    The partition key is a separate column, derived from ``purchase_date`` unless the input already has it. This
    preserves the raw date string (partition values cannot distinguish an empty string from null) and routes all
    malformed dates to a single ``undated`` partition. The partition count is therefore bounded by the number of
    calendar days, so lists of days are safe to collect to the driver.

    Writes count rows per day to plan the file layout. Callers that can compute ``row_counts`` more cheaply, for
    example before a join, can pass them in. The counts may be approximate.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        self.warehouse = warehouse
        self.name = name
        self._pending = f"{name}__pending"
        warehouse.create(name, schema, partitioned_by=LOAD_DAY)

    @classmethod
    def existing(cls, warehouse: Warehouse, name: str) -> "DayTable":
        """Open an existing day-partitioned table."""
        if not warehouse.is_stored_by_day(name):
            raise TableLayoutError(f"{name} is not a table that is stored by day")
        return cls(warehouse, name, warehouse.stored(name).drop(LOAD_DAY).schema)

    def days(self) -> list[str]:
        """List the day partitions from the catalog, without scanning any data."""
        return list(filter(_is_day_partition, self.warehouse.partitions(self.name)))

    def strays(self) -> DataFrame | None:
        """Return any rows that external writers left in invalid partitions, with ``load_day`` recomputed."""
        if all(map(_is_day_partition, self.warehouse.partitions(self.name))):
            return None
        is_misplaced = F.col(LOAD_DAY).isNull() | ~F.col(LOAD_DAY).isin(self.days())
        return with_load_day(self.stored().filter(is_misplaced).drop(LOAD_DAY))

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the rows for ``days`` (all by default). Other partitions are pruned."""
        return self.stored(days).drop(*METADATA_COLUMNS)

    def stored(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the same rows as ``read``, including metadata columns."""
        df = self.warehouse.stored(self.name)
        return df if days is None else df.filter(F.col(LOAD_DAY).isin(sorted(days)))

    def append(
        self, df: DataFrame, row_counts: Mapping[str, int] | None = None
    ) -> None:
        """Append ``df`` without modifying existing files."""
        self.finish_rewrite()
        self._insert(
            repartition_by_day(
                df, rows_per_day(df) if row_counts is None else row_counts
            ),
            overwrite=False,
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the days that occur in ``rows``, which come from elsewhere and can be had again after a failure.

        The rows are not regrouped: every task writes one file for each day that it holds.
        """
        self.finish_rewrite()
        self._insert(df, overwrite=True)

    def rewrite(
        self,
        df: DataFrame,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, where ``df`` is derived from this table.

        Spark deletes a partition's old files before moving the new ones in, so a crash in between would lose data.
        The rows are therefore staged in a pending table, from which ``finish_rewrite`` can retry the write.
        ``repartition_fn`` repartitions them for writing and may use extra columns of ``df`` to do so.
        """
        self.finish_rewrite()
        if self.strays() is not None:
            raise TableLayoutError(
                f"{self.name} has rows under no day, which must be refiled first"
            )
        self.warehouse.replace(self._pending, with_load_day(df))
        self.finish_rewrite(repartition_fn)

    def refile(self) -> None:
        """Move rows from invalid partitions to the correct ones, via the pending table to avoid loss or duplicates."""
        self.finish_rewrite()
        if (misplaced_df := self.strays()) is not None:
            row_counts = rows_per_day(misplaced_df)
            self.warehouse.replace(
                self._pending,
                self.stored(row_counts).unionByName(
                    repartition_by_day(misplaced_df, row_counts)
                ),
            )
            self.finish_rewrite()

    def finish_rewrite(
        self, repartition_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Publish any pending rows. Every write calls this first, and jobs must call it before planning a write."""
        if not self.warehouse.exists(self._pending):
            return
        pending_df = self.warehouse.stored(self._pending)
        self._insert(
            (repartition_fn(pending_df) if repartition_fn else pending_df).select(
                self.stored().columns
            ),
            overwrite=True,
        )
        invalid_partitions = (
            partition
            for partition in self.warehouse.partitions(self.name)
            if not _is_day_partition(partition)
        )
        self.warehouse.drop_partitions(self.name, LOAD_DAY, invalid_partitions)
        self.warehouse.drop(self._pending)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[str],
        row_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Replace the partitions for ``days`` with ``df``. Days with no rows in ``df`` are dropped.

        ``row_counts`` must be positive for exactly the days that have rows. The other days are dropped last, so a
        failed write leaves the table unchanged.
        """
        nonzero_counts = {
            day: count
            for day, count in (
                rows_per_day(df) if row_counts is None else row_counts
            ).items()
            if count
        }
        if unexpected_days := sorted(set(nonzero_counts).difference(days)):
            raise ValueError(
                f"Rows for {self.name} fall on days that were not asked for: {unexpected_days}"
            )
        logger.info(
            "Replacing %d day(s) of %s with about %d rows",
            len(days),
            self.name,
            sum(nonzero_counts.values()),
        )
        if nonzero_counts:
            self.overwrite(
                repartition_by_day(df, nonzero_counts)
                if len(nonzero_counts) > 1
                else df
            )
        self.drop_days(set(days).difference(nonzero_counts))

    def drop_days(self, days: Collection[str]) -> None:
        """Drop the partitions for ``days``, ignoring any that do not exist."""
        if days:
            self.finish_rewrite()
            self.warehouse.drop_partitions(self.name, LOAD_DAY, days)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        """Insert ``df``, filling missing metadata columns with nulls."""
        df = with_load_day(df)
        missing_columns = set(METADATA_COLUMNS).difference(df.columns)
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.stored().schema
            if field.name in missing_columns
        }
        self.warehouse.insert(
            self.name, df.withColumns(null_columns), overwrite_partitions=overwrite
        )


def _is_day_partition(partition: str) -> bool:
    return partition == UNDATED or is_date_key(partition)
