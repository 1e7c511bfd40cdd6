"""Sales history: enriched purchases partitioned by day, with an archive table and cached daily summaries."""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.functions.dates import shift_day
from tillhouse.schemas import (
    ARCHIVE,
    METADATA_COLUMNS,
    HISTORY,
    LOAD_CHANGE_ID,
    LOAD_DAY,
    SALE_SCHEMA,
)
from tillhouse.storage.day_table import DayTable
from tillhouse.storage.layout import rows_per_day, with_load_day
from tillhouse.storage.warehouse import Warehouse

_SUMMARY_TABLE_PREFIX = f"{HISTORY}_by_day_"
_ARCHIVE_CUTOFF_KEY = "archived_before"
_REPLACED_CHANGES_TABLE = "log_replaced_changes"

# Streamed rows store the ID of their source change. The column is null for batch-loaded rows.
_STORED_SCHEMA = StructType(
    [*SALE_SCHEMA.fields, StructField(LOAD_CHANGE_ID, LongType())]
)


class History:
    """All loaded sales, across the live and archive tables. Two invariants hold even if a job is interrupted:

    * A day is read from the ``live`` table if present, otherwise from the archive, so a partition that exists
      in both during a move is not double-counted.
    * A day's summaries are invalidated before its rows change, so a cached summary is never stale.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.live = DayTable(warehouse, HISTORY, _STORED_SCHEMA)

    def archive(self) -> DayTable:
        """Return the archive table, creating it on first use."""
        return DayTable(self.warehouse, ARCHIVE, _STORED_SCHEMA)

    def days(self) -> list[str]:
        """List the live and archived days that have rows. May include ``undated``."""
        return sorted({*self.live.days(), *self._archived_days()})

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read live and archived sales for ``days`` (all days by default)."""
        return self.stored(days).drop(*METADATA_COLUMNS)

    def stored(self, days: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include the metadata columns."""
        archived_days = self._archived_days()
        if days is not None:
            archived_days &= set(days)
        live_df = self.live.stored(days)
        return (
            live_df.unionByName(self.archive().stored(archived_days))
            if archived_days
            else live_df
        )

    def append(
        self, sales: DataFrame, row_counts: Mapping[str, int] | None = None
    ) -> None:
        """Append ``sales`` without deduplicating. Rows for archived dates are routed to the archive."""
        self.recover()
        row_counts = rows_per_day(sales) if row_counts is None else row_counts
        _invalidate_summaries(self.warehouse, row_counts)
        for table, df, days in self._by_table(sales, row_counts):
            table.append(df, {day: row_counts[day] for day in days})

    def replace_days(
        self,
        sales: DataFrame,
        days: Collection[str],
        row_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the live or archived partitions for ``days`` with ``sales``. A failed write keeps the old rows."""
        self.recover()
        row_counts = rows_per_day(sales) if row_counts is None else row_counts
        _invalidate_summaries(self.warehouse, days)
        self._remember_streamed(days)
        for table, df, table_days in self._by_table(sales, {*days, *row_counts}):
            table.replace_days(
                df,
                table_days.intersection(days),
                {day: row_counts.get(day, 0) for day in table_days},
            )
            if table is self.live:
                self._drop_from_archive(table_days.intersection(days))

    def replace(self, sales: DataFrame) -> None:
        """Overwrite the entire history, including undated rows, with ``sales``."""
        self.recover()
        row_counts = rows_per_day(sales)
        self.replace_days(sales, {*row_counts, *self.days()}, row_counts)

    def rewrite_days(
        self, days: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite live ``days`` using ``transform``, which must not move rows between days or leave a day empty.

        The result is written without repartitioning, so rows are shuffled only if ``transform`` shuffles them.
        """
        if days:
            self.recover()
            _invalidate_summaries(self.warehouse, days)
            self.live.rewrite(transform(self.live.stored(days)))

    def delete_days(self, days: Collection[str]) -> None:
        """Drop the partitions for ``days`` without reading or writing any sales rows."""
        self.recover()
        _invalidate_summaries(self.warehouse, days)
        self._drop_from_archive(days)
        self.live.drop_days(days)

    def archive_before(self, cutoff: str) -> None:
        """Move dates before ``cutoff`` to the archive, and route future writes for those dates there.

        Partitions are dropped from the live table only after they have been written to the archive.
        """
        self.recover()
        self.warehouse.set_note(
            self.archive().name, _ARCHIVE_CUTOFF_KEY, max(cutoff, self._cutoff())
        )
        self._archive_old_days()

    def recover(self) -> None:
        """Complete any interrupted rewrite and move externally inserted rows into their date partitions.

        Every write calls this first. Readers must not, since they cannot tell a killed job from a running one.
        """
        self.live.finish_rewrite()
        if (misplaced_df := self.live.strays()) is not None:
            days = rows_per_day(misplaced_df)
            _invalidate_summaries(self.warehouse, days)
            self._reopen(days)
            self.live.refile()

    @contextmanager
    def outside_writes(self, day: str) -> Iterator[None]:
        """Allow external writes to the history, such as user SQL, and invalidate summaries for the modified days.

        If ``day`` is archived, it is restored to the live table for the duration of the context, so overwriting it
        there does not create duplicates.
        """

        def get_versions() -> set[tuple[str, int]]:
            tables = filter(self.warehouse.exists, (HISTORY, ARCHIVE))
            return {
                version
                for table in tables
                for version in self.warehouse.partition_versions(table).items()
            }

        self.recover()
        self._reopen([day])
        old_versions = get_versions() if _list_summary_tables(self.warehouse) else None
        try:
            yield
        finally:
            if old_versions is not None:
                _invalidate_summaries(
                    self.warehouse,
                    {changed_day for changed_day, _ in old_versions ^ get_versions()},
                )
            self._archive_old_days()

    def streamed_changes(self, days: Collection[str]) -> DataFrame:
        """Return the ``load_change_id`` of rows streamed into ``days``, including rows since overwritten by a load."""
        current_ids_df = self.stored(days).select(LOAD_CHANGE_ID)
        return current_ids_df.union(
            self._replaced_changes().stored(days).select(LOAD_CHANGE_ID)
        )

    def summary(
        self, name: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return a cached daily summary, refreshed incrementally by reading only the missing days.

        ``aggregate`` reduces stored rows to a few rows per day and must include ``load_day`` in its grouping columns.
        """
        self.recover()
        table = _SUMMARY_TABLE_PREFIX + name
        days = set(self.days())
        if not self.warehouse.exists(table):
            self.warehouse.replace(table, aggregate(self.stored()))
            return self.warehouse.stored(table)
        cached_df = self.warehouse.stored(table)
        cached_days = {
            day for (day,) in cached_df.select(LOAD_DAY).distinct().collect()
        }
        if cached_days != days:
            valid_df = cached_df.filter(
                ~F.col(LOAD_DAY).isin(sorted(cached_days - days))
            )
            self.warehouse.replace(
                table, valid_df.unionByName(aggregate(self.stored(days - cached_days)))
            )
        return self.warehouse.stored(table)

    def _by_table(
        self, sales: DataFrame, days: Collection[str]
    ) -> list[tuple[DayTable, DataFrame, set[str]]]:
        """Split ``sales`` and ``days`` by target table, returning ``(table, df, days)`` tuples."""
        cutoff = self._cutoff()
        old_days = {day for day in days if day < cutoff}
        if not old_days or not (old_days := old_days.difference(self.live.days())):
            return [(self.live, sales, set(days))]
        df = with_load_day(sales)
        is_old = F.col(LOAD_DAY).isin(sorted(old_days))
        return [
            (self.live, df.filter(~is_old), set(days) - old_days),
            (self.archive(), df.filter(is_old), old_days),
        ]

    def _cutoff(self) -> str:
        """Return the cutoff date. Earlier dates belong in the archive."""
        if not self.warehouse.exists(ARCHIVE):
            return ""
        inferred_cutoffs = (shift_day(day, 1) for day in self.archive().days()[-1:])
        return max(
            [self.warehouse.note(ARCHIVE, _ARCHIVE_CUTOFF_KEY) or "", *inferred_cutoffs]
        )

    def _archive_old_days(self) -> None:
        if cutoff := self._cutoff():
            _move_partitions(
                [day for day in self.live.days() if day < cutoff],
                self.live,
                self.archive(),
            )

    def _reopen(self, days: Collection[str]) -> None:
        if archived_days := self._archived_days().intersection(days):
            _move_partitions(archived_days, self.archive(), self.live)

    def _archived_days(self) -> set[str]:
        if not self.warehouse.exists(ARCHIVE):
            return set()
        return set(self.archive().days()).difference(self.live.days())

    def _drop_from_archive(self, days: Collection[str]) -> None:
        if self.warehouse.exists(ARCHIVE):
            self.archive().drop_days(days)

    def _replaced_changes(self) -> DayTable:
        return DayTable(
            self.warehouse,
            _REPLACED_CHANGES_TABLE,
            StructType([_STORED_SCHEMA[LOAD_CHANGE_ID]]),
        )

    def _remember_streamed(self, days: Collection[str]) -> None:
        """Log the change IDs of rows about to be overwritten. The log table exists once a stream has run."""
        if self.warehouse.exists(_REPLACED_CHANGES_TABLE):
            streamed_df = (
                self.stored(days)
                .select(LOAD_CHANGE_ID, LOAD_DAY)
                .filter(F.col(LOAD_CHANGE_ID).isNotNull())
            )
            self._replaced_changes().append(streamed_df)


def _invalidate_summaries(warehouse: Warehouse, days: Collection[str]) -> None:
    for table in _list_summary_tables(warehouse) if days else ():
        warehouse.replace(
            table, warehouse.stored(table).filter(~F.col(LOAD_DAY).isin(sorted(days)))
        )


def _list_summary_tables(warehouse: Warehouse) -> list[str]:
    """List the summary tables, stripping any staging or backup suffix left by an interrupted replace."""
    names = {
        table.partition("__")[0]
        for table in warehouse.tables()
        if table.startswith(_SUMMARY_TABLE_PREFIX)
    }
    return sorted(filter(warehouse.exists, names))


def _move_partitions(days: Collection[str], source: DayTable, target: DayTable) -> None:
    if days:
        target.overwrite(source.stored(days))
        source.drop_days(days)
