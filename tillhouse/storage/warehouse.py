"""Read and write the managed tables in a catalog database.

All operations use catalog commands or DataFrame writes. The library never modifies table files directly,
and it assumes one writer per table at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.conform import conform_or_fail
from tillhouse.schemas import METADATA_COLUMNS, LOAD_DAY
from tillhouse.session import new_scratch_path

logger = logging.getLogger(__name__)

_STAGING_SUFFIX = "__next"
_BACKUP_SUFFIX = "__previous"


class TableLayoutError(RuntimeError):
    """Raised when a table's layout does not support overwriting individual partitions."""


@dataclass(frozen=True)
class Warehouse:
    """Table operations for a single catalog database."""

    spark: SparkSession
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Warehouse:
        """Open ``database``, creating it at ``location`` (or the catalog's default) if it is missing."""
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
        if location:
            spark.sql(f"{statement} LOCATION :location", args={"location": location})
        else:
            spark.sql(statement)
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, for testing jobs on copies of the data."""
        return cls.open(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return self._holder(table) is not None

    def tables(self) -> list[str]:
        """List all table names, excluding temporary views."""
        rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)}"
        ).collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def location(self, table: str) -> str:
        """Return the table's storage location."""
        return self._describe(table)["location"]

    def options(self, table: str) -> dict[str, str]:
        """Return the options the table was created with, keyed by lowercase name."""
        return {
            name.lower(): value
            for name, value in self._describe(table)
            .get("storage_properties", {})
            .items()
        }

    def read(self, table: str) -> DataFrame:
        """Read a table, dropping the metadata columns if it has the ``DayTable`` layout."""
        return self.read_days(table, None)

    def read_days(self, table: str, days: Collection[str] | None) -> DataFrame:
        """Like ``read``, but prune partitions to ``days`` if the table has the ``DayTable`` layout."""
        df = self.stored(table)
        if LOAD_DAY not in df.columns or not self.is_stored_by_day(table):
            return df
        return (
            df if days is None else df.filter(F.col(LOAD_DAY).isin(sorted(days)))
        ).drop(*METADATA_COLUMNS)

    def is_stored_by_day(self, table: str) -> bool:
        """Return whether the table exists and has the ``DayTable`` layout."""
        is_day_partitioned = self.exists(table) and self._describe(table).get(
            "partition_columns"
        ) == [LOAD_DAY]
        return is_day_partitioned and self._overwrites_dynamically(table)

    def note(self, table: str, name: str) -> str | None:
        """Return a table property written by ``set_note``, or ``None`` if it is not set."""
        return self._describe(table).get("table_properties", {}).get(name)

    def set_note(self, table: str, name: str, value: str) -> None:
        """Store a short string as a table property in the catalog."""
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({_quote_identifier(name)} = '{escaped}')"
        )

    def stored(self, table: str) -> DataFrame:
        """Read a table, including its metadata columns."""
        return self.spark.table(self._readable(table))

    def create(
        self, table: str, schema: StructType, partitioned_by: str | None = None
    ) -> None:
        """Create an empty table with nullable columns if it does not exist.

        ``partitioned_by`` adds a string partition column and enables dynamic partition overwrite.
        """
        if self._settle(table):
            return
        partition_clause = ""
        if partitioned_by:
            partition_clause = (
                f"PARTITIONED BY ({_quote_identifier(partitioned_by)} STRING)"
            )
            partition_clause += " OPTIONS (partitionOverwriteMode 'dynamic')"
        columns_ddl = schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns_ddl}) USING parquet {partition_clause}"
        )

    def create_as(self, table: str, df: DataFrame) -> None:
        """Create a table from the data and schema of ``df``. If the table exists, ``df`` is not evaluated."""
        if not self._settle(table):
            self.replace(table, df)

    def replace(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partitioned_by: str | None = None,
    ) -> None:
        """Create or replace the table with the data and schema of ``df``.

        Spark's built-in overwrite deletes the old data before computing the new data. This method writes to a
        staging table and then renames it, so a failure leaves the old table intact and ``df`` may be derived from
        the table itself. ``partitioned_by`` names a column of ``df`` to partition by, as in ``create``.
        """
        staging_table = table + _STAGING_SUFFIX
        backup_table = table + _BACKUP_SUFFIX
        table_existed = self._settle(table)
        self._drop(staging_table)
        if partitioned_by:
            self.create(staging_table, df.drop(partitioned_by).schema, partitioned_by)
        else:
            self.spark.catalog.createTable(
                self.qualified(staging_table),
                source=file_format,
                schema=df.schema.toNullable(),
                **(options or {}),
            )
        self.insert(staging_table, df)
        if table_existed:
            self._drop(backup_table)
            self._rename(table, backup_table)
        self._rename(staging_table, table)
        if table_existed:
            self._drop(backup_table)
        logger.info(
            "%s %s.%s", "Replaced" if table_existed else "Created", self.database, table
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` by column name without deduplicating, creating the table if it is missing."""
        self.create(table, df.schema)
        self.insert(table, df)

    def append_new(self, table: str, df: DataFrame, key: str) -> None:
        """Idempotently append one row for each ``key`` value that is not already in the table."""
        self.create(table, df.schema)
        # Spark writes a file even for an empty DataFrame, so a stream would otherwise add one on every batch.
        if not df.isEmpty():
            self.insert(
                table,
                df.dropDuplicates([key]).join(
                    self.read(table).select(key), key, "left_anti"
                ),
            )

    def insert(
        self, table: str, df: DataFrame, overwrite_partitions: bool = False
    ) -> None:
        """Insert ``df`` into an existing table, matching columns by name.

        With ``overwrite_partitions``, only the partitions present in ``df`` are overwritten. Their old files
        are kept until all new files have been written.
        """
        if overwrite_partitions and not self._overwrites_dynamically(table):
            raise TableLayoutError(
                f"{table} must be partitioned, with partitionOverwriteMode 'dynamic'"
            )
        name = self.qualified(table)
        conform_or_fail(df, self.spark.table(name).schema).write.insertInto(
            name, overwrite_partitions
        )
        # Micro-batches run in a cloned session, so this session needs a refresh to see their writes.
        self.spark.catalog.refreshTable(name)

    def truncate(self, table: str) -> None:
        """Truncate the table if it exists, preserving its schema."""
        if self._settle(table):
            self.spark.sql(f"TRUNCATE TABLE {self.qualified(table)}")

    def drop(self, table: str) -> None:
        """Drop the table and its data if it exists, along with any staging or backup table."""
        for name in (table + _STAGING_SUFFIX, table + _BACKUP_SUFFIX, table):
            self._drop(name)

    def partitions(self, table: str) -> list[str]:
        """List a partitioned table's partition values, using only catalog metadata."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return sorted(unquote(row.partition.partition("=")[2]) for row in rows)

    def partition_versions(self, table: str) -> dict[str, int]:
        """Return a fingerprint for each partition that has files, without reading any rows.

        The fingerprint hashes file paths. It changes on every write because Spark never modifies files or reuses names.
        """
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.location(table))
        )
        partition = F.regexp_extract("path", "=([^/]*)/[^/]*$", 1)
        return dict(
            files.groupBy(partition).agg(F.bit_xor(F.xxhash64("path"))).collect()
        )

    def recover_partitions(self, table: str) -> None:
        """Register partitions left by a write that was interrupted after committing its files.

        Otherwise their rows would stay invisible until the next append to those partitions, which would duplicate them.
        """
        self.spark.catalog.recoverPartitions(self.qualified(table))

    def drop_partitions(self, table: str, column: str, values: Iterable[str]) -> None:
        """Drop partitions and their data, ignoring values with no matching partition."""
        requested_values = set(values)
        existing_values = (
            sorted(requested_values.intersection(self.partitions(table)))
            if requested_values
            else []
        )
        if existing_values:
            specs = ", ".join(
                f"PARTITION ({_quote_identifier(column)} = ?)" for _ in existing_values
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {specs}",
                args=existing_values,
            )
            logger.info(
                "Dropped %s from %s.%s",
                ", ".join(existing_values),
                self.database,
                table,
            )

    def _overwrites_dynamically(self, table: str) -> bool:
        """Return whether dynamic partition overwrite is enabled on the table.

        Without this table option, an overwrite deletes every partition. Setting it as a write option has no effect.
        """
        return (
            self.options(table).get("partitionoverwritemode", "").lower() == "dynamic"
        )

    def _describe(self, table: str) -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._readable(table)} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def _holder(self, table: str) -> str | None:
        """Resolve the table's current catalog name, which is its backup name between the two renames in ``replace``."""
        return next(
            (
                name
                for name in (table, table + _BACKUP_SUFFIX)
                if self._in_catalog(name)
            ),
            None,
        )

    def _readable(self, table: str) -> str:
        resolved_name = self._holder(table)
        if resolved_name is None:
            raise LookupError(f"There is no table {table} in {self.database}")
        return self.qualified(resolved_name)

    def _settle(self, table: str) -> bool:
        """Roll back a ``replace`` that was interrupted between its renames, and return whether the table exists.

        Only the table's writer may call this. A reader cannot tell an interrupted replace from one in progress.
        """
        resolved_name = self._holder(table)
        if resolved_name not in (table, None):
            self._rename(resolved_name, table)
        return resolved_name is not None

    def _in_catalog(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )

    def _drop(self, table: str) -> None:
        if self._in_catalog(table):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return f"`{name}`"
