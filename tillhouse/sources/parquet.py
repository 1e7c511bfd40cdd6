"""A source backed by a directory of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class ParquetFolder:
    """A directory with one ``<table>.parquet`` file or subdirectory per table.

    Schemas are inferred from the files by default, so loads reject tables whose columns have changed. Setting
    ``declared_schemas`` skips schema inference, but columns missing from the files are then read as null.
    """

    spark: SparkSession
    path: str
    declared_schemas: bool = False

    def read(self, table: str) -> DataFrame:
        """Scan a table."""
        reader = self.spark.read
        if self.declared_schemas and table in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[table])
        return reader.parquet(f"{self.path}/{table}.parquet")
