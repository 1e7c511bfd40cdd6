"""Tests that corrections and table maintenance modify only the affected day partitions."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.shop import (
    INJECTED_FAULT_MESSAGE,
    FIRST,
    inject_task_failure,
    files_by_day,
)
from tillhouse.functions.dates import InvalidDateError
from tillhouse.plans import upkeep
from tillhouse.storage import DayTable


@pytest.mark.parametrize("job", [upkeep.delete_day, upkeep.archive_before])
def test_invalid_date_raises_before_any_write(warehouse, job):
    with pytest.raises(InvalidDateError):
        job(warehouse, "undated")
    assert warehouse.tables() == []


@pytest.fixture
def fragmented(spark, warehouse) -> DayTable:
    """Return a table with one day partition of 6,000 identical rows split across twelve files."""
    columns = F.lit(FIRST).alias("purchase_date"), F.lit(1).alias("total_revenue")
    df = spark.range(6_000, numPartitions=12).select(*columns)
    table = DayTable(warehouse, "t", df.schema)
    table.overwrite(df)
    return table


def test_compaction_splits_large_partition_evenly_by_target_file_size(fragmented):
    old_file_bytes = fragmented.stored().select("_metadata.file_size").first()[0]
    assert_rows_equal(
        upkeep.compact(fragmented, 4 * old_file_bytes), [(FIRST, 6_000, 6_000, 12, 3)]
    )
    rows_per_file = collect_rows(
        fragmented.stored().groupBy("_metadata.file_name").count()
    )
    assert all(1_700 < row_count < 2_300 for _, row_count in rows_per_file)


def test_compaction_does_not_increase_file_count_per_malformed_date(spark, warehouse):
    malformed_date = F.concat(F.lit("day "), F.spark_partition_id().cast("string"))
    df = spark.range(1_200, numPartitions=12).select(
        malformed_date.alias("purchase_date"), F.col("id").alias("total_revenue")
    )
    table = DayTable(warehouse, "t", df.schema)
    table.overwrite(df)

    report = upkeep.compact(
        table, 4 * table.stored().select("_metadata.file_size").first()[0]
    )
    assert_rows_equal(
        report.select("row_count", "files_before", "files_after"), [(100, 1, 1)] * 12
    )
    assert len(files_by_day(warehouse, "t")["undated"]) <= 4


def test_failed_compaction_preserves_all_rows(fragmented, monkeypatch):
    rewrite = fragmented.rewrite
    monkeypatch.setattr(
        fragmented,
        "rewrite",
        lambda df, lay_out: rewrite(inject_task_failure(df, "total_revenue"), lay_out),
    )
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        upkeep.compact(fragmented)
    assert fragmented.read().count() == 6_000
