"""Data quality audits for source purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_valid_date, normalize_date
from tillhouse.operators.frames import join_skewed
from tillhouse.operators.sales import aggregate_by_date
from tillhouse.schemas import PURCHASE_COLUMNS


def find_unloadable_dates(purchases: DataFrame) -> DataFrame:
    """Return invalid date strings that no run loads, with their row count, revenue and normalized date, if any."""
    return aggregate_by_date(purchases.filter(~is_valid_date())).select(
        "purchase_date", normalize_date().alias("repaired_date"), "row_count", "revenue"
    )


def find_duplicate_ids(purchases: DataFrame) -> DataFrame:
    """Classify each duplicate purchase id as a ``copy`` if its rows are identical, or a ``conflict`` otherwise.

    Most ids are unique and are ruled out by scanning only the id column. The rest are aggregated in stages from
    the finest grain up, so even an id with millions of distinct rows is spread across tasks.
    """
    duplicate_ids = (
        purchases.groupBy("purchase_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return (
        join_skewed(purchases, duplicate_ids, "purchase_id", "left_semi")
        .groupBy(PURCHASE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("purchase_id", "purchase_date")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("variants"))
        .groupBy("purchase_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("variants").alias("distinct_rows"),
            F.count("*").alias("distinct_dates"),
        )
        .withColumn(
            "finding", F.when(F.col("distinct_rows") == 1, "copy").otherwise("conflict")
        )
    )
