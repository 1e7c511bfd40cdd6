"""Validate warehouse tables against their expected contents, and source rows against data quality rules."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.operators.compare import diff_rows, diff_summary
from tillhouse.operators.frames import union_all
from tillhouse.operators.sales import category_totals, enrich
from tillhouse.plans.daily import run_day
from tillhouse.quality.rules import build_rule_report, with_failed_rules
from tillhouse.schemas import CATEGORY_MART, HISTORY, STAGED_PRODUCTS, STAGED_PURCHASES
from tillhouse.session import materialize
from tillhouse.sources.csv_export import read_export
from tillhouse.sources.stores import Source, read_products, read_purchases
from tillhouse.storage import History, Warehouse

VALIDATED_PURCHASES = "screened_purchases"

_COUNT_COLUMNS = ("row_count", "expected_count", "missing_rows", "unexpected_rows")


def validate_run(
    source: Source, warehouse: Warehouse, run_date: str | date
) -> DataFrame:
    """Run the daily job and compare four tables with their expected contents, ``before`` and ``after`` the run.

    The staged purchases, staged products, category mart and full history are compared row by row on all columns.
    Other dates in the history must not change, so they are snapshotted to scratch storage first. That cost makes this
    check better suited to releases and migrations than to nightly runs.

    Errors from the run propagate. Mismatched column names or types raise ``SchemaMismatchError``.
    """
    day = date_key(run_date)
    history = History(warehouse)
    history.recover()
    # Materialize to avoid recomputing the source filter, join and aggregation for every comparison.
    purchases = materialize(read_purchases(source, [day]))
    products = read_products(source)
    sales = materialize(enrich(purchases, products))
    other_days_snapshot = materialize(_read_other_days(history, day))
    all_revenue = union_all(
        df.select("product_category", "total_revenue")
        for df in (sales, other_days_snapshot)
    )
    mart = materialize(category_totals(all_revenue))
    expected = {
        STAGED_PURCHASES: purchases,
        STAGED_PRODUCTS: products,
        CATEGORY_MART: mart,
    }

    def read_or_empty(table: str) -> DataFrame:
        return (
            warehouse.read(table)
            if warehouse.exists(table)
            else expected[table].limit(0)
        )

    def compare(phase: str) -> DataFrame:
        summaries = [
            *(
                (table, diff_summary(read_or_empty(table), df))
                for table, df in expected.items()
            ),
            (HISTORY, diff_summary(history.read([day]), sales)),
        ]
        return union_all(
            _label_summary(summary, table, phase) for table, summary in summaries
        )

    before = materialize(compare("before"))
    run_day(source, warehouse, day)
    other_days_after = materialize(
        diff_summary(_read_other_days(history, day), other_days_snapshot)
    )
    # Before the run, the other dates matched their snapshot by definition, so reuse the count from the diff above.
    other_days_before = other_days_after.selectExpr(
        "expected_count AS row_count",
        "expected_count",
        "0L AS missing_rows",
        "0L AS unexpected_rows",
        "true AS ok",
    )
    parts = (
        before,
        _label_summary(other_days_before, HISTORY, "before"),
        compare("after"),
        _label_summary(other_days_after, HISTORY, "after"),
    )
    return materialize(
        union_all(parts)
        .groupBy("phase", "table_name")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.bool_and("ok").alias("ok")
        )
    )


def compare_with_csv(warehouse: Warehouse, table: str, expected_path: str) -> DataFrame:
    """Return the ``diff_rows`` between a table and its expected contents in exported or handwritten CSV files."""
    actual = warehouse.read(table)
    return materialize(
        diff_rows(actual, read_export(warehouse.spark, expected_path, actual.schema))
    )


def validate_source_purchases(source: Source, warehouse: Warehouse) -> DataFrame:
    """Split source purchases into clean and quarantined rows, and return the failure count per rule.

    Both sets are partitions of one table, so each row is validated and written only once.
    """
    validated = with_failed_rules(read_purchases(source), read_products(source))
    status = F.when(F.size("failed_rules") == 0, "clean").otherwise("quarantined")
    warehouse.create(VALIDATED_PURCHASES, validated.schema, partitioned_by="verdict")
    old_versions = warehouse.partition_versions(VALIDATED_PURCHASES)
    warehouse.insert(
        VALIDATED_PURCHASES,
        validated.withColumn("verdict", status),
        overwrite_partitions=True,
    )
    new_versions = warehouse.partition_versions(VALIDATED_PURCHASES)
    stale_partitions = [
        partition
        for partition, version in old_versions.items()
        if new_versions[partition] == version
    ]
    warehouse.drop_partitions(VALIDATED_PURCHASES, "verdict", stale_partitions)
    return build_rule_report(warehouse.read(VALIDATED_PURCHASES))


def read_valid_purchases(warehouse: Warehouse) -> DataFrame:
    """Read the purchases that passed every rule in the latest validation."""
    return (
        warehouse.read(VALIDATED_PURCHASES)
        .filter("verdict = 'clean'")
        .drop("verdict", "failed_rules")
    )


def read_quarantined_purchases(warehouse: Warehouse) -> DataFrame:
    """Read the purchases that failed the latest validation, with their ``failed_rules``."""
    return (
        warehouse.read(VALIDATED_PURCHASES)
        .filter("verdict = 'quarantined'")
        .drop("verdict")
    )


def _read_other_days(history: History, day: str) -> DataFrame:
    return history.read(set(history.days()) - {day})


def _label_summary(summary: DataFrame, table: str, phase: str) -> DataFrame:
    return summary.withColumns({"phase": F.lit(phase), "table_name": F.lit(table)})
