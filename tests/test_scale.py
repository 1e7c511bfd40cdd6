"""Tests for the query plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.plans import get_final_plan, get_physical_plan
from tests.shop import FIRST
from tillhouse import session
from tillhouse.operators.frames import join_skewed
from tillhouse.operators.sales import enrich
from tillhouse.quality.catalog import find_unknown_products
from tillhouse.quality.purchases import find_duplicate_ids
from tillhouse.quality.rules import with_failed_rules
from tillhouse.queries import analytics, basics, files, quality
from tillhouse.schemas import PRODUCTS, PURCHASE_SCHEMA, PURCHASES_CSV
from tillhouse.sources import ParquetFolder
from tillhouse.sources.csv_lines import get_loaded_records, parse_lines


def test_run_date_filter_is_pushed_down_to_source_scan(spark, small_dir):
    plan = get_physical_plan(basics.filter_by_date(spark, small_dir))
    assert (
        f"GreaterThanOrEqual(purchase_date,{FIRST}), LessThanOrEqual(purchase_date,{FIRST})"
        in plan
    )


def test_top_products_per_category_applies_partial_limit_before_shuffle(
    spark, small_dir
):
    assert "row_number(), 10, Partial" in get_physical_plan(
        analytics.top_products_per_category(spark, small_dir)
    )


def test_csv_line_is_split_once(spark, small_dir):
    lines = ParquetFolder(spark, small_dir).read(PURCHASES_CSV)
    assert (
        get_physical_plan(
            get_loaded_records(parse_lines(lines, PURCHASE_SCHEMA))
        ).count("regexp_extract_all")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        basics.enrich_left_join,
        basics.revenue_by_category,
        files.csv_infer_types,
        quality.table_diff,
        quality.reconcile_history_by_date,
        quality.daily_volume_outliers,
        quality.unknown_product_revenue,
        quality.join_fanout_audit,
        analytics.category_restatement,
        analytics.weekly_cohort_retention,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, small_dir, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(query(spark, small_dir))
    assert not [
        keyword
        for keyword in ("Python", "Cartesian", "Broadcast", "SinglePartition")
        if keyword in plan
    ]


@pytest.fixture
def skewed(spark, configure):
    """Return purchases where a third share one purchase ID and product ID, and lower the skew thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    key = "if(id % 3 = 0, 0, id)"
    amount = "cast(id AS decimal(18,2))"
    columns = [key, f"'{FIRST}'", "xxhash64(id)", key, amount, "1", amount]
    return (
        spark.range(90_000, numPartitions=16)
        .selectExpr(*columns)
        .toDF(*PURCHASE_SCHEMA.fieldNames())
    )


def test_find_unknown_products_aggregates_before_shuffle(shop, skewed):
    plan = get_physical_plan(
        find_unknown_products(skewed, shop.read(PRODUCTS), shop.read(PRODUCTS))
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchange_inputs
    assert not [columns for columns in exchange_inputs if "total_revenue" in columns]


@pytest.mark.parametrize(
    ("job", "joins"),
    [
        pytest.param(enrich, 1, id="enrich"),
        pytest.param(with_failed_rules, 2, id="rules"),
        pytest.param(
            lambda purchases, products: find_duplicate_ids(purchases),
            1,
            id="repeated ids",
        ),
    ],
)
def test_uses_skew_join_when_other_side_cannot_be_broadcast(spark, skewed, job, joins):
    products = spark.range(-1, 5_000).selectExpr(
        "abs(id) product_id", "'n' product_name", "'c' product_category"
    )
    assert get_final_plan(job(skewed, products)).count("skew=true") == joins


def test_join_skewed_splits_hot_key_against_aggregate_unlike_plain_join(skewed):
    counts = skewed.groupBy("product_id").agg(F.count("*").alias("rows"))
    assert "skew=true" not in get_final_plan(skewed.join(counts, "product_id"))
    assert "skew=true" in get_final_plan(join_skewed(skewed, counts, "product_id"))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert session.materialize(isolated_session.range(3)).count() == 3
    assert list(tmp_path.rglob("*.parquet"))


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        session, "CHECKPOINT_SETTING", "spark.tillhouse.unsetForTheTest"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert session.new_scratch_path(spark, "local")

    monkeypatch.setattr(session, "is_single_process", lambda _: False)
    with pytest.raises(RuntimeError, match="all executors share"):
        session.new_scratch_path(spark, "cluster")
