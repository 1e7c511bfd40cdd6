"""Approximate aggregations that use fixed-size, mergeable sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import UNDATED
from tillhouse.operators.products import drop_null_product_ids
from tillhouse.schemas import AMOUNT_TYPE, LOAD_DAY

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# KLL with this many items per level: about 200 KB per sketch, and 99% of ranks within 0.04%.
_KLL_SIZE = 8_192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_buyer_sketches(stored_history: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per day and category from the stored history."""
    return (
        stored_history.filter(
            F.col("user_id").isNotNull() & (F.col(LOAD_DAY) != UNDATED)
        )
        .groupBy(LOAD_DAY, "product_category")
        .agg(F.hll_sketch_agg("user_id", _HLL_BITS).alias("buyer_sketch"))
    )


def buyers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category for each month and for the full history (``all``)."""
    periods = F.array(F.substring_index(LOAD_DAY, "-", 2), F.lit("all"))
    return (
        daily_sketches.withColumn("sales_period", F.explode(periods))
        .groupBy("product_category", "sales_period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"))
    )


def revenue_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ``total_revenue`` per category.

    The sketch stores integer cents rather than floats, so every estimate is an amount that was actually billed.
    """
    cents = (F.col("total_revenue") * 100).cast("bigint")
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(_QUANTILES.values()))
    )
    return (
        sales.dropna(subset="total_revenue")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
        .withColumn("estimates", estimates.cast("array<decimal(20,0)>"))
        .select(
            "product_category",
            "row_count",
            *(
                (F.get("estimates", index) / 100).cast(AMOUNT_TYPE).alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def frequent_products(purchases: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find skewed join keys: product ids that account for at least ``min_share`` of the rows with a non-null id.

    A frequent-items sketch returns at most ``2 / min_share`` candidates, with no false negatives. A second
    scan counts only those candidates, so neither pass shuffles one row per product.
    """
    ids = drop_null_product_ids(purchases).select("product_id")
    candidates = ids.freqItems(["product_id"], min_share / 2).first()[0]
    candidate_id = F.when(F.col("product_id").isin(candidates), F.col("product_id"))
    return (
        ids.groupBy(candidate_id.alias("product_id"))
        .agg(F.count("*").alias("estimated_rows"))
        .agg(
            F.collect_list(F.struct("product_id", "estimated_rows")).alias("counted"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(F.inline("counted"), "total_rows")
        .filter(
            F.col("product_id").isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )
