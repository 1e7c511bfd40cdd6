"""Category revenue reports: trends, top products and restatement against the current catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_date, is_valid_date
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.operators.frames import join_null_safe
from tillhouse.operators.products import get_current_categories, drop_null_product_ids
from tillhouse.schemas import TOTAL_TYPE


def daily_trend(sales: DataFrame) -> DataFrame:
    """Compute daily, rolling (seven calendar days) and cumulative revenue per category."""
    category_window = Window.partitionBy("product_category").orderBy(
        F.unix_date(as_date())
    )
    return (
        sales.filter(is_valid_date())
        .groupBy("product_category", "purchase_date")
        .agg(F.count("*").alias("row_count"), sum_or_zero().alias("revenue"))
        .withColumns(
            {
                "revenue_7d": F.sum("revenue")
                .over(category_window.rangeBetween(-6, 0))
                .cast(TOTAL_TYPE),
                "revenue_to_date": F.sum("revenue")
                .over(category_window)
                .cast(TOTAL_TYPE),
            }
        )
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate row count, units, revenue and exact distinct buyers over a cube of month and category.

    ``grain`` distinguishes subtotals from the null category. Rows are pre-aggregated per buyer before cube expansion.
    """
    grains = F.lit(["month_category", "month", "category", "all"])
    per_buyer = (
        sales.filter(is_valid_date())
        .groupBy(
            F.substring_index("purchase_date", "-", 2).alias("sales_month"),
            "product_category",
            "user_id",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity").alias("units"),
            total().alias("revenue"),
        )
    )
    return (
        per_buyer.cube("sales_month", "product_category")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            sum_or_zero("revenue").alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .select(
            "grain",
            "sales_month",
            "product_category",
            "row_count",
            "units",
            "revenue",
            "buyers",
        )
    )


def top_products(sales: DataFrame, places: int = 10) -> DataFrame:
    """Return each category's top products by revenue, with their revenue share. Ties are broken by lowest id.

    The ranking is the only window function, so Spark can apply the top-N limit within each task before
    shuffling by category. Category totals use an aggregation to preserve this optimization.
    """
    per_product = (
        drop_null_product_ids(sales)
        .groupBy("product_category", "product_id")
        .agg(sum_or_zero().alias("revenue"))
    )
    per_category = per_product.groupBy("product_category").agg(
        total("revenue").alias("category_revenue")
    )
    rank_window = Window.partitionBy("product_category").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_ranked = per_product.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= places)
    share = F.try_divide(
        F.col("revenue").cast("double"), F.col("category_revenue").cast("double")
    )
    return join_null_safe(top_ranked, per_category, "product_category").select(
        "product_category",
        "place",
        "product_id",
        "revenue",
        share.alias("revenue_share"),
    )


def restatement(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by the product's category at load time and its current category."""
    current_categories = get_current_categories(products).withColumnRenamed(
        "product_category", "current_category"
    )
    return (
        sales.groupBy("product_id", F.col("product_category").alias("loaded_category"))
        .agg(F.count("*").alias("row_count"), total().alias("revenue"))
        .join(current_categories, "product_id", "left")
        .groupBy("loaded_category", "current_category")
        .agg(F.sum("row_count").alias("row_count"), total("revenue").alias("revenue"))
    )
