"""Buyer lifetime value and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_date, is_valid_date
from tillhouse.functions.money import total, sum_or_zero


def filter_attributable(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id`` and a valid date. Guests cannot be tracked across days."""
    return df.filter(F.col("user_id").isNotNull() & is_valid_date())


def aggregate_buyer_days(df: DataFrame) -> DataFrame:
    """Aggregate ``row_count`` and ``revenue`` per buyer and ``day``."""
    return (
        filter_attributable(df)
        .groupBy("user_id", as_date().alias("day"))
        .agg(F.count("*").alias("row_count"), sum_or_zero().alias("revenue"))
    )


def buyer_value(sales: DataFrame) -> DataFrame:
    """Return each buyer's first and last purchase date, active days, row count, revenue and top category by spend."""
    activity = (
        aggregate_buyer_days(sales)
        .groupBy("user_id")
        .agg(
            F.min("day").cast("string").alias("first_date"),
            F.max("day").cast("string").alias("last_date"),
            F.count("*").alias("active_days"),
            F.sum("row_count").alias("row_count"),
            total("revenue").alias("revenue"),
        )
    )
    top_categories = (
        filter_attributable(sales)
        .dropna(subset="product_category")
        .groupBy("user_id", "product_category")
        .agg(sum_or_zero().alias("spent"))
        .groupBy("user_id")
        .agg(
            F.min_by(
                "product_category", F.struct(-F.col("spent"), "product_category")
            ).alias("top_category")
        )
    )
    return activity.join(top_categories, "user_id", "left")


def weekly_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention for buyer cohorts defined by first purchase week (Monday to Sunday)."""
    day = as_date()
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_after")
    return (
        filter_attributable(purchases)
        .groupBy("user_id", F.date_sub(day, F.weekday(day)).alias("week"))
        .agg(total().alias("revenue"))
        .withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            F.col("first_week").cast("string").alias("cohort_week"),
            (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_after"),
        )
        .agg(
            F.count("*").alias("active_buyers"), sum_or_zero("revenue").alias("revenue")
        )
        .withColumn("cohort_size", F.first("active_buyers").over(cohort_window))
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_size"))
        .select(
            "cohort_week",
            "weeks_after",
            "active_buyers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )
