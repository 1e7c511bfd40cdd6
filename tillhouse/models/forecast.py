"""Forecast daily revenue per category.

The forecast is *the shop's median traffic for the weekday* times *the category's recent revenue per unit of median
traffic*. Weekly seasonality is pooled across categories, so small ones benefit from the data of large ones.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import make_dates_df, days_between, shift_day
from tillhouse.functions.money import amount_or_zero, total
from tillhouse.operators.frames import join_skewed
from tillhouse.operators.products import get_current_categories
from tillhouse.operators.sales import filter_by_dates
from tillhouse.session import materialize

# Half-life of the exponential decay applied to each training day's weight.
_HALF_LIFE_DAYS = 21
# Days whose traffic deviates from the weekday median by more than this fraction are ignored as promotions or closures.
_DEVIATION_THRESHOLD = 0.5


def forecast_revenue(
    purchases: DataFrame,
    products: DataFrame,
    start_date: str | date,
    end_date: str | date,
    horizon_days: int = 14,
) -> DataFrame:
    """Train on ``start_date`` to ``end_date`` and forecast the next ``horizon_days``, alongside any actual revenue."""
    training_dates = days_between(start_date, end_date)
    forecast_dates = days_between(
        shift_day(end_date, 1), shift_day(end_date, horizon_days)
    )
    daily_sales = materialize(
        _aggregate_daily_category_sales(
            filter_by_dates(purchases, training_dates + forecast_dates), products
        )
    )
    history = filter_by_dates(daily_sales, training_dates)

    calendar = materialize(_build_weighted_calendar(history, training_dates))
    exposure = calendar.agg(F.sum(F.col("weight") * F.col("usual_rows"))).scalar()
    rates = (
        history.join(calendar, "purchase_date")
        .groupBy("product_category")
        .agg(F.sum(F.col("weight") * F.col("revenue")).alias("weighted_revenue"))
        .withColumn("rate", F.try_divide("weighted_revenue", exposure))
    )
    forecasts = (
        rates.withColumn("purchase_date", F.explode(F.lit(forecast_dates)))
        .withColumn("weekday", _weekday())
        .join(calendar.select("weekday", "usual_rows").distinct(), "weekday", "left")
        .select(
            "product_category",
            "purchase_date",
            (F.col("rate") * F.col("usual_rows")).alias("forecast"),
        )
    )
    actuals = filter_by_dates(daily_sales, forecast_dates).withColumnsRenamed(
        {"product_category": "category", "purchase_date": "day"}
    )
    join_condition = F.col("product_category").eqNullSafe(F.col("category")) & (
        F.col("purchase_date") == F.col("day")
    )
    return forecasts.join(actuals, join_condition, "left").select(
        "product_category",
        "purchase_date",
        amount_or_zero("revenue").alias("actual_revenue"),
        F.greatest("forecast", F.lit(0.0)).alias("forecast_revenue"),
    )


def _aggregate_daily_category_sales(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    per_product = purchases.groupBy("product_id", "purchase_date").agg(
        F.count("*").alias("rows"), total().alias("revenue")
    )
    return (
        join_skewed(per_product, get_current_categories(products), "product_id", "left")
        .groupBy("product_category", "purchase_date")
        .agg(F.sum("rows").alias("rows"), total("revenue").alias("revenue"))
    )


def _build_weighted_calendar(
    history: DataFrame, training_dates: Sequence[str]
) -> DataFrame:
    """Return each training date with its weekday median ``usual_rows`` and a recency ``weight`` (0 for outliers)."""
    traffic = F.col("shop_rows")
    median_traffic = F.col("usual_rows")
    age = F.datediff(F.lit(training_dates[-1]), "purchase_date")
    is_inlier = F.abs(traffic - median_traffic) <= _DEVIATION_THRESHOLD * median_traffic
    return (
        make_dates_df(history.sparkSession, training_dates)
        .join(
            history.groupBy("purchase_date").agg(F.sum("rows").alias("shop_rows")),
            "purchase_date",
            "left",
        )
        .fillna({"shop_rows": 0})
        .withColumn("weekday", _weekday())
        .withColumn("usual_rows", F.median(traffic).over(Window.partitionBy("weekday")))
        .withColumn(
            "weight",
            F.when(is_inlier, F.pow(0.5, age / _HALF_LIFE_DAYS)).otherwise(0.0),
        )
    )


def _weekday() -> Column:
    return F.weekday(F.to_date("purchase_date"))
