"""Keep the data marts in sync with the sales history they are derived from."""

from pyspark.sql import DataFrame

from tillhouse.analytics import buyers, categories, products, sketches
from tillhouse.functions.money import total
from tillhouse.operators.sales import category_totals
from tillhouse.schemas import CATEGORY_MART, LOAD_DAY
from tillhouse.storage import History, Warehouse

TREND_MART = "agg_category_trend"
MONTHLY_MART = "agg_monthly_totals"
BUYER_MART = "agg_buyer_value"
PRODUCT_PERIODS = "dim_product_periods"

# Maps each mart's table name to the function that computes it from sales.
MARTS = {
    CATEGORY_MART: category_totals,
    TREND_MART: categories.daily_trend,
    MONTHLY_MART: categories.monthly_totals,
    BUYER_MART: buyers.buyer_value,
    PRODUCT_PERIODS: products.attribute_periods,
}

_DAILY_TOTALS = "category_totals"
_DAILY_BUYER_SKETCHES = "buyer_sketches"


def rebuild_mart(
    warehouse: Warehouse, mart: str = CATEGORY_MART, sales: DataFrame | None = None
) -> None:
    """Recompute one of ``MARTS`` from the full history, including its archive, or from ``sales`` if given."""
    warehouse.replace(
        mart, MARTS[mart](History(warehouse).read() if sales is None else sales)
    )


def refresh_category_mart(warehouse: Warehouse) -> None:
    """Incrementally refresh the category mart from stored daily totals, reading only the days that have changed.

    Every job that modifies the history calls this last. The first call scans the full history; after that the cost
    scales with the number of days loaded.
    """
    daily_totals = History(warehouse).summary(_DAILY_TOTALS, _aggregate_daily_totals)
    warehouse.replace(CATEGORY_MART, category_totals(daily_totals))


def estimate_buyers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct buyers per category and month from stored daily sketches. Only changed days are read."""
    return sketches.buyers_per_period(
        History(warehouse).summary(_DAILY_BUYER_SKETCHES, sketches.daily_buyer_sketches)
    )


def _aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(LOAD_DAY, "product_category").agg(
        total().alias("total_revenue")
    )
