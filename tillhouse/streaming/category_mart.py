"""Incrementally update revenue per category from a stream of purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import is_valid_date
from tillhouse.operators.sales import category_totals, aggregate_by_product_and_category
from tillhouse.schemas import CATEGORY_MART, CATEGORY_MART_SCHEMA
from tillhouse.sources.stores import Source, read_products
from tillhouse.storage import Warehouse
from tillhouse.streaming.feeds import start_foreach_batch

_LAST_BATCH_KEY = "last_batch"


def start_category_mart(
    purchases: DataFrame,
    source: Source,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``add_to_mart`` on each micro-batch of purchases, reloading the product catalog each time.

    An existing mart keeps its totals, so the stream must contain only purchases that it does not already include.
    """

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        add_to_mart(batch_df, batch_key, read_products(source), warehouse)

    warehouse.create(CATEGORY_MART, CATEGORY_MART_SCHEMA)
    return start_foreach_batch(purchases, process_batch, checkpoint, every)


def add_to_mart(
    purchases: DataFrame, batch_key: str, products: DataFrame, warehouse: Warehouse
) -> None:
    """Add revenue from a batch's purchases with a valid date to the mart, including late-arriving ones.

    The mart is the only state, so the cost per batch does not grow over time. The batch key is stored as an option
    on the new table and committed together with its rows, so a replayed batch can be detected and skipped.
    """
    if warehouse.options(CATEGORY_MART).get(_LAST_BATCH_KEY) == batch_key:
        return
    mart_df = warehouse.read(CATEGORY_MART).withColumnRenamed(
        "total_revenue_category", "total_revenue"
    )
    new_df = aggregate_by_product_and_category(
        purchases.filter(is_valid_date()), products
    ).select(mart_df.columns)
    warehouse.replace(
        CATEGORY_MART,
        category_totals(new_df.unionByName(mart_df)),
        options={_LAST_BATCH_KEY: batch_key},
    )
