"""Core sales transformations: filter by date, enrich with product attributes and aggregate revenue."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import total
from tillhouse.operators.balance import salted_join
from tillhouse.operators.frames import join_skewed
from tillhouse.operators.products import is_missing_attributes, get_unambiguous_products
from tillhouse.schemas import PRODUCT_COLUMNS, PURCHASE_COLUMNS, TOTAL_TYPE


def filter_by_dates(df: DataFrame, days: Collection[str]) -> DataFrame:
    """Return the rows whose ``purchase_date`` exactly matches one of the date keys.

    The predicate is pushed down to the source. Some databases ignore trailing spaces when comparing
    strings, so the length is also checked in Spark. A single date uses a range predicate, because with an
    equality Catalyst would treat the length check as redundant and remove it.
    """
    date_col = F.col("purchase_date")
    date_keys = sorted(set(days))
    date_filter = (
        date_col.between(date_keys[0], date_keys[0])
        if len(date_keys) == 1
        else date_col.isin(date_keys)
    )
    return df.filter(date_filter & (F.length(date_col) == len("YYYY-MM-DD")))


def enrich(
    purchases: DataFrame, products: DataFrame, skewed_ids: Collection[int] = ()
) -> DataFrame:
    """Add ``product_name`` and ``product_category`` to each purchase.

    Purchases with an unknown or null product id are kept, with null attributes. A product id that is duplicated
    in the catalog produces one row per catalog row.

    The catalog grows over time, so no join strategy is forced: Spark broadcasts it while it is under the broadcast
    threshold. Above that, purchases of best-selling products are salted across tasks, which requires counting
    them first. Salting does not split the catalog side, so ``skewed_ids`` (see ``find_skewed_product_ids``) use an
    inner join, where adaptive query execution can split both sides.
    """
    catalog = products.select(PRODUCT_COLUMNS)
    if skewed_ids:
        is_skewed = F.col("product_id").isin(sorted(skewed_ids))
        non_skewed = salted_join(
            purchases.filter(~is_skewed.eqNullSafe(True)),
            catalog.filter(~is_skewed),
            "product_id",
        )
        joined = non_skewed.unionByName(
            purchases.filter(is_skewed).join(catalog.filter(is_skewed), "product_id")
        )
    else:
        joined = salted_join(purchases, catalog, "product_id")
    return joined.select(*purchases.columns, "product_name", "product_category")


def find_skewed_product_ids(
    products: DataFrame, min_listings: int = 10_000
) -> list[int]:
    """Return the product ids with at least ``min_listings`` catalog rows, limited to the 1,000 most frequent.

    Any id past that limit holds under 0.1% of the catalog and is joined normally.
    """
    listing_counts = (
        products.filter(F.col("product_id").isNotNull()).groupBy("product_id").count()
    )
    skewed_products = listing_counts.filter(F.col("count") >= min_listings).orderBy(
        F.desc("count")
    )
    return [row.product_id for row in skewed_products.take(1000)]


def with_previous_attributes(sales: DataFrame, previous_sales: DataFrame) -> DataFrame:
    """Restore the product name and category of reloaded ``sales`` from ``previous_sales`` for the same date.

    A row keeps its current attributes if the previous load has missing or conflicting attributes for the product.
    """
    attributes = F.struct("product_name", "product_category")
    previous_products = get_unambiguous_products(
        previous_sales.filter(~is_missing_attributes()), "purchase_date"
    )
    keys = ["product_id", "purchase_date"]
    return (
        join_skewed(
            sales,
            previous_products.select(*keys, attributes.alias("earlier")),
            keys,
            "left",
        )
        .withColumn("chosen", F.coalesce("earlier", attributes))
        .select(*PURCHASE_COLUMNS, "chosen.*")
    )


def category_totals(sales: DataFrame) -> DataFrame:
    """Compute the category mart from enriched sales. Revenue is summed as billed, and null is its own category."""
    return sales.groupBy("product_category").agg(
        total().alias("total_revenue_category")
    )


def source_category_totals(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the same result as ``category_totals(enrich(purchases, products))``, pre-aggregating both join sides."""
    return category_totals(aggregate_by_product_and_category(purchases, products))


def aggregate_by_product_and_category(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the ``row_count`` and ``total_revenue`` that ``enrich`` would produce per product id and category.

    Purchases are pre-aggregated by product id, so a hot key contributes only one row to the join.
    """
    product_totals = purchases.groupBy("product_id").agg(
        F.count("*").alias("rows"), total().alias("revenue")
    )
    listing_counts = products.groupBy("product_id", "product_category").agg(
        F.count("*").alias("copies")
    )
    fanout = F.coalesce("copies", F.lit(1))
    return product_totals.join(listing_counts, "product_id", "left").select(
        "product_id",
        "product_category",
        (F.col("rows") * fanout).alias("row_count"),
        (F.col("revenue") * fanout).cast(TOTAL_TYPE).alias("total_revenue"),
    )


def with_join_fanout(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``copies``, the number of rows ``enrich`` would produce per input row. Only duplicated ids are joined."""
    duplicate_counts = (
        products.groupBy("product_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_skewed(df, duplicate_counts, "product_id", "left").fillna({"copies": 1})


def aggregate_by_date(df: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``revenue`` for each distinct ``purchase_date`` string."""
    return df.groupBy("purchase_date").agg(
        F.count("*").alias("row_count"), total().alias("revenue")
    )


def derive_change_keys(changes: DataFrame) -> DataFrame:
    """Return each change's UTC date key, purchase id and revenue as strings, and a ``same_day`` flag.

    ``same_day`` is true when ``purchase_date`` matches the UTC date of the change.
    """
    change_date = utc_day("changed_at")
    return changes.select(
        "change_id",
        change_date.alias("date_key"),
        F.col("purchase_id").cast("string").alias("id_text"),
        F.col("total_revenue").cast("string").alias("revenue_text"),
        F.col("purchase_date").eqNullSafe(change_date).alias("same_day"),
    )
