"""Product attribute history, price changes and entity resolution."""

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_valid_date
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import join_skewed, union_all
from tillhouse.operators.products import drop_null_product_ids, attribute_sort_key
from tillhouse.session import materialize


def attribute_periods(sales: DataFrame) -> DataFrame:
    """Reconstruct SCD Type 2 periods for product name and category from the values stored in the sales history.

    ``valid_to`` is the start of the next period, or null for the current one. Gaps in sales do not close a period.
    """
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    has_attributes = (
        F.col("product_name").isNotNull() | F.col("product_category").isNotNull()
    )
    return (
        drop_null_product_ids(sales)
        .filter(has_attributes & is_valid_date())
        .groupBy("product_id", F.col("purchase_date").alias("valid_from"))
        .agg(F.min(attribute_sort_key()).alias("state"))
        .withColumn("previous_state", F.lag("state").over(product_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous_state")))
        .select(
            "product_id",
            "valid_from",
            F.lead("valid_from").over(product_window).alias("valid_to"),
            "state.product_name",
            "state.product_category",
        )
    )


def price_changes(purchases: DataFrame) -> DataFrame:
    """Return the dates on which a product's most frequent daily price changed. Ties are broken by lowest price."""
    product_window = Window.partitionBy("product_id").orderBy("purchase_date")
    return (
        drop_null_product_ids(purchases)
        .filter((F.col("unit_price") > 0) & is_valid_date())
        .groupBy("product_id", "purchase_date", "unit_price")
        .agg(F.count("*").alias("rows"))
        .groupBy("product_id", "purchase_date")
        .agg(
            F.min_by("unit_price", F.struct(-F.col("rows"), "unit_price")).alias(
                "new_price"
            )
        )
        .select(
            "product_id",
            "purchase_date",
            F.lag("purchase_date").over(product_window).alias("previous_date"),
            F.lag("new_price").over(product_window).alias("old_price"),
            "new_price",
        )
        .filter(F.col("old_price") != F.col("new_price"))
    )


def group_linked_products(sales: DataFrame, catalogs: Iterable[DataFrame]) -> DataFrame:
    """Group product ids connected by renames and relistings, adding each group's size and revenue.

    Two ids are linked if they ever shared a name, ignoring leading and trailing spaces and ASCII case. Each id is
    linked only to the smallest id with that name, which yields the same connected components as linking all pairs.
    """
    normalized_name = F.nullif(
        F.translate(
            F.trim("product_name"), string.ascii_uppercase, string.ascii_lowercase
        ),
        F.lit(""),
    )
    aligned_catalogs = (
        catalog.withColumn("total_revenue", F.lit(None)) for catalog in catalogs
    )
    product_records = union_all(
        df.select("product_id", "product_name", "total_revenue")
        for df in (sales, *aligned_catalogs)
    )
    names = materialize(
        drop_null_product_ids(product_records)
        .groupBy("product_id", "product_name")
        .agg(total().alias("revenue"))
        .select("product_id", normalized_name.alias("name"), "revenue")
    )
    shared_names = (
        names.groupBy("name")
        .agg(
            F.min("product_id").alias("first_id"), F.max("product_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    edges = join_skewed(names, shared_names, "name").select("product_id", "first_id")
    members = materialize(
        names.groupBy("product_id")
        .agg(total("revenue").alias("revenue"))
        .join(
            connected_components(edges).toDF("product_id", "group_id"),
            "product_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), sum_or_zero("revenue").alias("group_revenue")
    )
    return join_skewed(members, groups, "group_id", "left").select(
        "product_id", *groups.columns
    )
