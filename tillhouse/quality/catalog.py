"""Product catalog audits, including the revenue impact of missing and duplicate product ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import amount_or_zero, total
from tillhouse.operators.products import drop_null_product_ids, get_distinct_product_ids
from tillhouse.schemas import PRODUCT_COLUMNS


def find_unknown_products(
    purchases: DataFrame, products: DataFrame, previous_products: DataFrame
) -> DataFrame:
    """Aggregate sales for product ids missing from the catalog, including null, and flag those in an earlier snapshot.

    Catalyst would push an anti join below the aggregation, sending all purchases of a hot key to one task.
    A left join runs after the aggregation, when there is only one row per id.
    """
    current_ids = get_distinct_product_ids(products).withColumn(
        "is_listed", F.lit(True)
    )
    previous_ids = get_distinct_product_ids(previous_products).withColumn(
        "was_listed", F.lit(True)
    )
    return (
        _aggregate_sales_by_product(purchases)
        .join(current_ids, "product_id", "left")
        .filter(F.col("is_listed").isNull())
        .drop("is_listed")
        .join(previous_ids, "product_id", "left")
        .fillna({"was_listed": False})
    )


def measure_join_fanout(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the extra rows and revenue each duplicate product id would add to a join, without running that join."""
    duplicate_ids = (
        drop_null_product_ids(products)
        .groupBy(PRODUCT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("product_id")
        .agg(F.sum("copies").alias("product_rows"), F.count("*").alias("variants"))
        .filter("product_rows > 1")
    )
    purchase_rows = F.coalesce("row_count", F.lit(0))
    extra_matches = F.col("product_rows") - 1
    return duplicate_ids.join(
        _aggregate_sales_by_product(purchases), "product_id", "left"
    ).select(
        *duplicate_ids.columns,
        purchase_rows.alias("purchase_rows"),
        (purchase_rows * extra_matches).alias("extra_rows"),
        amount_or_zero(F.col("revenue") * extra_matches).alias("extra_revenue"),
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids that were ``added``, ``removed``, ``renamed``, ``recategorised`` or ``both`` between snapshots.

    An id may have several names and categories. An attribute has changed if any of its values appears in only one
    snapshot, which can be checked without collecting the values into sets.
    """
    snapshots = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    is_changed = F.col("in_old") != F.col("in_new")
    is_name = F.col("attribute") == "product_name"
    change_type = (
        F.when(~F.col("was_listed"), "added")
        .when(~F.col("is_listed"), "removed")
        .when(F.col("renamed") & F.col("moved"), "both")
        .when(F.col("renamed"), "renamed")
        .when(F.col("moved"), "recategorised")
    )
    return (
        drop_null_product_ids(snapshots)
        .unpivot(
            ["product_id", "is_new"],
            ["product_name", "product_category"],
            "attribute",
            "value",
        )
        .groupBy("product_id", "attribute", "value")
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .groupBy("product_id")
        .agg(
            F.bool_or("in_old").alias("was_listed"),
            F.bool_or("in_new").alias("is_listed"),
            F.bool_or(is_changed & is_name).alias("renamed"),
            F.bool_or(is_changed & ~is_name).alias("moved"),
        )
        .select("product_id", change_type.alias("change_type"))
        .dropna(subset="change_type")
    )


def _aggregate_sales_by_product(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("product_id").agg(
        F.count("*").alias("row_count"), total().alias("revenue")
    )
