"""Data quality rules for validating purchases before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_valid_date
from tillhouse.operators.balance import aggregate_high_cardinality, salted_join
from tillhouse.operators.products import get_distinct_product_ids
from tillhouse.session import materialize


def _failure_conditions() -> dict[str, Column]:
    """Map each rule name to its failure condition. A condition that evaluates to null counts as a pass."""
    price = F.col("unit_price")
    quantity = F.col("quantity")
    revenue = F.col("total_revenue")
    return {
        "missing_id": F.col("purchase_id").isNull(),
        "repeated_id": F.col("id_rows").isNotNull(),
        "bad_date": ~is_valid_date(),
        "unknown_product": F.col("listed").isNull(),
        "bad_quantity": quantity.isNull() | (quantity == 0),
        "missing_amount": price.isNull() | revenue.isNull(),
        "revenue_mismatch": revenue != price * quantity,
    }


def with_failed_rules(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` column listing the rules that each row fails.

    Duplicate ids are counted with an aggregation and joined back to avoid skew. A window would send all rows
    with the same id, or with a null id, to a single task.
    """
    ids = purchases.select("purchase_id").dropna()
    duplicate_ids = materialize(
        aggregate_high_cardinality(
            ids, ["purchase_id"], F.count("*").alias("id_rows")
        ).filter("id_rows > 1")
    )
    catalog_ids = get_distinct_product_ids(products).withColumn("listed", F.lit(True))
    joined = salted_join(
        salted_join(purchases, duplicate_ids, "purchase_id"),
        catalog_ids,
        "product_id",
        sized_by=purchases,
    )
    results = F.array(
        *(
            F.when(condition, name).otherwise("")
            for name, condition in _failure_conditions().items()
        )
    )
    return joined.select(
        *purchases.columns, F.array_remove(results, "").alias("failed_rules")
    )


def build_rule_report(validated: DataFrame) -> DataFrame:
    """Report ``failed_rows`` and ``checked_rows`` per rule, plus an ``any`` entry for rows failing at least one."""
    counts = {
        name: F.count_if(F.array_contains("failed_rules", name))
        for name in _failure_conditions()
    }
    counts["any"] = F.count_if(F.size("failed_rules") > 0)
    return (
        validated.agg(
            F.count("*").alias("checked_rows"),
            *(count.alias(name) for name, count in counts.items())
        )
        .unpivot("checked_rows", list(counts), "rule_name", "failed_rows")
        .select("rule_name", "failed_rows", "checked_rows")
    )
