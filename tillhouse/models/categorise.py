"""Predict a product's category from its name.

The model is a decision list (Yarowsky, ACL 1994): each word maps to its most frequent category, and a name gets the
category of its highest-confidence word. The model is a table with one row per word, trained by aggregation and
applied by a join, so neither the vocabulary nor the set of categories has to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import join_skewed
from tillhouse.session import materialize

# Smoothing term added to a word's count, so that a word seen once or twice cannot outrank a well-supported one.
_DOUBT = 5
# Names whose length is a multiple of this are held out as the test set.
_HOLD_OUT_STEP = 5


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each distinct product name with its ``known_category``, ``data_role`` and ``predicted_category``.

    The role is ``unlabelled`` if there is no known category, ``test`` for held-out names and ``train`` otherwise.
    """
    role = (
        F.when(F.col("known_category").isNull(), "unlabelled")
        .when(F.length("product_name") % _HOLD_OUT_STEP == 0, "test")
        .otherwise("train")
    )
    names = materialize(
        products.filter(F.col("product_name") != "")
        .groupBy("product_name")
        .agg(F.min(F.nullif("product_category", F.lit(""))).alias("known_category"))
        .withColumn("data_role", role)
        # Use a hash as the join key, since copying a name to each exploded word would be quadratic in its length.
        .withColumn("name_key", F.unhex(F.sha2("product_name", 256)))
    )
    training = names.filter(F.col("data_role") == "train")
    rules = materialize(_learn_word_rules(training))
    # The left join stops Spark from broadcasting the exploded words, whose size it would estimate from the names.
    predictions = (
        join_skewed(
            names.select("name_key", _words().alias("word")), rules, "word", "left"
        )
        .groupBy("name_key")
        .agg(F.max(F.struct("confidence", "category"))["category"].alias("category"))
    )
    fallback_category = (
        training.groupBy("known_category")
        .count()
        .agg(_most_frequent_category()["known_category"])
        .scalar()
    )
    return names.join(predictions, "name_key", "left").select(
        "product_name",
        "known_category",
        "data_role",
        F.coalesce("category", fallback_category).alias("predicted_category"),
    )


def _words() -> Column:
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.explode(F.array_distinct(words))


def _most_frequent_category() -> Column:
    return F.max(F.struct("count", "known_category"))


def _learn_word_rules(training: DataFrame) -> DataFrame:
    return (
        training.select("known_category", _words().alias("word"))
        .groupBy("word", "known_category")
        .count()
        .groupBy("word")
        .agg(_most_frequent_category().alias("best"), F.sum("count").alias("names"))
        .select(
            "word",
            F.col("best.known_category").alias("category"),
            (F.col("best.count") / (F.col("names") + _DOUBT)).alias("confidence"),
        )
    )
