"""Predict each buyer's probability of a repeat purchase."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.buyers import aggregate_buyer_days
from tillhouse.functions.dates import date_key, shift_day
from tillhouse.session import materialize

_RECENT_DAYS = 28


def predict_repeat_probabilities(
    purchases: DataFrame, as_of: str | date, horizon_days: int = 14
) -> DataFrame:
    """Return the ``probability`` of a purchase within the horizon for each buyer known by ``as_of``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are fully observed by
    ``as_of``. The returned ``bought_again`` is the actual outcome from any later purchases; the model never sees it.
    """
    training_cutoff = shift_day(as_of, -horizon_days)
    scoring_cutoff = date_key(as_of)
    snapshots = materialize(
        aggregate_buyer_days(purchases)
        .groupBy("user_id")
        .agg(
            _buyer_features_and_label(training_cutoff, horizon_days).alias("earlier"),
            _buyer_features_and_label(scoring_cutoff, horizon_days).alias("now"),
        )
    )

    def select_known_buyers(snapshot: str) -> DataFrame:
        known_buyers = snapshots.select("user_id", f"{snapshot}.*").filter("is_known")
        return known_buyers.select(
            "user_id",
            "bought_again",
            array_to_vector(F.col("measures")).alias("features"),
        )

    training = select_known_buyers("earlier").withColumn(
        "label", F.col("bought_again").cast("double")
    )
    buyers = select_known_buyers("now")
    if training.isEmpty():
        return buyers.select("user_id", "bought_again", F.lit(0.5).alias("probability"))

    model = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4).fit(
        training
    )
    probability = F.get(vector_to_array(F.col("probability")), 1)
    return model.transform(buyers).select(
        "user_id", "bought_again", probability.alias("probability")
    )


def _buyer_features_and_label(cutoff: str, horizon_days: int) -> Column:
    """Aggregate a buyer's days into features (``measures``) up to ``cutoff`` and a ``bought_again`` label after it."""
    age = F.datediff(F.lit(cutoff), "day")
    past_age = F.when(age >= 0, age)
    features = [
        F.count(past_age),
        F.count_if(past_age < _RECENT_DAYS),
        F.min(past_age),
        F.max(past_age),
    ]
    return F.struct(
        F.array(*map(F.log1p, features)).alias("measures"),
        F.bool_or(age >= 0).alias("is_known"),
        F.bool_or(age.between(-horizon_days, -1)).alias("bought_again"),
    )
