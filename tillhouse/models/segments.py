"""Segment buyers by recency, frequency and revenue."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.buyers import aggregate_buyer_days
from tillhouse.functions.dates import date_key
from tillhouse.functions.money import total
from tillhouse.session import materialize


def segment_buyers(
    purchases: DataFrame, as_of: str | date, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's RFM metrics up to ``as_of`` and a k-means ``segment``, where 1 is the lowest spending.

    Features are log-transformed and standardised so that outliers, such as trade buyers, do not form their own
    clusters. Fewer segments are returned if there are not enough distinct feature vectors.
    """
    cutoff = date_key(as_of)
    buyers = materialize(
        aggregate_buyer_days(purchases.filter(F.col("purchase_date") <= cutoff))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(cutoff), F.max("day")).alias("recency_days"),
            F.count("*").alias("active_days"),
            total("revenue").alias("revenue"),
        )
    )
    features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "active_days", "revenue")
    ]
    buyer_count, means, stddevs = buyers.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if not buyer_count:
        return buyers.withColumn("segment", F.lit(1))

    scaled_features = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=segments, seed=seed, tol=0.01).fit(features_df)

    centroid_revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )
