"""Model queries. Predictive models train up to a cutoff, holding out two weeks of purchases for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.categorise import suggest_categories
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.recommend import recommend
from tillhouse.models.repeat_buyers import predict_repeat_probabilities
from tillhouse.models.segments import segment_buyers
from tillhouse.schemas import PRODUCTS, PURCHASES
from tillhouse.sources import ParquetFolder

FIRST_DAY = "2019-11-01"
CUTOFF = "2020-01-17"
LAST_DAY = "2020-01-31"


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of daily revenue per category, alongside actual revenue."""
    source = ParquetFolder(spark, data_dir)
    return forecast_revenue(
        source.read(PURCHASES), source.read(PRODUCTS), FIRST_DAY, CUTOFF
    )


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product name."""
    return suggest_categories(ParquetFolder(spark, data_dir).read(PRODUCTS))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments."""
    return segment_buyers(ParquetFolder(spark, data_dir).read(PURCHASES), LAST_DAY)


def predict_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's probability of a repeat purchase within two weeks, alongside the actual outcome."""
    return predict_repeat_probabilities(
        ParquetFolder(spark, data_dir).read(PURCHASES), CUTOFF
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per buyer, excluding those they have already purchased."""
    source = ParquetFolder(spark, data_dir)
    return recommend(source.read(PURCHASES), source.read(PRODUCTS), CUTOFF)
