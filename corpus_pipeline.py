"""Build packed training sequences from raw documents: identify languages, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the source table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language import drop_unidentified, fit_languages
from tillhouse.llm.queries import read_table, sequence_layout
from tillhouse.session import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows with a ``lang`` label and drop documents it cannot confidently identify.

    Null texts and texts with no letters are dropped. Unlabeled rows are classified by their text like any other row.
    """
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that differ only in white space, keep the longest, then the smallest id. A repeated row stays once."""
    return drop_exact_duplicates(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of texts that a Jaccard index of 0.8 on five-word shingles connects, keep the smallest id, a null id last."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts containing at least 80% of a benchmark item's five-word shingles. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return one row per chunk. A null text takes one token."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_duplicate),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage.

    Every stage except the last preserves its input columns. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
