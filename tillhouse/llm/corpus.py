"""Helpers for keying, sampling and filtering a document table."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

KEY_TYPE = "struct<ordinal: long, stamp: long>"
NULL_ID_ORDINAL = 2**63 - 1
MAX_BROADCAST_BYTES = 32 << 20


def document_key() -> Column:
    """Build a join key that sorts by id: ``ordinal`` is the id (nulls last) and ``stamp`` is a hash of the text."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_ORDINAL)).alias(
            "ordinal"
        ),
        F.xxhash64(_text_or_empty()).alias("stamp"),
    )


def doc_id_from_key(key: str) -> Column:
    """Extract the ``doc_id`` from a document key column."""
    return F.nullif(F.col(key)["ordinal"], F.lit(NULL_ID_ORDINAL))


def keyed_texts(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the ``doc`` key, a non-null ``text`` and any additional ``cols``."""
    return docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("doc"),
        _text_or_empty().alias("text"),
        *cols,
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Add the ``doc`` key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def lookup_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of keyed ``texts`` for each ``doc`` in the materialized DataFrame ``keys``."""
    return texts.join(
        broadcast_if_small(keys.select("doc")), "doc", "left_semi"
    ).dropDuplicates(["doc"])


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys in ``excluded``, preserving all input columns."""
    keys = broadcast_if_small(materialize(excluded.select("doc")))
    return keyed_rows(docs).join(keys, "doc", "left_anti").select("row.*")


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 128) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if its estimated size is at most ``MAX_BROADCAST_BYTES``."""
    estimated_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def sample_per_class(texts: DataFrame, label: str, size: int) -> DataFrame:
    """Sample about ``size`` rows per class from keyed ``texts``, keeping classes of at most ``size`` rows in full.

    Sampling is hash-based, so it does not depend on partitioning or retries. Rows with a null label are dropped.
    """
    counts = broadcast_if_small(
        materialize(texts.groupBy(label).agg(F.count("*").alias("class_size")))
    )
    return (
        texts.join(counts, label)
        .filter(F.pmod(F.xxhash64("doc"), F.col("class_size")) < size)
        .drop("class_size")
    )


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a pretrained tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"Pass the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
