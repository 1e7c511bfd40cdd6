"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "words",
    "line",
    "kind",
    "start",
    "score",
    "count",
    "key",
    "length",
    "kept",
    "fold",
    "a.b",
)


def make_docs_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    partitions: int = 3,
    **fields: pa.DataType,
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any extra ``fields`` and the ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **fields})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        .repartition(partitions)
    )


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. Texts with different seeds share no passages unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows(text: str) -> Rows:
    """Return rows with null, empty and blank texts, plus ``text`` with a null id, a duplicate row and a reused id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (None, text),
        (None, None),
        (9004, text),
        (9004, text),
        (9005, text),
        (9005, "𝒜 naïve ÉTÉ \x00 日本語 "),
        (-(2**63), "the smallest id"),
    ]


def id_sort_key(doc_id: int | None) -> int:
    """Return a sort key that orders ids ascending, nulls last."""
    return 2**63 - 1 if doc_id is None else doc_id


def split_on_whitespace(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    """Return the distinct shingles of ``size`` consecutive words."""
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
