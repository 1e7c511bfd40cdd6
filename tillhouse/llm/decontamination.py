"""Find benchmark items inside documents by size-partitioned MinHash containment search, with built-in functions only.

As in LSH Ensemble (Zhu et al., VLDB 2016), sets are partitioned by size, and each partition is searched with
parameters that follow from its size bounds and the containment threshold. The sketches are bottom-k MinHash, because
a signature of fixed length cannot see twenty words among twenty thousand:

- An item's sketch is its ``k`` smallest shingle hashes, where ``k`` is one more than the largest item of its partition
  may miss. A document that contains the item must therefore hold a value of its sketch, and no leak is lost.
- A document's sketch is its hashes up to the largest sketch value of the item partitions that fit into its own.

Pairs whose sketches agree often enough are verified on the shingles themselves.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    broadcast_if_small,
    doc_id_from_key,
    keyed_texts,
    exclude_documents,
)
from tillhouse.operators.frames import join_skewed, with_column_no_pushdown
from tillhouse.session import materialize

# A shingle in more items than this is part of a template. It enters a sketch last, or every document with the
# template would meet every item with it.
_TEMPLATE_ITEMS = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """The pairs of a document and an item of ``benchmark`` that has at least ``threshold`` of its shingles there.

    Items have an ``item_id`` and a ``text``. Returns ``doc``, ``doc_id``, ``item_id``, ``shared_shingles``,
    ``item_shingles`` and ``containment``. Words are runs of letters and digits, in lower case. An item shorter than a
    shingle is searched as one phrase, and a null text or one without words matches nothing. Repeated rows, on either
    side, give their pairs once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    share = Decimal(str(threshold))
    texts = keyed_texts(docs)
    shingles = materialize(_item_shingles(benchmark, share, shingle_words))
    sketches = materialize(_item_sketches(shingles, share))
    partitions = (
        sketches.groupBy("width", "partition")
        .agg(F.min("needed"), F.max("hash"))
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]

    candidates = materialize(
        _document_sketches(texts, partitions, widths)
        .join(broadcast_if_small(sketches), "hash")
        .groupBy("doc", "item", "needed_hits")
        .count()
        .filter("count >= needed_hits")
        .select("doc", "item")
    )
    return _verify_candidates(texts, candidates, shingles, widths)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """The rows, with all their columns, in which ``find_leaks`` finds no item."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, threshold, shingle_words)
    )


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    return with_column_no_pushdown(texts, "words", words).drop("text")


def _map_shingles(
    width: int, of_words: Callable[..., Column], count: Column | None = None
) -> Column:
    """``of_words`` of every ``width`` consecutive words, or at the first ``count`` places with nulls past the end."""
    count = F.size("words") - width + 1 if count is None else count
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
    return F.transform(
        starts,
        lambda at: of_words(*(F.get("words", at + step) for step in range(width))),
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _size_partition(size: Column) -> Column:
    """A size's partition is named by its upper bound, the next power of two."""
    return (
        F.when(size > 1, F.pow(2, F.length(F.bin(size - 1)))).otherwise(1).cast("long")
    )


def _min_overlap(size: Column, share: Decimal) -> Column:
    return F.ceil(size * F.lit(share)).cast("long")


def _item_shingles(
    benchmark: DataFrame, share: Decimal, shingle_words: int
) -> DataFrame:
    """``item``, the ``width`` of its shingles, its ``size``, how many are ``needed``, and each shingle and hash."""

    def described(*words: Column) -> Column:
        return F.struct(
            _join_words(*words).alias("shingle"), F.xxhash64(*words).alias("hash")
        )

    items = keyed_texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    width = F.least(F.size("words"), F.lit(shingle_words))
    each = _map_shingles(shingle_words, described, F.size("words") - width + 1)
    worded = _with_words(items).filter(width > 0)
    shingles = worded.select(
        F.col("doc").alias("item"), width.alias("width"), F.inline(each)
    ).distinct()
    sized = shingles.withColumn("size", F.count("*").over(Window.partitionBy("item")))
    return sized.withColumn("needed", _min_overlap(F.col("size"), share))


def _item_sketches(shingles: DataFrame, share: Decimal) -> DataFrame:
    """One row per sketch value, with the number of its sketch's values that a containing document must hold."""
    templates = shingles.groupBy("hash").agg(
        (F.count("*") > _TEMPLATE_ITEMS).alias("in_template")
    )
    partition = _size_partition(F.col("size"))
    length = F.least("size", partition - _min_overlap(partition, share) + 1)
    return (
        join_skewed(shingles, templates, "hash", "left")
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("item").orderBy("in_template", "hash")
            ),
        )
        .filter(F.col("rank") <= length)
        .withColumns(
            {
                "partition": partition,
                "needed_hits": length - (F.col("size") - F.col("needed")),
            }
        )
        .select("item", "width", "partition", "needed", "needed_hits", "hash")
    )


def _document_sketches(
    texts: DataFrame, item_partitions: list[Row], widths: list[int]
) -> DataFrame:
    """``doc`` and each ``hash`` of its sketch."""
    own_partition = _size_partition(F.size("words"))

    def ceiling(width: int) -> Column:
        fitting = [
            F.when(own_partition >= needed, F.lit(largest))
            for item_width, _, needed, largest in item_partitions
            if item_width == width
        ]
        return F.array_max(F.array(*fitting).cast("array<long>"))

    def sketch(number: int, width: int) -> Column:
        return F.filter(
            _map_shingles(width, F.xxhash64),
            lambda value: value <= F.col("ceilings")[number],
        )

    sized = with_column_no_pushdown(
        _with_words(texts), "ceilings", F.array(*map(ceiling, widths))
    )
    values = F.concat(*(sketch(number, width) for number, width in enumerate(widths)))
    return sized.select("doc", F.explode(F.array_distinct(values)).alias("hash"))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    suspects = texts.join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    )
    phrases = F.array_distinct(
        F.concat(*(_map_shingles(width, _join_words) for width in widths))
    )
    known = broadcast_if_small(
        shingles.select("shingle"), F.octet_length("shingle") + 64
    )
    held = (
        _with_words(suspects)
        .select("doc", F.explode(phrases).alias("shingle"))
        .join(known, "shingle", "left_semi")
    )
    return (
        join_skewed(candidates, shingles, "item", "left")
        .join(held, ["doc", "shingle"], "left_semi")
        .groupBy("doc", "item", "size", "needed")
        .count()
        .filter("count >= needed")
        .select(
            "doc",
            doc_id_from_key("doc").alias("doc_id"),
            doc_id_from_key("item").alias("item_id"),
            F.col("count").alias("shared_shingles"),
            F.col("size").alias("item_shingles"),
            (F.col("count") / F.col("size")).alias("containment"),
        )
    )
