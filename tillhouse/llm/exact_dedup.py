"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition is a leaf whose *run* lists its digests in order, each with its top-ranked row. In each round,
runs are sent to their parents in a binomial tree of radix ``fan_in``, which merge them and again keep the top-ranked
row per digest. A run is stored as *segments*: sorted arrays that each cover one digest range. The ranges narrow as
the runs grow, so segments stay small and the root has the same parallelism as the leaves. A merge processes a text
at most ``fan_in`` times, regardless of how many duplicates it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    broadcast_if_small,
    doc_id_from_key,
    keyed_rows,
    keyed_texts,
)
from tillhouse.operators.frames import join_skewed, with_column_no_pushdown
from tillhouse.session import materialize


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, byte length and secondary hash."""


def find_exact_duplicates(
    docs: DataFrame,
    fan_in: int = 4,
    segment_size: int = 512,
    compare_texts: bool = True,
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row. The row with the most
    code points is kept, with ties broken by smallest id. Null, empty and blank texts form one group. Duplicate rows
    with the same id each count towards the group size and get the same result.

    Every merge verifies matching digests using the text length and an independent hash. With ``compare_texts``, each
    duplicate is also compared byte for byte with the retained text, at the cost of shuffling those texts.
    """
    return _group_duplicates(docs, fan_in, segment_size, compare_texts).select(
        doc_id_from_key("doc").alias("doc_id"),
        doc_id_from_key("keeper").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("doc") == F.col("keeper")).alias("kept"),
        F.lower(F.hex("content.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    fan_in: int = 4,
    segment_size: int = 512,
    compare_texts: bool = True,
) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns."""
    retained_keys = (
        _group_duplicates(docs, fan_in, segment_size, compare_texts)
        .filter("doc = keeper")
        .select("doc")
    )
    return (
        keyed_rows(docs)
        .dropDuplicates(["doc"])
        .join(retained_keys, "doc", "left_semi")
        .select("row.*")
    )


def _group_duplicates(
    docs: DataFrame, fan_in: int, segment_size: int, compare_texts: bool
) -> DataFrame:
    """Return each row's ``doc`` key, ``content`` fingerprint, retained key (``keeper``) and group size (``copies``)."""
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    texts = keyed_texts(docs).select(
        "doc",
        F.length("text").alias("code_points"),
        F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("text"),
    )
    fingerprints = texts.withColumn("content", _content(F.col("text"))).drop("text")
    rows = materialize(fingerprints.withColumn("run", F.spark_partition_id()))
    max_partition_id, max_partition_rows = (
        rows.groupBy("run").count().agg(F.max("run"), F.max("count")).first()
    )

    num_ranges = (max_partition_rows or 0) // segment_size + 1
    runs = _build_leaf_segments(rows, num_ranges)
    stride = 1
    while stride <= (max_partition_id or 0):
        stride *= fan_in
        runs = _merge_segments(
            _split_for_parent_runs(runs, stride, num_ranges * stride)
        )

    root_entries = runs.select(F.inline("entries")).select(
        "content", F.col("rank.doc").alias("keeper"), "copies"
    )
    groups = materialize(
        join_skewed(rows.select("doc", "content"), root_entries, "content", "left")
    )
    if compare_texts:
        _check_digest_collisions(texts, groups)
    return groups


def _content(text: Column) -> Column:
    """Build a fingerprint: the SHA-256 sort key, plus a byte length and secondary hash to guard against collisions."""
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("bytes"),
        F.xxhash64(text).alias("hash"),
    )


def _digest_range(content: Column, num_ranges: int) -> Column:
    """Return the digest's range index when the digest space is split into ``num_ranges`` equal ranges."""
    prefix = F.conv(F.hex(F.substring(content["digest"], 1, 6)), 16, 10).cast("double")
    return F.floor(prefix / 2**48 * num_ranges)


def _build_leaf_segments(rows: DataFrame, num_ranges: int) -> DataFrame:
    """Build each partition's segments (``run``, ``range``, sorted ``entries``), keeping the minimum rank per text."""
    rank = F.struct((-F.col("code_points")).alias("shortness"), "doc")
    return (
        rows.groupBy("run", "content")
        .agg(F.min(rank).alias("rank"), F.count("*").alias("copies"))
        .groupBy("run", _digest_range(F.col("content"), num_ranges).alias("range"))
        .agg(
            F.sort_array(F.collect_list(F.struct("content", "rank", "copies"))).alias(
                "entries"
            )
        )
    )


def _split_for_parent_runs(runs: DataFrame, stride: int, num_ranges: int) -> DataFrame:
    """Split each segment by the next level's digest ranges and assign the splits to the parent run."""
    range_ids = F.transform(
        "entries", lambda entry: _digest_range(entry["content"], num_ranges)
    )
    return (
        with_column_no_pushdown(runs, "finer", range_ids)
        .withColumn("range", F.explode(F.array_distinct("finer")))
        .select(
            (F.col("run") - F.col("run") % stride).alias("run"),
            "range",
            F.filter(
                "entries", lambda _, index: F.col("finer")[index] == F.col("range")
            ).alias("entries"),
        )
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge segments by run and range, keeping the top-ranked entry per fingerprint and summing duplicate counts."""
    entries = F.col("entries")

    def is_group_start(index: Column) -> Column:
        return ~entries[index]["content"].eqNullSafe(
            F.get(entries, index - 1)["content"]
        )

    def reduce_group(start: Column, group_index: Column) -> Column:
        entry_indices = F.sequence(
            start, F.coalesce(F.get("firsts", group_index + 1), F.size(entries)) - 1
        )
        group_size = F.aggregate(
            entry_indices,
            F.lit(0).cast("long"),
            lambda acc, index: acc + entries[index]["copies"],
        )
        return entries[start].withField("copies", group_size)

    merged = segments.groupBy("run", "range").agg(
        F.sort_array(F.flatten(F.collect_list("entries"))).alias("entries")
    )
    group_starts = F.filter(F.sequence(F.lit(0), F.size(entries) - 1), is_group_start)
    return with_column_no_pushdown(merged, "firsts", group_starts).select(
        "run", "range", F.transform("firsts", reduce_group).alias("entries")
    )


def _check_digest_collisions(texts: DataFrame, groups: DataFrame) -> None:
    duplicate_keys = broadcast_if_small(
        groups.filter("copies > 1").select("doc", "keeper")
    )
    duplicate_texts = materialize(
        texts.join(duplicate_keys.distinct(), "doc").select("doc", "keeper", "text")
    )
    retained_texts = (
        duplicate_texts.filter("doc = keeper")
        .select("keeper", F.col("text").alias("kept_text"))
        .distinct()
    )
    collisions = join_skewed(
        duplicate_texts.filter("doc != keeper"), retained_texts, "keeper", "left"
    ).filter("text != kept_text")
    for pair in collisions.select(
        doc_id_from_key("doc"), doc_id_from_key("keeper")
    ).take(1):
        raise DigestCollisionError(
            f"Documents {pair[0]} and {pair[1]} differ but have the same digest"
        )
