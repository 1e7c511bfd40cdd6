"""Tests for exact deduplication against a Python reference implementation."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    Rows,
    make_docs_df,
    edge_case_rows,
    id_sort_key,
    random_text,
    split_on_whitespace,
)
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def brute_force(rows: Rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_on_whitespace(text))].append((doc_id, text or ""))
    return [
        (
            row[0],
            canonical[0],
            len(group),
            row == canonical,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for canonical in [
            min(group, key=lambda row: (-len(row[1]), id_sort_key(row[0])))
        ]
        for row in group
    ]


@pytest.mark.parametrize(
    ("partitions", "fan_in", "segment_size"), [(1, 4, 512), (11, 2, 3), (7, 3, 8)]
)
def test_duplicate_groups_are_independent_of_tree_shape(
    spark, without_broadcasts, partitions, fan_in, segment_size
):
    rng = random.Random(1)
    long_text = random_text(1, 100_000)
    rows = [
        (n, " " * rng.randrange(3) + random_text(rng.randrange(90) if n % 3 else 0, 4))
        for n in range(300)
    ]
    rows += [
        (400, long_text),
        (401, long_text.replace(" ", "\n\t")),
        (402, long_text + "."),
        *edge_case_rows("a b"),
    ]
    assert_rows_equal(
        find_exact_duplicates(
            make_docs_df(spark, rows, partitions), fan_in, segment_size
        ),
        brute_force(rows),
    )


def test_keeps_one_row_per_group_by_longest_text_then_smallest_id(spark):
    docs = make_docs_df(
        spark,
        [
            (1, "ab"),
            (3, "a b"),
            (2, "ab\n"),
            (4, "AB"),
            (4, "AB"),
            (5, "a b"),
            (None, "a\tb"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(2, "ab\n"), (4, "AB"), (5, "a b")]
    )


def test_secondary_fingerprints_resolve_digest_collisions(spark, monkeypatch):
    content = exact_dedup._content
    monkeypatch.setattr(
        exact_dedup,
        "_content",
        lambda text: content(text).withField("digest", F.lit(b"always")),
    )
    duplicates_df = find_exact_duplicates(
        make_docs_df(spark, [(1, "ab"), (2, "cd"), (3, "cd")])
    )
    assert_rows_equal(
        duplicates_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 2)]
    )


def test_raises_when_digest_and_secondary_fingerprints_collide(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_content", lambda text: F.struct(F.lit(b"always").alias("digest"))
    )
    with pytest.raises(DigestCollisionError, match="2 and 1"):
        find_exact_duplicates(make_docs_df(spark, [(1, "ab"), (2, "cd")]))
