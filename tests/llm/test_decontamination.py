"""Tests for containment search against a brute-force comparison of all benchmark items and documents."""

import random
import re

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    Rows,
    make_docs_df,
    edge_case_rows,
    random_text,
    make_shingles,
)
from tillhouse.llm.decontamination import drop_contaminated, find_leaks


def make_benchmark_df(spark, items: Rows):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force(rows: Rows, items: Rows, threshold: float) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    item_shingles = [
        (item, make_shingles(tokenize(text), min(len(tokenize(text)), 5)))
        for item, text in set(items)
        if tokenize(text)
    ]
    doc_shingles = [
        (doc, set().union(*(make_shingles(tokenize(text), n) for n in range(1, 6))))
        for doc, text in set(rows)
    ]
    pairs = (
        (doc, item, len(item_set & doc_set), len(item_set))
        for doc, doc_set in doc_shingles
        for item, item_set in item_shingles
    )
    return [
        (*pair, pair[2] / pair[3]) for pair in pairs if pair[2] / pair[3] >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_find_leaks_matches_brute_force(spark, without_broadcasts, threshold):
    rng = random.Random(5)
    template = "which of the following statements is true"
    texts = [
        random_text(size, size)
        for size in (2, 4, 5, 6, 9, 12, 13, 14, 20, 21, 36, 37, 68, 200)
    ]
    texts += [f"{template} {random_text(300 + n, 12)}" for n in range(20)]

    def make_contaminated_text(doc_id: int) -> str:
        words = rng.choice(texts).split()
        if doc_id % 2:
            words[rng.randrange(len(words))] = "changed"
        return f"{random_text(1000 + doc_id, 30)}\n{'!! '.join(words[doc_id % 3 :]).upper()} {template}"

    rows = [(n, make_contaminated_text(n)) for n in range(150)] + [
        (200, random_text(7, 50_000) + " " + texts[7]),
        *edge_case_rows(texts[8]),
    ]
    items = [*enumerate(texts), *edge_case_rows(texts[7]), (50, "?!")]
    leaks_df = find_leaks(
        make_docs_df(spark, rows), make_benchmark_df(spark, items), threshold
    )
    assert_rows_equal(leaks_df.drop("doc"), brute_force(rows, items, threshold))


def test_drops_documents_at_80_percent_containment_even_if_noncontiguous(spark):
    item = random_text(1, 24).split()
    texts = [
        " ".join(item[:20]),
        " ".join(item[:19]),
        " ".join([*item[12:], random_text(2, 500), *item[:12]]),
        None,
    ]
    docs = make_docs_df(spark, enumerate(texts))
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, " ".join(item))]))
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(clean_df.select("doc_id"), [(1,), (3,)])


def test_empty_benchmark_drops_nothing(spark):
    assert (
        drop_contaminated(
            make_docs_df(spark, edge_case_rows(random_text(1, 20))),
            make_benchmark_df(spark, []),
        ).count()
        == 10
    )
