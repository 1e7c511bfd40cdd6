"""Tests for compression-based toxicity scoring on synthetic text whose toxic words start with "grumb" or "snark"."""

import random

import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import make_docs_df, edge_case_rows
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = ["ta", "ri", "mo", "len", "su", "ka", "vin", "do", "el", "pa", "nor", "ish"]


def generate_post(seed: int, toxic: bool, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    for i in rng.sample(range(num_words), num_words // 30 * toxic):
        words[i] = rng.choice(["grumb", "Snark"]) + rng.choice(SYLLABLES) + "!"
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_post(n, n % 5 == 0, 60 + n), int(n % 5 == 0)) for n in range(400)
    ]
    rows += [
        (500, generate_post(500, True), None),
        (501, None, 0),
        (None, "", 1),
        rows[0],
    ]
    return fit_toxicity(
        make_docs_df(spark, rows, toxic=pa.int32()), documents_per_class=200
    )


def test_toxic_words_appear_only_in_toxic_dictionary(model):
    assert (
        b" grumb" in model.dictionaries.toxic
        and b"grumb" not in model.dictionaries.ordinary
    )


def test_classifies_unseen_posts(spark, model):
    scores = collect_rows(
        score_toxicity(
            make_docs_df(
                spark, [(n, generate_post(n, n % 2)) for n in range(1000, 1200)]
            ),
            model,
        )
    )
    assert sum((score >= 0.7) == doc_id % 2 for doc_id, score, _ in scores) >= 196


def test_windows_cover_entire_long_text(spark, model):
    prefix = generate_post(1, False, 300_000)
    docs = make_docs_df(
        spark,
        [
            (0, f"{prefix} {generate_post(2, False, 120_001)}"),
            (1, f"{prefix} {generate_post(2, True, 120_001)}"),
        ],
    )
    result_df = score_toxicity(docs, model).selectExpr(
        "doc_id", "score >= 0.7", "windows"
    )
    assert_rows_equal(result_df, [(0, False, 70_001), (1, True, 70_001)])


def test_edge_case_rows_score_below_threshold(spark, model):
    scores = collect_rows(
        score_toxicity(
            make_docs_df(spark, edge_case_rows(generate_post(3, False))), model
        )
    )
    assert len(scores) == 10 and all(0 <= score < 0.7 for _, score, _ in scores)


@pytest.mark.parametrize(
    ("labels", "score"), [([None], 0.5), ([0, 0], 0.25), ([1, 1], 0.75)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, score):
    docs = make_docs_df(
        spark,
        [(n, generate_post(n, False), label) for n, label in enumerate(labels)],
        toxic=pa.int32(),
    )
    assert_rows_equal(
        score_toxicity(docs, fit_toxicity(docs)).select("score"),
        [(score,)] * len(labels),
    )
