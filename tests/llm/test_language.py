"""Tests for language ID: the lattice against brute-force segmentation, and the operator on synthetic languages."""

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import make_docs_df, edge_case_rows
from tillhouse.llm.language import drop_unidentified, fit_languages, identify_languages
from tillhouse.llm.lattice import Lattice, PieceTrie

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    "é".encode(),
    "bé".encode(),
]
WORDS = ["a", "abab", "bababa", "abé", "xyz"]
SYLLABLES = {
    "north": ["sk", "ell", "orn", "ut"],
    "south": ["ia", "zo", "mé", "lu"],
    "east": ["ка", "но", "ри", "ту"],
}


def segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


def generate_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(language, n), language)
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (100, generate_text("north", 100), None),
        (101, None, "silent"),
        (102, "123", "digits"),
        rows[0],
    ]
    return fit_languages(
        make_docs_df(spark, rows, lang=pa.string()), documents_per_language=10
    )


def test_forward_backward_matches_brute_force():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    frequencies = np.arange(1, len(WORDS) + 1)
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, frequency in zip(WORDS, frequencies):
        paths = [
            (path, math.prod(probs[path]))
            for path in segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(path_prob for _, path_prob in paths))
        for path, path_prob in paths:
            np.add.at(counts, path, frequency * path_prob / likelihoods[-1])
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs), frequencies) == pytest.approx(counts)


def test_trains_only_on_labeled_texts_with_letters(model):
    assert model.languages == sorted(SYLLABLES)
    assert np.exp(model.log_probs.astype(float)).sum(axis=0) == pytest.approx(1)


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [generate_text(language, 500, 5).upper() for language in SYLLABLES]
    texts += [
        generate_text("north", 1, 2000) + " " + generate_text("south", 1, 300_000),
        "orn" * 400_000,
        "12 + 3 = 15 €",
        None,
    ]
    result_df = identify_languages(make_docs_df(spark, enumerate(texts)), model)
    assert_rows_equal(
        result_df.select("doc_id", "lang_pred"),
        enumerate([*SYLLABLES, "south", "north", "und", "und"]),
    )
    assert all(
        score == 0 if language == "und" else 0.9 < score <= 1
        for *_, language, score in collect_rows(result_df)
    )


def test_drops_texts_without_letters_and_preserves_other_rows(spark, model):
    docs = make_docs_df(spark, edge_case_rows(generate_text("south", 600))[:8])
    identified_df = drop_unidentified(docs, model)
    assert identified_df.dtypes == docs.dtypes
    assert_rows_equal(
        identified_df.select("doc_id"), [(None,), (9004,), (9004,), (9005,)]
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_docs_df(spark, [(1, "some words", None)], lang=pa.string())
    assert_rows_equal(
        identify_languages(docs, fit_languages(docs)).drop("doc"), [(1, "und", 0.0)]
    )
