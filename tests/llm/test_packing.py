"""Tests for sequence packing: reduction optimality, bulk versus naive best fit, and token round trips."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.corpora import make_docs_df, edge_case_rows, random_text
from tillhouse.llm import tokens
from tillhouse.llm.bin_plan import best_fit, plan_packing, reduce_instance
from tillhouse.llm.corpus import get_vocabulary_path
from tillhouse.llm.packing import pack_documents

CAPACITY = 20
lengths = st.lists(st.integers(1, CAPACITY) | st.integers(4, 11), max_size=11)


@cache
def optimum(sizes: tuple[int, ...], free_space: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(free_space)
    size = sizes[0]
    states = [
        (*free_space[:i], free - size, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
        if free >= size
    ]
    return min(
        optimum(sizes[1:], tuple(sorted(state)))
        for state in [*states, (*free_space, CAPACITY - size)]
    )


def sequence_lengths(plan) -> list[int]:
    """Return the token count of each sequence, asserting that placements are contiguous."""
    token_counts = defaultdict(int)
    for length, first_id, num_sequences, chunks_per_sequence, offset in plan:
        for sequence_id in range(first_id, first_id + num_sequences):
            assert token_counts[sequence_id] == offset
            token_counts[sequence_id] += chunks_per_sequence * length
    return [token_counts[sequence_id] for sequence_id in range(len(token_counts))]


@given(lengths)
@settings(deadline=None, max_examples=500)
def test_reduction_preserves_optimal_sequence_count(sizes):
    fixed, remainder = reduce_instance(Counter(sizes), CAPACITY)
    remaining_sizes = tuple(sorted(Counter(remainder).elements(), reverse=True))
    assert sum(count for _, count in fixed) + optimum(remaining_sizes) == optimum(
        tuple(sorted(sizes, reverse=True))
    )


@given(lengths, st.integers(1, 5))
def test_bulk_best_fit_matches_naive_best_fit(sizes, repeats):
    bin_loads = []
    for size in sorted(sizes * repeats, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + size <= CAPACITY), default=0
        )
        bin_loads = [
            *(Counter(bin_loads) - Counter([best_load])).elements(),
            best_load + size,
        ]
    assert sorted(
        sequence_lengths(best_fit(Counter(sizes * repeats), CAPACITY))
    ) == sorted(bin_loads)


@given(lengths, st.integers(1, 5))
def test_plan_places_every_chunk_without_gaps(sizes, repeats):
    plan = plan_packing(Counter(sizes * repeats), CAPACITY)
    assert all(0 < load <= CAPACITY for load in sequence_lengths(plan))
    assert sorted(
        step.length for step in plan for _ in range(step.sequences * step.each)
    ) == sorted(sizes * repeats)


def test_reduction_assigns_exact_fits_singletons_and_dominant_pairs_in_bulk():
    count = 10**12
    assert reduce_instance(
        {20: count, 19: 1, 13: count, 7: count + 1, 8: 1, 5: 2}, CAPACITY
    ) == (
        [([20], count), ([19], 1), ([13, 7], count), ([8, 7, 5], 1), ([5], 1)],
        {},
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_all_token_ids(spark, monkeypatch, configure, vocabulary):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 4000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    texts = [random_text(n, n % 23, vocabulary=300) for n in range(120)] + [
        "a " * 62,
        "a " * 63,
        "a " * 64,
        random_text(0, 9000),
    ]
    texts += [
        "It's  é ́ΟΔΟΣ İ x<|endoftext|>y <|ENDOFTEXT|> 12.5\x85z\x1cq",
        "z" * 3000,
        "a~ ~ ~b",
    ]
    rows = [*enumerate(texts), *edge_case_rows("a few words")]

    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )

    sequences = collect_rows(
        pack_documents(make_docs_df(spark, rows), 64, get_vocabulary_path(vocabulary))
    )
    actual = Counter()
    for _, packed, chunks in sequences:
        ids = np.frombuffer(packed, "<u4").tolist()
        assert len(ids) == sum(chunk["length"] for chunk in chunks) <= 64
        actual.update(
            (
                chunk["doc_id"],
                chunk["start"],
                tuple(ids[chunk["offset"] :][: chunk["length"]]),
            )
            for chunk in chunks
        )
    assert actual == expected
    assert (
        len(sequences)
        <= sum(len(ids) for *_, ids in expected.elements()) / 64 * 1.02 + 1
    )
