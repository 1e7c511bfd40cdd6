"""Tests for PII detection. All addresses and numbers here are fake."""

import re

import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import make_docs_df, edge_case_rows
from tests.llm.reports import expected_report, random_fragment_rows
from tillhouse.llm.pii import (
    HIGH_CONFIDENCE_PATTERNS,
    find_pii,
    fit_pii,
    generate_training_examples,
)
from tillhouse.llm.pii_kinds import GENERATORS, generate_synthetic_examples
from tillhouse.llm.spans import redact, span_report


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(n) <= 255 for n in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
PROSE = [
    "the rain had stopped by noon",
    "nobody knew where it came from.",
    "Und dann kam der Abend,",
    "y así fue",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(
        generate_training_examples(
            make_docs_df(spark, [*enumerate(PROSE), *edge_case_rows("call 555 now")])
        )
    )


def test_high_confidence_patterns_report_valid_leftmost_matches(spark, model):
    fragments = [
        "ann",
        "_b",
        "@",
        "a@b.c",
        ".",
        "-",
        " ",
        "+1",
        "(",
        ")",
        "0",
        "255.",
        "256.",
        "0001.",
        "4242",
        "𝒜é",
    ]
    fragments += ["10.0.0.1", "4242 4242 4242 4242", "555-0100", "\n"]
    long_text = "1 " * 100_000 + "é ann@example.com" * 5000 + " +1 (202) 555-0100"
    rows = [
        *random_fragment_rows(fragments, 800),
        (900, long_text),
        (901, "a@b.c_d@e.f"),
        *edge_case_rows("to ann@example.com, 10.0.0.1"),
    ]
    docs = make_docs_df(spark, rows)
    assert_rows_equal(
        span_report(docs, find_pii(docs, model), list(HIGH_CONFIDENCE_PATTERNS)).drop(
            "spans"
        ),
        expected_report(rows, RULES),
    )


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark, model):
    texts = [unit * 300_000 + " ann@example.com" for unit in ("a", "7", "a.", "+")]
    spans_df = find_pii(make_docs_df(spark, enumerate(texts)), model)
    assert_rows_equal(
        spans_df.select("doc_id", "kind"),
        [(doc_id, "email") for doc_id in range(len(texts))],
    )


def test_classifies_ambiguous_candidates_by_format_and_context(spark, model):
    redactions = {
        "her passport number 123456789 was lost": "her passport number <id_number> was lost",
        "é phone: 2025550100": "é phone: <local_phone>",
        "try (202) 555-0100 today": "try <local_phone> today",
        "try +1 (202) 555-0100 today": "try <phone> today",
        "she was born on 1984-03-17.": "she was born on <birth_date>.",
        "ask ann [at] example [dot] com": "ask <spelled_email>",
        "pay 4242.4242.4242.4242 now": "pay <card_number> now",
    }
    unchanged_texts = [
        "the invoice number 123456789 was lost",
        "it rained on 1984-03-17.",
        "pay 4242424242424241 now",
        "order 202-555-0100 is late",
        "at 12:30:45 sharp",
    ]
    docs = make_docs_df(spark, enumerate([*redactions, *unchanged_texts]))
    assert_rows_equal(
        redact(docs, find_pii(docs, model)),
        enumerate([*redactions.values(), *unchanged_texts]),
    )


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = list(
        generate_synthetic_examples(
            ["quite other words", "than those before"], 1000, seed=1
        )
    )
    ground_truth = {
        (row["doc_id"], *span.values()) for row in examples for span in row["spans"]
    }
    spans_df = find_pii(spark.createDataFrame(pa.Table.from_pylist(examples)), model)
    detected_spans = set(
        collect_rows(spans_df.select("doc_id", "kind", "start", "end"))
    )
    classified_spans = {span for span in detected_spans if span[1] in GENERATORS}
    assert len(classified_spans & ground_truth) >= 0.95 * len(classified_spans)
    assert len(
        {span[0] for span in detected_spans} & {span[0] for span in ground_truth}
    ) >= 0.95 * len(ground_truth)
    assert set(model.thresholds) == set(GENERATORS)
