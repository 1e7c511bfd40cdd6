"""Tests for secret scanning. All credentials here are fake."""

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import make_docs_df, edge_case_rows
from tests.llm.reports import expected_report, random_fragment_rows
from tillhouse.llm.credentials import STRONG_PATTERNS, find_secrets
from tillhouse.llm.spans import redact, span_report

RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_BLOB = "MadeUp0For1The2Test3" * 2


def test_strong_patterns_report_valid_leftmost_matches(spark):
    fragments = [
        "token",
        "API_key",
        "Password",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abc",
        "AKIA",
        "MADEUP00",
        "𝒜é",
    ]
    fragments += ["token=", "0123456789ab", "0123456789a", FAKE_ACCESS_KEY]
    long_text = "𝒜 token = 'abcdef' " * 20_000 + "a" * 500_000 + " " + FAKE_ACCESS_KEY
    rows = [
        *random_fragment_rows(fragments, 500),
        (600, long_text),
        (601, "token: token: abcdefg"),
        *edge_case_rows("secret=" + "0f" * 12),
    ]
    docs = make_docs_df(spark, rows)
    assert_rows_equal(
        span_report(docs, find_secrets(docs), list(STRONG_PATTERNS)).drop("spans"),
        expected_report(rows, RULES),
    )


def test_weak_matches_require_nearby_complementary_match_in_scope(
    spark, without_broadcasts
):
    redactions = {
        f"{FAKE_ACCESS_KEY} and {FAKE_BLOB}": "<access> and <blob>",
        "é host=db.example.com;user=ann;pwd=x!1": "é <endpoint>;<login>;<passphrase>",
        "db://ann:x!1@db.example.com:5432/shop": "db://<login>:<passphrase>@<endpoint>/shop",
        "https://api.example.com/v1\ntoken: abcdefgh": "https://<endpoint>/v1\n<assign>",
        "user=ann" + " " * 256 + "pin=1": "<login>" + " " * 256 + "<passphrase>",
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_BLOB}": f"<access>\n\n{FAKE_BLOB}",
    }
    unchanged_texts = [
        FAKE_BLOB,
        "pwd=x!1",
        "user=ann host=db.example.com",
        f"see https://example.com and {FAKE_BLOB}",
        "user=ann" + " " * 257 + "pin=1",
        "[one]\nuser=ann\n[two]\npwd=x!1",
        "monkey=1 abuser=2",
    ]
    docs = make_docs_df(spark, enumerate([*redactions, *unchanged_texts]))
    assert_rows_equal(
        redact(docs, find_secrets(docs)),
        enumerate([*redactions.values(), *unchanged_texts]),
    )


def test_linked_weak_matches_are_listed_but_not_counted(spark):
    docs = make_docs_df(spark, [(1, "user=ann token=" + "ab" * 12)])
    ((_, *counts, _, spans),) = collect_rows(
        span_report(docs, find_secrets(docs), list(STRONG_PATTERNS))
    )
    assert (counts, spans) == ([1, 0, 1], "login:0:8,assign:9:39,hex:15:39")
