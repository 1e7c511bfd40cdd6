"""Reference implementation of the span report using Python regular expressions."""

import hashlib
import random
import re
from collections.abc import Callable, Mapping, Sequence

from tests.llm.corpora import Rows

Rules = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def expected_report(rows: Rows, rules: Rules) -> list[tuple]:
    """Return each document's ``doc_id``, valid match count per kind and span list digest."""
    report = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "", re.ASCII)
            if is_valid(match)
        )
        counts = (
            sum(rule_index == i for _, rule_index, _ in spans)
            for i in range(len(rules))
        )
        report.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(
                    ",".join(label for *_, label in spans).encode()
                ).hexdigest(),
            )
        )
    return report


def random_fragment_rows(fragments: Sequence[str], num_rows: int) -> Rows:
    """Generate rows by concatenating random fragments with no separator."""
    rng = random.Random(6)
    return [
        (doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(num_rows)
    ]
