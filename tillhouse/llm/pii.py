"""PII detection using candidate generation and gradient boosting.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always reported.
For other kinds, permissive patterns generate overlapping candidates: nine digits may be a phone, passport or
invoice number. Gradient-boosted trees score each candidate on its format and context, isotonic regression calibrates
the score into a probability, and a per-kind threshold, tuned on held-out candidates, selects what is redacted.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_id_from_key, keyed_texts
from tillhouse.llm.pii_kinds import (
    GENERATORS,
    NON_PII_CUES,
    generate_synthetic_examples,
)
from tillhouse.llm.spans import find_spans
from tillhouse.session import materialize

# Possessive quantifiers, and matching only from the start of a character run, keep these linear-time on any input.
HIGH_CONFIDENCE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Every span contains a match of this pattern, so plain prose is skipped after a single search.
_PREFILTER_PATTERN = r"[0-9@:\[({]"
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class PiiModel:
    """A gradient-boosted classifier, its probability calibration, and the probability threshold for each kind."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel
    thresholds: dict[str, float]


def generate_training_examples(docs: DataFrame, count: int = 4000) -> DataFrame:
    """Generate ``count`` annotated passages by embedding synthetic values in excerpts of an unlabeled corpus."""
    texts = keyed_texts(docs)
    start = F.pmod("doc.stamp", F.length("text") + 1).cast("int")
    excerpts = (
        texts.select("doc.stamp", F.col("text").substr(start, F.lit(_CONTEXT_CHARS)))
        .orderBy("stamp")
        .take(count)
    )
    contexts = [re.sub(_PREFILTER_PATTERN, "", excerpt) for _, excerpt in excerpts] or [
        ""
    ]
    return docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(generate_synthetic_examples(contexts, count)))
    )


def fit_pii(
    annotated: DataFrame, min_precision: float = 0.95, num_trees: int = 10
) -> PiiModel:
    """Train a model on documents whose ``spans`` list the ``kind``, ``start`` and ``end`` of all their PII.

    One third of the documents is held out. Each kind's threshold is the lowest probability, at least 0.5, at which
    its held-out candidates reach ``min_precision``. Kinds that never reach it are not reported.
    """
    texts = keyed_texts(annotated, "spans")
    ground_truth = (
        texts.select("doc", F.inline("spans"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    examples = materialize(
        _extract_candidates(texts, {})
        .join(ground_truth, ["doc", "kind", "start", "end"], "left")
        .select(
            "kind", "features", "label", F.pmod("doc.stamp", F.lit(3)).alias("fold")
        )
        .fillna({"label": 0.0})
    )
    gbt = GBTClassifier(
        maxIter=num_trees, maxDepth=6, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    gbt_model = gbt.fit(examples.filter("fold > 0"))
    held_out = _with_raw_score(examples.filter("fold = 0"), gbt_model)
    calibration = IsotonicRegression(featuresCol="verdict", predictionCol="score").fit(
        held_out
    )

    score_desc_window = Window.partitionBy("kind").orderBy(F.desc("score"))
    thresholds = (
        calibration.transform(held_out)
        .groupBy("kind", (F.floor(F.col("score") * 20) / 20).alias("score"))
        .agg(F.sum("label").alias("right"), F.count("*").alias("all"))
        .withColumn(
            "precision",
            F.sum("right").over(score_desc_window)
            / F.sum("all").over(score_desc_window),
        )
        .filter((F.col("precision") >= min_precision) & (F.col("score") >= 0.5))
        .groupBy("kind")
        .agg(F.min("score"))
    )
    return PiiModel(gbt_model, calibration, dict(thresholds.collect()))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return one row per PII span: ``doc``, ``doc_id``, ``kind``, ``start``, ``end`` and ``score``.

    Well-formed ``HIGH_CONFIDENCE_PATTERNS`` matches score 1 and are always kept, even if they overlap. Other selected
    candidates are dropped if contained in another span; among identical ranges, the highest-scoring one is kept.
    Null and empty texts produce no rows, and duplicate rows produce their spans once. Use ``spans.redact`` to remove
    the spans from the texts.
    """
    candidates = model.calibration.transform(
        _with_raw_score(
            _extract_candidates(keyed_texts(docs), HIGH_CONFIDENCE_PATTERNS),
            model.trees,
        )
    )
    kind = F.col("kind")
    is_high_confidence = F.col("kind").isin(*HIGH_CONFIDENCE_PATTERNS)
    is_selected = F.when(is_high_confidence, _is_well_formed(kind, F.col("value")))
    for name, threshold in model.thresholds.items():
        is_selected = is_selected.when(kind == name, F.col("score") >= threshold)

    span_window = Window.partitionBy("doc").orderBy(
        "start", F.desc("end"), is_high_confidence.desc(), F.desc("score"), "kind"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.filter(is_selected)
        .withColumn("score", F.when(is_high_confidence, 1.0).otherwise(F.col("score")))
        .withColumn("reached", F.coalesce(max_previous_end, F.lit(0)))
        .filter(is_high_confidence | (F.col("end") > F.col("reached")))
        .select(
            "doc",
            doc_id_from_key("doc").alias("doc_id"),
            "kind",
            "start",
            "end",
            "score",
        )
    )


def _extract_candidates(texts: DataFrame, extra_patterns: dict[str, str]) -> DataFrame:
    patterns = {
        kind: generator.pattern for kind, generator in GENERATORS.items()
    } | extra_patterns
    spans = find_spans(
        texts.filter(F.col("text").rlike(_PREFILTER_PATTERN)), patterns, _CONTEXT_CHARS
    )
    return spans.withColumn(
        "features",
        array_to_vector(
            F.array(*(feature.cast("double") for feature in _feature_columns()))
        ),
    )


def _with_raw_score(
    candidates: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(candidates).withColumn(
        "verdict", vector_to_array("probability")[1]
    )


def _feature_columns() -> list[Column]:
    kind, value, before, after = map(F.col, ("kind", "value", "before", "after"))

    def check_by_kind(checks: dict[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(kind == name, check) for name, check in checks.items()),
            F.lit(False),
        )

    def has_preceding_cue(cues: Sequence[str]) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})[^\n]{{0,12}}\z"
        )

    return [
        *(kind == name for name in GENERATORS),
        F.length(value),
        F.length(_digits(value)),
        check_by_kind(
            {
                name: value.rlike(rf"^(?:{generator.usual})\z")
                for name, generator in GENERATORS.items()
            }
        ),
        check_by_kind(
            {"card_number": _passes_luhn(value), "iban": _passes_mod_97(value)}
        ),
        check_by_kind(
            {
                name: has_preceding_cue(generator.cues)
                for name, generator in GENERATORS.items()
            }
        ),
        has_preceding_cue(NON_PII_CUES),
        before.rlike(r"(?:[\p{L}+]|[0-9][ ./:-]?)\z"),
        after.rlike(r"^(?:\p{L}|[ ./:-]?[0-9])"),
    ]


def _is_well_formed(kind: Column, value: Column) -> Column:
    num_digits = F.length(_digits(value))
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(kind == "card", F.when(num_digits.between(12, 19), _passes_luhn(value)))
        .when(kind == "phone", num_digits.between(9, 15))
        .otherwise(True)
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = F.transform(
        digits, lambda n, i: F.when((i % 2 == 0) | (n == 9), n).otherwise(n * 2 % 9)
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    chars = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    remainder = F.aggregate(
        chars,
        F.lit(0),
        lambda acc, char: F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int")
        % 97,
    )
    return remainder == 1
