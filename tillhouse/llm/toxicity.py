"""Score toxicity by compression distance: how much better a text's windows compress with a toxic dictionary.

Toxic documents consist almost entirely of ordinary words, so two Zstandard dictionaries trained on frequency differ
mostly by noise. These are trained contrastively instead. The ordinary dictionary contains hard negatives: non-toxic
words that resemble toxic ones. The toxic dictionary contains those words plus the stems that distinguish toxic text.

A window's *gain* is its compressed size with the ordinary dictionary minus its size with the toxic one. A logistic
regression maps the number of windows reaching each gain threshold to a probability. It is calibrated on all labelled
documents, each measured with out-of-fold dictionaries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import batches
from tillhouse.llm.corpus import keyed_texts, sample_per_class
from tillhouse.operators.frames import union_all
from tillhouse.session import materialize

WINDOW_WORDS = 6
GAIN_THRESHOLDS = (1, 2, 3, 4, 6)

_NUM_FOLDS = 3
_STEM_LENGTHS = (4, 5, 6, 7)
# A stem is discriminative if its lift in toxic text and its log-likelihood ratio exceed these thresholds.
_MIN_LIFT = 10
_MIN_EVIDENCE = 8
_MATCH_BYTES = range(5, 9)
# Zstandard stores a block uncompressed unless compression saves a few bytes. This padding guarantees that saving.
_WINDOW_PADDING = " " + "\0" * 24


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the regression coefficients that map their gains to log odds."""

    dictionaries: CompressionDictionaries
    weights: list[float]
    intercept: float


def fit_toxicity(
    labelled: DataFrame,
    documents_per_class: int = 4000,
    max_stems: int = 8000,
    max_words: int = 60_000,
) -> ToxicityModel:
    """Fit a model on rows with a ``toxic`` label of 0 or 1; rows with a null label are ignored.

    The dictionaries are trained on a sample of up to roughly ``documents_per_class`` texts per class. They use the
    ``max_stems`` most discriminative stems, and hard negatives from the ``max_words`` most frequent ordinary words.
    If either class has no examples, every text is scored with the smoothed proportion of toxic labels.
    """
    texts = keyed_texts(
        labelled, (F.col("toxic").cast("int") > 0).alias("toxic")
    ).filter("toxic IS NOT NULL")
    texts = materialize(
        texts.withColumn("fold", F.pmod("doc.stamp", F.lit(_NUM_FOLDS)))
    )
    stem_counts = materialize(
        _count_stems(sample_per_class(texts, "toxic", documents_per_class))
    )
    train = partial(
        _train_dictionaries, stem_counts, max_stems=max_stems, max_words=max_words
    )

    out_of_fold_gains = union_all(
        _measure_compression_gains(
            texts.filter(F.col("fold") == fold).select("toxic", "text"),
            train(set(range(_NUM_FOLDS)) - {fold}),
        )
        for fold in range(_NUM_FOLDS)
    )
    return ToxicityModel(
        train(set(range(_NUM_FOLDS))), *_calibrate(materialize(out_of_fold_gains))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and the number of ``windows`` for every row.

    Windows cover the whole text. A text that is null or has no words has zero windows and is scored as having no
    evidence of toxicity.
    """
    log_odds = sum(
        (
            weight * feature
            for weight, feature in zip(model.weights, _feature_columns())
        ),
        F.lit(model.intercept),
    )
    gains = _measure_compression_gains(
        keyed_texts(docs).select("doc_id", "text"), model.dictionaries
    )
    return gains.select(
        "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "windows"
    )


def _count_stems(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` texts containing each ``stem``, per fold. Whole words end in a space."""

    def extract_stems(word: Column) -> Column:
        whole_word = F.concat(word, F.lit(" "))
        return F.array(
            whole_word, *(F.left(whole_word, F.lit(length)) for length in _STEM_LENGTHS)
        )

    def count_per_fold(in_class: Column) -> Column:
        return F.array(
            *(
                F.count_if(in_class & (F.col("fold") == fold))
                for fold in range(_NUM_FOLDS)
            )
        )

    stems = F.array_distinct(
        F.flatten(F.transform(F.array_distinct("words"), extract_stems))
    )
    return (
        sample.select("toxic", "fold", "text")
        .mapInArrow(_with_words, "toxic boolean, fold long, words array<string>")
        .select("toxic", "fold", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(
            count_per_fold(F.col("toxic")).alias("toxic"),
            count_per_fold(~F.col("toxic")).alias("ordinary"),
        )
    )


def _with_words(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_size(rows):
        words = batches.split_letter_words(batch["text"])
        word_lists = pa.ListArray.from_arrays(
            words.bounds, words.vocabulary.take(words.codes)
        )
        yield batch.drop_columns("text").append_column("words", word_lists)


def _train_dictionaries(
    stem_counts: DataFrame, folds: set[int], max_stems: int, max_words: int
) -> CompressionDictionaries:
    toxic, ordinary = (
        sum(F.col(name)[fold] for fold in folds) for name in ("toxic", "ordinary")
    )
    toxic_total, ordinary_total = (
        total or 1 for total in stem_counts.agg(F.sum(toxic), F.sum(ordinary)).first()
    )

    def log_likelihood_term(observed: Column, total: int) -> Column:
        expected = (toxic + ordinary) * (total / (toxic_total + ordinary_total))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    def collect_top_stems(rows: DataFrame, score: Column, limit: int) -> list[bytes]:
        return list(
            batches.as_bytes(
                rows.orderBy(score.desc(), "stem")
                .limit(limit)
                .select("stem")
                .toArrow()["stem"]
            )
        )

    log_likelihood_ratio = log_likelihood_term(
        toxic, toxic_total
    ) + log_likelihood_term(ordinary, ordinary_total)
    is_discriminative = (log_likelihood_ratio > _MIN_EVIDENCE) & (
        toxic / toxic_total > _MIN_LIFT * ordinary / ordinary_total
    )
    toxic_stems = sorted(
        collect_top_stems(
            stem_counts.filter(is_discriminative), log_likelihood_ratio, max_stems
        )
    )
    common_words = collect_top_stems(
        stem_counts.filter(F.col("stem").endswith(" ") & (ordinary > 0)),
        ordinary,
        max_words,
    )
    # Match offsets are relative to a dictionary's end, so a shared suffix makes ordinary words cost the same in both.
    hard_negatives = _find_hard_negatives(toxic_stems, common_words)
    return CompressionDictionaries(
        toxic=_content([*toxic_stems, *hard_negatives]),
        ordinary=_content(hard_negatives),
    )


def _find_hard_negatives(
    toxic_stems: list[bytes], common_words: list[bytes]
) -> list[bytes]:
    """For each toxic stem n-gram long enough to match, select the most frequent non-toxic word containing it."""

    def extract_ngrams(stem: bytes) -> set[bytes]:
        padded = b" " + stem
        return {
            padded[start : start + size]
            for size in _MATCH_BYTES
            for start in range(len(padded) - size + 1)
        }

    toxic_prefixes = tuple(toxic_stems)
    uncovered = set().union(*map(extract_ngrams, toxic_stems))
    hard_negatives = []
    for word in common_words:
        if (covered := extract_ngrams(word) & uncovered) and not word.startswith(
            toxic_prefixes
        ):
            hard_negatives.append(word)
            uncovered -= covered
    return hard_negatives


def _content(entries: list[bytes]) -> bytes:
    """Join dictionary entries with newlines. Windows contain no newlines, so a match cannot span two entries."""
    return b"".join(b"\n " + entry for entry in entries) + b"\n" * 8


def _measure_compression_gains(
    texts: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Replace ``text`` with its number of ``windows`` and the number ``reaching`` each of ``GAIN_THRESHOLDS``."""
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, windows long, reaching array<long>"
    return texts.mapInArrow(
        partial(_compress_windows, dictionaries=dictionaries), schema
    )


def _compress_windows(
    rows: Iterable[pa.RecordBatch], dictionaries: CompressionDictionaries
) -> Iterator[pa.RecordBatch]:
    compressors = _make_compressor(dictionaries.ordinary), _make_compressor(
        dictionaries.toxic
    )
    for batch in batches.rebatch_by_text_size(rows):
        words = batches.split_letter_words(batch["text"])
        window_counts = -(-words.counts // WINDOW_WORDS)
        bounds = np.append(
            batches.concat_ranges(words.bounds[:-1], window_counts, WINDOW_WORDS),
            len(words.codes),
        )
        windows = batches.as_bytes(
            pc.binary_join_element_wise(
                " ", batches.join_words(words, bounds), _WINDOW_PADDING, ""
            )
        )
        ordinary_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, windows)), np.int64)
            for compressor in compressors
        )

        gains, row_offsets = ordinary_sizes - toxic_sizes, batches.offsets(
            window_counts
        )
        threshold_counts = np.column_stack(
            [
                np.diff(batches.offsets(gains >= threshold)[row_offsets])
                for threshold in GAIN_THRESHOLDS
            ]
        )
        result = batch.drop_columns("text").append_column(
            "windows", pa.array(window_counts)
        )
        yield result.append_column("reaching", pa.array(threshold_counts.tolist()))


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MATCH_BYTES.start,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _feature_columns() -> list[Column]:
    threshold_counts = [
        F.col("reaching")[index] for index in range(len(GAIN_THRESHOLDS))
    ]
    fractions = [count / F.greatest("windows", F.lit(1)) for count in threshold_counts]
    return [
        F.log1p("windows"),
        *map(F.log1p, threshold_counts),
        *map(F.sqrt, fractions),
    ]


def _calibrate(gains: DataFrame) -> tuple[list[float], float]:
    toxic_count, ordinary_count = gains.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not (toxic_count and ordinary_count):
        return [], float(np.log((toxic_count + 1) / (ordinary_count + 1)))
    training = gains.select(
        F.col("toxic").cast("double").alias("label"),
        array_to_vector(F.array(*_feature_columns())).alias("features"),
    )
    model = LogisticRegression(
        regParam=0.1 / (toxic_count + ordinary_count), maxIter=40, tol=1e-4
    ).fit(training)
    return model.coefficients.toArray().tolist(), model.intercept
