"""Language identification using unigram models over a pretrained subword vocabulary.

Each language assigns a probability to every piece. A word's probability is the product of its piece probabilities,
summed over all segmentations (Kudo, "Subword Regularization", 2018). Pieces never cross word boundaries. The
probabilities are fitted by expectation maximisation, with one Spark job per iteration. The vocabulary stays fixed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import batches
from tillhouse.llm.corpus import (
    KEY_TYPE,
    doc_id_from_key,
    keyed_texts,
    sample_per_class,
    get_vocabulary_path,
    exclude_documents,
)
from tillhouse.llm.lattice import Lattice, PieceTrie
from tillhouse.session import materialize

UNDETERMINED = "und"

# Probability mass spread uniformly over all pieces. It is the same for all languages, so unseen pieces add no bias.
_SMOOTHING = 0.01
_MAX_LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has shape ``(len(pieces), len(languages))``."""

    languages: list[str]
    pieces: list[bytes]
    log_probs: np.ndarray


def fit_languages(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 1500,
    steps: int = 3,
) -> LanguageModel:
    """Fit a unigram model for each ``lang`` on a sample of up to roughly ``documents_per_language`` texts.

    ``vocabulary_path`` points to a SentencePiece model. Rows with no ``lang`` or no letters are ignored.
    """
    pieces = read_pieces(vocabulary_path or get_vocabulary_path("piece_bpe_32k.model"))
    sample = sample_per_class(
        keyed_texts(labelled_docs, F.col("lang").cast("string")),
        "lang",
        documents_per_language,
    )
    word_counts = materialize(
        sample.filter(F.col("text").rlike(r"\p{L}"))
        .select("lang", "text")
        .mapInArrow(_count_words, "lang string, word string, occurrences long")
        .groupBy("lang", "word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )

    model = LanguageModel(
        languages,
        pieces,
        np.full((len(pieces), len(languages)), -np.log(len(pieces)), np.float32),
    )
    for _ in range(steps if languages else 0):
        partial_counts = word_counts.mapInArrow(
            partial(_expectation_step, model=model),
            "piece long, language long, uses double",
        )
        piece_ids, language_ids, expected_counts = (
            partial_counts.groupBy("piece", "language").sum("uses").toArrow().columns
        )
        counts = np.zeros(model.log_probs.shape)
        counts[piece_ids.to_numpy(), language_ids.to_numpy()] = (
            expected_counts.to_numpy()
        )
        probs = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(
            pieces
        )
        model = LanguageModel(languages, pieces, np.log(probs).astype(np.float32))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc``, ``doc_id``, the most likely language (``lang_pred``) and its posterior (``score``) per row.

    The prior is uniform, and ties go to the first language by name. Texts that are null or have no letters are
    labelled ``und`` with score 0, as are all texts if the model has no languages.
    """
    texts = keyed_texts(docs).select(
        "doc", "text", F.col("text").rlike(r"\p{L}").alias("has_letter")
    )
    predictions = texts.mapInArrow(
        partial(_predict_languages, model=model),
        f"doc {KEY_TYPE}, lang_pred string, score double",
    )
    return predictions.select(
        "doc", doc_id_from_key("doc").alias("doc_id"), "lang_pred", "score"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows whose language is undetermined or scores below ``min_score``, preserving all columns."""
    is_unidentified = (F.col("lang_pred") == UNDETERMINED) | (
        F.col("score") < min_score
    )
    return exclude_documents(
        docs, identify_languages(docs, model).filter(is_unidentified)
    )


def read_pieces(path: str) -> list[bytes]:
    """Return a SentencePiece model's lowercased pieces plus all single bytes. A space marks the start of a word."""
    vocabulary = SentencePieceProcessor(model_file=path)
    special_checks = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_byte)
    regular_ids = (
        piece_id
        for piece_id in range(len(vocabulary))
        if not any(check(piece_id) for check in special_checks)
    )
    pieces = {
        vocabulary.id_to_piece(piece_id).replace("▁", " ").lower().encode()
        for piece_id in regular_ids
    }
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


def _count_words(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches.rebatch_by_text_size(rows)):
        words = batches.split_letter_words(batch["text"])
        lang = pa.repeat(language, len(words.vocabulary))
        yield pa.record_batch(
            {
                "lang": lang,
                "word": words.vocabulary,
                "occurrences": np.bincount(words.codes),
            }
        )


def _expectation_step(
    rows: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    trie = PieceTrie(model.pieces)
    counts = np.zeros(model.log_probs.shape)
    for language, batch in _split_by_language(rows):
        language_id = model.languages.index(language)
        log_probs = model.log_probs[:, language_id].astype(np.float64)
        counts[:, language_id] += Lattice(batch["word"], trie).expected_counts(
            log_probs, batch["occurrences"].to_numpy()
        )
    piece, language = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": piece, "language": language, "uses": counts[piece, language]}
    )


def _split_by_language(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in rows:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _predict_languages(
    rows: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    trie = PieceTrie(model.pieces)
    labels = pa.array([UNDETERMINED, *model.languages])
    for batch in batches.rebatch_by_text_size(rows, 2 * batches.SLICE_BYTES):
        posteriors = np.zeros((len(batch), len(labels)))
        if model.languages:
            log_likelihoods = _log_likelihoods(
                batches.split_letter_words(batch["text"]), model, trie
            )
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            posteriors[:, 1:] = odds / odds.sum(axis=1, keepdims=True)
        posteriors[~batch["has_letter"].to_numpy(zero_copy_only=False)] = 0
        predicted_ids = posteriors.argmax(axis=1)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "lang_pred": labels.take(predicted_ids),
                "score": posteriors.max(axis=1),
            }
        )


def _log_likelihoods(
    words: batches.TokenizedTexts, model: LanguageModel, trie: PieceTrie
) -> np.ndarray:
    """Return log-likelihoods with one row per text and one column per language. Each distinct word is scored once."""
    word_scores = np.empty((len(model.languages), len(words.vocabulary)), np.float32)
    cell_counts = pc.binary_length(words.vocabulary).to_numpy() * len(model.languages)
    for chunk in batches.chunk_by_size(cell_counts, _MAX_LATTICE_CELLS):
        word_scores[:, chunk] = (
            Lattice(words.vocabulary[chunk], trie).log_likelihoods(model.log_probs).T
        )
    text_indices = words.owners
    return np.column_stack(
        [
            np.bincount(text_indices, scores[words.codes], len(words.counts))
            for scores in word_scores
        ]
    )
