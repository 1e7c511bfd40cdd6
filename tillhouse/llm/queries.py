"""Queries that run the corpus operators on a directory with ``documents``, ``labels`` and ``benchmark`` tables.

Each query returns one row per document, or per piece, with digests in place of long texts. Constants ending
in ``_SQL`` are the equivalent DuckDB queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import credentials, pii
from tillhouse.llm.corpus import broadcast_if_small, keyed_texts
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard_join import cluster_near_duplicates
from tillhouse.llm.language import fit_languages, identify_languages
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.packing import place_pieces
from tillhouse.llm.spans import span_report
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.tokens import tokenize_into_pieces
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, including weak credential matches that are linked to one another."""
    docs = read_table(spark, data_dir, "documents")
    return span_report(
        docs, credentials.find_secrets(docs), list(credentials.STRONG_PATTERNS)
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document. No table has labeled spans, so the model is trained on synthetic examples."""
    docs = read_table(spark, data_dir, "documents")
    return span_report(
        docs,
        pii.find_pii(docs, pii.fit_pii(pii.generate_training_examples(docs))),
        list(pii.HIGH_CONFIDENCE_PATTERNS),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM bare
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and return a digest of each remaining text."""
    return _with_digest(remove_repeated_lines(read_table(spark, data_dir, "documents")))


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words that appear in an earlier document, and return a digest of each remaining text."""
    return _with_digest(
        remove_repeated_passages(read_table(spark, data_dir, "documents"))
    )


SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, len(parts) AS n_words, unnest(parts) AS word, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY number
                                          ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, number + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY number ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and neighbor count (Jaccard >= 0.8 on five-word shingles)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop("doc")


NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
          FROM worded)
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.doc_id
)
SELECT doc_id, class_id, n_links, min(doc_id) OVER (PARTITION BY words) AS copy_of, doc_id = class_id AS kept
FROM worded
JOIN (SELECT doc_id, min(other_id) AS class_id FROM reachable GROUP BY doc_id) USING (doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matching item ids and the maximum containment."""
    docs = read_table(spark, data_dir, "documents")
    leaks = (
        find_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            F.array_join(
                F.sort_array(F.collect_list("item_id")).cast("array<string>"), ","
            ).alias("item_ids"),
        )
    )
    joined = (
        keyed_texts(docs)
        .join(leaks, "doc", "left")
        .fillna({"n_items": 0, "containment": 0.0, "item_ids": ""})
    )
    return joined.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "item_ids",
    )


LEAKED_ITEMS_SQL = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words, least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM (SELECT DISTINCT item_id, unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS shingle
          FROM items)
), held AS (
    SELECT DISTINCT doc_id, unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
                 unnest((SELECT list(DISTINCT width) FROM items)) AS width
          FROM documents)
), leaks AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM held JOIN wanted USING (shingle) GROUP BY doc_id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the position of each piece."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return the placed pieces of ``docs``, with a checksum in place of their token ids."""
    pieces = (
        tokenize_into_pieces(docs, SEQUENCE_TOKENS)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return place_pieces(pieces, SEQUENCE_TOKENS).drop("doc")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. One third of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    model = fit_toxicity(
        docs.select("doc_id", "text").join(broadcast_if_small(labels, 64), "doc_id")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. One quarter of the documents is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
