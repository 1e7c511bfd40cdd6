"""End-to-end tests for the built-in corpus queries and the pipeline."""

import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    query_rows,
    collect_rows,
)
from tests.llm.corpora import make_docs_df, edge_case_rows, random_text
from tillhouse.llm import queries
from tillhouse.session import materialize

QUERIES_WITH_SQL = [
    (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
    (queries.line_dedup, queries.LINE_DEDUP_SQL),
    (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    (queries.jaccard_join, queries.NEAR_DUPLICATE_CLUSTERS_SQL),
    (queries.benchmark_decontamination, queries.LEAKED_ITEMS_SQL),
]
QUERIES_WITHOUT_SQL = [
    queries.secret_scan,
    queries.personal_data_scan,
    queries.best_fit_packing,
    queries.toxicity_scores,
    queries.language_id,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_documents(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("no_documents")
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(Path(small_dir, name)).slice(0, 0), output_dir / name
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    assert_matches_sql(
        query(spark, str(data_root / "sf0.01")), sql, str(data_root / "sf0.01")
    )


@pytest.mark.parametrize(
    "query", [*(query for query, _ in QUERIES_WITH_SQL), *QUERIES_WITHOUT_SQL]
)
def test_empty_tables_give_empty_results(spark, no_documents, query):
    result_df = query(spark, no_documents)
    assert result_df.dtypes[0] == ("doc_id", "bigint") and result_df.collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, large_dir):
    labels = dict(query_rows(large_dir, "SELECT doc_id, lang FROM documents"))
    rows = collect_rows(queries.language_id(spark, large_dir))
    assert {row[:2] for row in rows} == {
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    }
    is_correct = [
        language == labels[doc_id] for doc_id, held_out, language, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = dict(query_rows(large_dir, "SELECT doc_id, toxic FROM labels"))
    rows = collect_rows(queries.toxicity_scores(spark, large_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    true_pos, false_pos, false_neg = (
        outcomes.count(outcome) for outcome in [(1, 1), (0, 1), (1, 0)]
    )
    assert true_pos >= 0.95 * (true_pos + false_pos) and true_pos >= 0.8 * (
        true_pos + false_neg
    )


def test_pipeline_packs_sequences_without_gaps(spark, data_root):
    chunks = collect_rows(
        corpus_pipeline.run(spark, str(data_root / "sf0.01")).select(
            "sequence_id", "offset", "length"
        )
    )
    token_counts = {}
    for sequence_id, offset, length in sorted(chunks):
        assert token_counts.get(sequence_id, 0) == offset
        token_counts[sequence_id] = offset + length
    assert (
        max(token_counts.values()) <= 4096
        and len(token_counts) <= sum(token_counts.values()) // 4096 + 2
    )


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    item = random_text(1, 20)
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    texts = [
        "12 34",
        random_text(2, 80),
        random_text(2, 80) + "\n",
        random_text(3, 80),
        random_text(3, 79),
        f"{random_text(4, 90)} {item}",
    ]
    rows = [
        (n, text, None if n == 3 else "w")
        for n, text in [*enumerate(texts), *edge_case_rows(random_text(5, 9))]
    ]
    docs = make_docs_df(spark, rows, lang=pa.string()).filter(
        "doc_id IS DISTINCT FROM 9005 AND NOT nvl(doc_id < 0, false)"
    )

    ids_by_stage = [
        [1, 2, 3, 4, 5, 9004, 9004, None],
        [2, 3, 4, 5, 9004],
        [2, 3, 5, 9004],
        [2, 3, 9004],
        [2, 3, 9004],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ids_by_stage, strict=True
    ):
        result_df = materialize(stage(spark, docs, str(tmp_path)))
        assert_rows_equal(
            result_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )
        assert result_df.dtypes == docs.dtypes or name == "best_fit_packing"
        docs = result_df
