"""Self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Texts with identical word sequences are deduplicated. Only the first, their representative, is processed further.
2. Representatives whose MinHash signatures match in a band share an LSH bucket.
3. Large buckets are searched for ``cliques``, whose links are counted without enumerating their pairs.
4. Large buckets are split into blocks, and each pair of blocks forms a *tile* unless both belong to the bucket's
   largest clique. This keeps tasks small under skew, and a bucket that is a single clique needs no tiles.
5. Within a tile, signatures are compared incrementally, and pairs are pruned as soon as they are unlikely to match.
6. The texts of the remaining pairs are shuffled once per tile, and their shingles are compared exactly.

Pairs are stored as adjacency lists of tile-local indices (``seat``). Only ``find_similar_pairs`` expands them to rows.

Texts are lowercased and split on ASCII whitespace. A text shorter than a shingle is treated as a single shingle,
so it matches only its exact duplicates. Null, empty and blank texts are duplicates of one another.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import batches, minhash
from tillhouse.llm.cliques import find_cliques
from tillhouse.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    doc_id_from_key,
    keyed_texts,
    lookup_texts,
    exclude_documents,
)
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import join_skewed
from tillhouse.session import materialize

MAX_BLOCK_TEXTS = 512
MAX_BLOCK_SHINGLES = 500_000
_PAIR_BATCH_SIZE = 1 << 16
_TILE_KEYS = ["band", "bucket", "low_block", "high_block"]
_CANDIDATE_SCHEMA = (
    f"band int, bucket long, low_block long, high_block long, doc {KEY_TYPE}, copies long, "
    "seat int, partners array<int>"
)
_LINK_COUNT_SCHEMA = f"doc {KEY_TYPE}, leader {KEY_TYPE}, links long"


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``class_id``, ``n_links``, ``copy_of`` and ``kept`` for every row.

    A cluster is a connected component of the similarity graph. ``class_id`` is its smallest id, whose row is ``kept``.
    ``n_links`` counts the other rows similar to this one, including exact duplicates and repeated rows, and
    ``copy_of`` is the id of its representative.
    """
    members, cliques, tiles = _generate_candidates(docs, rule, with_cliques=True)
    tile_links = materialize(
        tiles.mapInArrow(partial(_count_links, rule=rule), _LINK_COUNT_SCHEMA)
    )
    all_links = tile_links.unionByName(cliques.withColumnRenamed("clique", "leader"))
    roots = connected_components(all_links.select("doc", "leader")).withColumnRenamed(
        "node", "doc"
    )
    link_counts = (
        all_links.groupBy("doc")
        .agg(F.sum("links").alias("links"))
        .join(roots, "doc", "left")
    )
    return (
        join_skewed(
            members,
            link_counts.withColumnRenamed("doc", "original"),
            "original",
            "left",
        )
        .withColumn("root", F.coalesce("root", "original"))
        .select(
            "doc",
            doc_id_from_key("doc").alias("doc_id"),
            doc_id_from_key("root").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            doc_id_from_key("original").alias("copy_of"),
            (F.col("doc") == F.col("root")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, with all columns. Repeats of a kept row are preserved."""
    return exclude_documents(
        docs, cluster_near_duplicates(docs, rule).filter("NOT kept")
    )


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` (the larger id) and ``jaccard`` for every similar pair of representatives.

    A group of n mutually similar texts produces n (n - 1) / 2 rows. Prefer ``cluster_near_duplicates`` where possible.
    """
    _, _, tiles = _generate_candidates(docs, rule, with_cliques=False)
    pairs = tiles.mapInArrow(
        partial(_emit_similar_pairs, rule=rule),
        f"one {KEY_TYPE}, other {KEY_TYPE}, jaccard double",
    )
    ordered_pairs = pairs.withColumns(
        {"one": F.least("one", "other"), "other": F.greatest("one", "other")}
    )
    return ordered_pairs.select(
        doc_id_from_key("one").alias("doc_id"),
        doc_id_from_key("other").alias("other_id"),
        "jaccard",
    )


def _generate_candidates(
    docs: DataFrame, rule: SimilarityConfig, with_cliques: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return duplicate groups (``doc``, ``original``, ``copies``), cliques and per-tile candidates with their texts."""
    texts = keyed_texts(docs).select("doc", "text")
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signature_batches, rule=rule),
            f"doc {KEY_TYPE}, digest binary, shingles long, signature binary",
        )
    )
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc").alias("original"), F.count("*").alias("copies")
    )
    members = materialize(
        join_skewed(
            signatures.select("doc", "digest"), digest_groups, "digest", "left"
        ).drop("digest")
    )
    representatives = (
        signatures.drop("digest")
        .distinct()
        .join(members.filter("doc = original").distinct(), "doc")
    )

    entries = representatives.select(
        "doc",
        "copies",
        "shingles",
        F.posexplode(_band_buckets(rule)).alias("band", "bucket"),
    )
    bucket_sizes = (
        entries.groupBy("bucket").agg(*_size_aggregates()).filter("texts > 1")
    )
    buckets = materialize(
        bucket_sizes.withColumn(
            "blocks", _num_blocks(F.col("texts"), F.col("shingles"))
        )
    )
    large_buckets = buckets.filter((F.col("blocks") > 1) & F.lit(with_cliques)).select(
        "bucket"
    )
    large_bucket_entries = materialize(
        join_skewed(
            entries.drop("band"),
            broadcast_if_small(large_buckets, 64),
            "bucket",
            "left_semi",
        )
    )
    cliques = find_cliques(
        texts, large_bucket_entries, _num_blocks(*_size_aggregates()), rule
    )

    block_counts = broadcast_if_small(buckets.select("bucket", "blocks"), 64)
    bucketed_docs = join_skewed(
        entries.select("doc", "band", "bucket"), block_counts, "bucket"
    )
    candidates = _assign_tiles(
        join_skewed(
            bucketed_docs,
            broadcast_if_small(
                materialize(_find_bucket_cores(buckets, large_bucket_entries, cliques))
            ),
            "bucket",
            "left",
        )
        .join(
            representatives.join(cliques.select("doc", "clique"), "doc", "left"), "doc"
        )
        .withColumn("clique", F.coalesce("clique", "doc"))
    )
    pruned_candidates = materialize(
        candidates.mapInArrow(partial(_prune_candidates, rule=rule), _CANDIDATE_SCHEMA)
    )
    tiles = (
        pruned_candidates.join(lookup_texts(texts, pruned_candidates), "doc")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "seat")
    )
    return members, cliques, tiles


def _band_buckets(rule: SimilarityConfig) -> Column:
    """Hash each band of ``signature`` to an LSH bucket."""
    band_bytes = 4 * rule.band_values
    return F.transform(
        F.sequence(F.lit(0), F.lit(rule.bands - 1)),
        lambda band: F.xxhash64(
            band, F.col("signature").substr(band * band_bytes + 1, F.lit(band_bytes))
        ),
    )


def _size_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("texts"), F.sum("shingles").alias("shingles")


def _num_blocks(num_texts: Column, num_shingles: Column) -> Column:
    return F.ceil(
        F.greatest(num_texts / MAX_BLOCK_TEXTS, num_shingles / MAX_BLOCK_SHINGLES)
    )


def _find_bucket_cores(
    buckets: DataFrame, large_bucket_entries: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Return each bucket's largest clique (``core``) and block counts for it (``inner``) and the rest (``outer``)."""
    clique_sizes = (
        large_bucket_entries.join(cliques, "doc")
        .groupBy("bucket", "clique")
        .agg(*_size_aggregates())
    )
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(F.struct("texts", "shingles", "clique")).alias("core")
    )
    num_core_texts = F.col("core.texts")
    num_core_shingles = F.col("core.shingles")
    return largest_cliques.join(buckets.filter("blocks > 1"), "bucket").select(
        "bucket",
        F.col("core.clique").alias("core"),
        _num_blocks(num_core_texts, num_core_shingles).alias("inner"),
        _num_blocks(
            F.col("texts") - num_core_texts, F.col("shingles") - num_core_shingles
        ).alias("outer"),
    )


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each signature to its tiles, then partition and sort by tile. Core blocks are numbered last."""
    in_core = F.col("clique").eqNullSafe(F.col("core"))
    doc_hash = F.xxhash64("doc")
    outer_blocks = F.coalesce("outer", "blocks")
    inner_blocks = F.coalesce("inner", F.lit(0))
    return (
        entries.withColumn(
            "block",
            F.when(in_core, outer_blocks + F.pmod(doc_hash, inner_blocks)).otherwise(
                F.pmod(doc_hash, outer_blocks)
            ),
        )
        .filter(outer_blocks > 0)
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_core, outer_blocks).otherwise(outer_blocks + inner_blocks)
                    - 1,
                )
            ),
        )
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .select(*_TILE_KEYS, "doc", "copies", "clique", "block", "signature")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block", "doc")
    )


def _compute_signature_batches(
    rows: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_size(rows):
        words = batches.split_words(pc.utf8_lower(batch["text"]))
        starts, ends, bounds = minhash.shingle_spans(words, rule.shingle_words)
        hashes = batches.SpanHashes(batches.word_hashes(words)).of(starts, ends)
        signatures = minhash.compute_signatures(
            hashes, bounds, rule.bands * rule.band_values
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": [
                    xxhash.xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(bounds)
                ],
                "shingles": np.diff(bounds),
                "signature": [row.tobytes() for row in signatures],
            }
        )


def _prune_candidates(
    rows: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of pairs that survive pruning, each with its tile-local index and those of its later neighbours."""
    for batch in batches.rebatch_by_group(rows, _TILE_KEYS, "signature"):
        signatures = np.frombuffer(
            b"".join(batches.as_bytes(batch["signature"])), np.uint32
        ).reshape(len(batch), -1)
        row_indices = np.arange(len(batch))
        tile_start, tile_end = _group_bounds_per_row(batch, _TILE_KEYS)
        # A single-block tile pairs rows within that block. A two-block tile only pairs rows across the blocks.
        is_single_block = (
            batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        )
        first_candidate = np.where(
            is_single_block,
            row_indices + 1,
            _group_bounds_per_row(batch, [*_TILE_KEYS, "block"])[1],
        )
        pair_counts = tile_end - first_candidate

        clique_ordinal, clique_stamp = (
            field.to_numpy() for field in batch["clique"].flatten()
        )
        retained_pairs = []
        for chunk in batches.chunk_by_size(pair_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(row_indices[chunk], pair_counts[chunk])
            right = batches.concat_ranges(first_candidate[chunk], pair_counts[chunk])
            is_cross_clique = (clique_ordinal[left] != clique_ordinal[right]) | (
                clique_stamp[left] != clique_stamp[right]
            )
            retained_pairs.append(
                minhash.prune_candidate_pairs(
                    signatures,
                    batch["band"].to_numpy(),
                    left[is_cross_clique],
                    right[is_cross_clique],
                    rule,
                )
            )
        left, right = map(np.concatenate, zip(*retained_pairs))
        local_indices = (row_indices - tile_start).astype(np.int32)
        neighbours = pa.ListArray.from_arrays(
            batches.offsets(np.bincount(left, minlength=len(batch))),
            local_indices[right],
        )
        indexed_batch = batch.select([*_TILE_KEYS, "doc", "copies"]).append_column(
            "seat", pa.array(local_indices)
        )
        yield indexed_batch.append_column("partners", neighbours).take(
            np.union1d(left, right)
        )


def _group_bounds_per_row(
    batch: pa.RecordBatch, keys: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    bounds = batches.group_bounds(batch, keys)
    return np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(
        bounds[1:], np.diff(bounds)
    )


def _verify_pairs(
    batch: pa.RecordBatch, rule: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the exact Jaccard similarity of each candidate pair that meets the threshold."""
    shingle_sets, num_shingle_ids = minhash.shingle_sets(
        batches.split_words(pc.utf8_lower(batch["text"])), rule.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    tile_prefix = _group_bounds_per_row(batch, _TILE_KEYS)[0] << 32
    left = pc.list_parent_indices(batch["partners"]).to_numpy()
    right = np.searchsorted(
        tile_prefix + batch["seat"].to_numpy(),
        tile_prefix[left] + batch["partners"].flatten().to_numpy(),
    )

    intersection_sizes = np.zeros(len(left), np.int64)
    left_mask = np.zeros(num_shingle_ids, np.int32)
    for start, end in pairwise(
        [*np.flatnonzero(batches.group_start_mask(left)), len(left)]
    ):
        left_shingles, neighbours = shingle_sets[left[start]], right[start:end]
        left_mask[left_shingles] = 1
        matches = left_mask[
            np.concatenate(
                [shingle_sets[neighbour] for neighbour in neighbours.tolist()]
            )
        ]
        intersection_sizes[start:end] = np.add.reduceat(
            matches, batches.offsets(sizes[neighbours])[:-1]
        )
        left_mask[left_shingles] = 0

    jaccard = intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
    is_similar = jaccard >= rule.threshold
    return left[is_similar], right[is_similar], jaccard[is_similar]


def _emit_similar_pairs(
    rows: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_group(rows, _TILE_KEYS, "text"):
        left, right, jaccard = _verify_pairs(batch, rule)
        yield pa.record_batch(
            {
                "one": batch["doc"].take(left),
                "other": batch["doc"].take(right),
                "jaccard": jaccard,
            }
        )


def _count_links(
    rows: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each matched document's count of similar rows in its tile and its local component root (``leader``)."""
    for batch in batches.rebatch_by_group(rows, _TILE_KEYS, "text"):
        left, right, _ = _verify_pairs(batch, rule)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        link_counts = np.zeros(len(batch), np.int64)
        np.add.at(link_counts, src, batch["copies"].to_numpy()[dst])
        roots = batch["doc"].take(_component_roots(len(batch), src, dst))
        yield pa.record_batch(
            {"doc": batch["doc"], "leader": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Edges must be given in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
