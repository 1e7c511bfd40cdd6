"""Find cliques of mutually similar texts without pairwise comparison.

Jaccard distance is a metric. By the triangle inequality, texts within half the maximum distance of a *centre* are
within that maximum of each other, so n comparisons establish n (n - 1) / 2 edges. Any shingle set can be the centre,
so the heuristic that selects it only affects how much work is saved and never produces false positives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import batches, minhash
from tillhouse.llm.corpus import KEY_TYPE, lookup_texts
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.operators.frames import join_skewed
from tillhouse.session import materialize

# Texts sampled per group. A majority vote on their shingles builds the centre and filters out individual edits.
_NUM_VOTERS = 5
_BLOCK_KEYS = ["group", "block"]


def find_cliques(
    texts: DataFrame,
    bucket_members: DataFrame,
    num_blocks: Column,
    rule: SimilarityConfig,
) -> DataFrame:
    """Return each clique member's ``doc``, its ``clique`` (the smallest key) and ``links`` (other members' row count).

    ``bucket_members`` has one row per ``doc`` and large ``bucket``, with its ``copies`` and ``shingles`` counts. The
    aggregate ``num_blocks`` computes how many tasks a group of these rows needs. Cliques are disjoint.
    """
    members = materialize(_assign_groups(bucket_members))
    groups = members.groupBy("group").agg(
        num_blocks.alias("blocks"), _sample_voters().alias("voters")
    )
    assigned_block = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    near_centre = materialize(
        join_skewed(members, groups, "group", "left")
        .join(lookup_texts(texts, members), "doc")
        .withColumn("votes", F.array_contains("voters", F.col("doc")))
        .withColumn(
            "block",
            F.explode(
                F.when(F.col("votes"), all_blocks).otherwise(F.array(assigned_block))
            ),
        )
        .select(
            *_BLOCK_KEYS,
            "doc",
            "copies",
            "votes",
            (F.col("block") == assigned_block).alias("judged"),
            "text",
        )
        .repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS)
        .mapInArrow(
            partial(_filter_near_centre, rule=rule),
            f"group long, doc {KEY_TYPE}, copies long",
        )
    )
    cliques = near_centre.groupBy("group").agg(
        F.min("doc").alias("clique"), F.sum("copies").alias("rows")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return materialize(
        join_skewed(near_centre, cliques, "group", "left").select(
            "doc", "clique", link_count
        )
    )


def _assign_groups(bucket_members: DataFrame) -> DataFrame:
    """Assign each text to the ``group`` of the most frequent representative among its buckets.

    A bucket's representative is the member that appears in the most large buckets.
    """
    weighted = bucket_members.withColumn(
        "weight", F.count("*").over(Window.partitionBy("doc"))
    )
    representative = F.max(F.struct("weight", F.xxhash64("doc").alias("name")))["name"]
    return (
        join_skewed(
            weighted,
            weighted.groupBy("bucket").agg(representative.alias("group")),
            "bucket",
            "left",
        )
        .groupBy("doc", "copies", "shingles", "weight")
        .agg(F.mode("group", deterministic=True).alias("group"))
    )


def _sample_voters() -> Column:
    """Return an aggregate that selects the highest-weight document in each of ``_NUM_VOTERS`` hash slots."""
    slot = F.pmod(F.hash("doc"), F.lit(_NUM_VOTERS))
    sort_key = F.struct("weight", "doc")
    return F.array_compact(
        F.array(
            *(F.max(F.when(slot == i, sort_key))["doc"] for i in range(_NUM_VOTERS))
        )
    )


def _filter_near_centre(
    rows: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_group(rows, _BLOCK_KEYS, "text"):
        sets, num_shingles = minhash.shingle_sets(
            batches.split_words(pc.utf8_lower(batch["text"])), rule.shingle_words
        )
        is_voter, is_candidate = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("votes", "judged")
        )
        sizes = np.array([len(shingles) for shingles in sets])
        jaccard = np.zeros(len(batch))
        for start, end in pairwise(batches.group_bounds(batch, _BLOCK_KEYS)):
            voter_sets = [sets[row] for row in range(start, end) if is_voter[row]]
            centre = 2 * np.bincount(
                np.concatenate(voter_sets), minlength=num_shingles
            ) > len(voter_sets)
            intersection = np.array(
                [np.count_nonzero(centre[shingles]) for shingles in sets[start:end]]
            )
            jaccard[start:end] = intersection / (
                np.count_nonzero(centre) + sizes[start:end] - intersection
            )
        yield batch.select(["group", "doc", "copies"]).filter(
            is_candidate & (jaccard > (1 + rule.threshold) / 2)
        )
