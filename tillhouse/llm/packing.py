"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Packing is global. The plan is computed from a histogram of piece lengths, which has at most ``capacity`` rows;
each piece is then assigned a position based on its length and its rank among pieces of that length.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.bin_plan import Placement, plan_packing
from tillhouse.llm.corpus import broadcast_if_small
from tillhouse.llm.tokens import tokenize_into_pieces
from tillhouse.session import materialize, get_shuffle_partitions


def pack_documents(
    docs: DataFrame, capacity: int = 4096, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, token ``ids``, and ``pieces`` with their offsets and documents.

    ``ids`` is encoded as in ``tokenize_into_pieces``. Every input row is packed: null or empty text becomes a single
    end token, and duplicate rows are packed once per occurrence.
    """
    placed = place_pieces(
        tokenize_into_pieces(docs, capacity, tokenizer_path), capacity
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have ``doc``, ``piece``, ``length`` and any payload.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are placed deterministically by
    key, regardless of input row order.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    plan = _build_plan_df(
        spark,
        plan_packing(dict(materialized.groupBy("length").count().collect()), capacity),
    )

    # Rank within shards of each length to avoid skew: otherwise one task would rank all of the most common length.
    shard = F.pmod(F.xxhash64("doc", "piece"), F.lit(get_shuffle_partitions(spark)))
    sharded = materialized.select(
        F.struct("*").alias("row"), "length", shard.alias("shard")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    rank_in_shard = (
        F.row_number().over(
            Window.partitionBy("length", "shard").orderBy("row.doc", "row.piece")
        )
        - 1
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        sharded.join(shard_offsets, ["length", "shard"])
        .withColumn("rank", F.col("before") + rank_in_shard)
        .join(broadcast_if_small(plan), "length")
        .filter(
            (relative_rank >= 0) & (relative_rank < F.col("sequences") * F.col("each"))
        )
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, F.col("each"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + relative_rank % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def _build_plan_df(spark: SparkSession, plan: list[Placement]) -> DataFrame:
    """Build a DataFrame of placements, each with the ``first_rank`` of the pieces assigned to it."""
    assigned_counts, first_ranks = Counter(), []
    for placement in plan:
        first_ranks.append(assigned_counts[placement.length])
        assigned_counts[placement.length] += placement.sequences * placement.each
    columns = {
        name: [getattr(placement, name) for placement in plan]
        for name in Placement._fields
    }
    columns["first_rank"] = first_ranks
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )
