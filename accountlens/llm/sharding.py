"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Documents with identical text form a group. In descending size order, each group is assigned to the shard whose
remaining capacity has the highest dot product with the group's size (Panigrahy et al., "Heuristics for vector bin
packing"). This heuristic is sequential, so it runs in two stages: the few large groups are packed first, and the rest
are hash-partitioned into parallel lanes, each of which fills its own share of the remaining capacity.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.llm.corpus import text_digest, text_or_empty
from accountlens.operators.joins import skew_join
from accountlens.operators.running import Running, Span, with_running_aggregates
from accountlens.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
DIMENSIONS = ("size", "tokens", "rows")
GROUP_KEY = ["digest", "piece"]
# A group is large if it fills this fraction of a shard in any dimension, so there are at most 3 * 64 per shard.
LARGE_GROUP_SHARE = 1 / 64
GROUPS_PER_LANE_AND_SHARD = 500
MAX_LANE_GROUPS = 500_000
PIECES_PER_SHARD = 8
ROWS_PER_SORTED_BLOCK = 50_000
MIN_BLOCKS = 32


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tokens: Column | None = None,
    weights: Sequence[float] = (1.0, 0.05, 0.002),
    max_unsplit_rows: int = 1000,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` from 0 to ``num_shards - 1`` and a contiguous 0-based ``slot`` in it.

    Also returns ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``tokens``, and the text's ``text_crc32`` and ``digest``.
    ``tokens`` is the per-row token count and defaults to the word count. ``weights`` sets the priority of bytes, tokens
    and rows when they cannot all be balanced. Slots are ordered by a hash of the id and digest, so each shard is in
    pseudorandom order.

    Identical texts are colocated unless they exceed both ``max_unsplit_rows`` rows and one shard's bytes, in which case
    they are salted by id. Null text is treated as empty, a null id is treated like any other id, duplicate rows each
    get a slot, and other columns are ignored. The result does not depend on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            F.coalesce(tokens.cast("bigint"), F.lit(0)).alias("tokens"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            text_digest().alias("digest"),
        )
    )
    totals = np.array(
        [total or 1 for total in rows.agg(*_size_aggregates()).first()], float
    )
    salted = _with_pieces(rows, totals[0] / num_shards, max_unsplit_rows)
    groups = materialize(salted.groupBy(*GROUP_KEY).agg(*_size_aggregates()))
    assigned = skew_join(
        salted,
        _pack_groups(groups, num_shards, totals / num_shards, np.array(weights)),
        GROUP_KEY,
        "inner",
    )
    return _with_slots(materialize(assigned), totals[2]).select(
        *rows.columns, "shard", "slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write each row's ``doc_id``, ``text`` and ``slot`` to ``shard=N`` in a new ``output_dir``, sorted by slot."""
    texts = docs.select("doc_id", "text", text_digest().alias("digest")).dropDuplicates(
        ["doc_id", "digest"]
    )
    rows = skew_join(
        assignment.select("doc_id", "digest", "shard", "slot"),
        texts,
        ["doc_id", "digest"],
    ).drop("digest")
    blocks = rows.repartition("shard", F.floor(F.col("slot") / ROWS_PER_SORTED_BLOCK))
    blocks.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


def pack_bins(
    sizes: np.ndarray, free_capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Assign each row of ``sizes`` to a bin and return the bin indices, updating ``free_capacity`` in place."""
    weighted_sizes = sizes * weights
    bin_indices = np.zeros(len(sizes), np.int32)
    for item in np.argsort(-weighted_sizes.sum(axis=1), kind="stable"):
        bin_indices[item] = best_bin = free_capacity.dot(weighted_sizes[item]).argmax()
        free_capacity[best_bin] -= sizes[item]
    return bin_indices


def _size_aggregates() -> list[Column]:
    return [
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("rows"),
    ]


def _with_pieces(
    rows: DataFrame, shard_bytes: float, max_unsplit_rows: int
) -> DataFrame:
    """Add a ``piece`` salt column that splits oversized groups. There are always fewer such groups than shards."""
    groups = rows.groupBy("digest").agg(*_size_aggregates())
    oversized = groups.filter(
        (F.col("size") > shard_bytes) & (F.col("rows") > max_unsplit_rows)
    )
    salt_counts = oversized.select(
        "digest", F.ceil(F.col("size") / shard_bytes * PIECES_PER_SHARD).alias("pieces")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(0))
    return (
        rows.join(F.broadcast(materialize(salt_counts)), "digest", "left")
        .withColumn("piece", salt)
        .drop("pieces")
    )


def _pack_groups(
    groups: DataFrame, num_shards: int, capacity: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Assign a ``shard`` to each group. Sizes are normalised by shard capacity to make the dimensions comparable."""

    def normalise_sizes(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in DIMENSIONS]) / capacity
        )

    def pack_table(
        table: pa.Table, free_capacity: np.ndarray, shard_ids: np.ndarray
    ) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in GROUP_KEY])
        return table.select(GROUP_KEY).append_column(
            "shard",
            pa.array(
                shard_ids[pack_bins(normalise_sizes(table), free_capacity, weights)]
            ),
        )

    is_large = (
        F.greatest(
            *(F.col(name) / limit for name, limit in zip(DIMENSIONS, capacity.tolist()))
        )
        >= LARGE_GROUP_SHARE
    )
    free_capacity = np.ones((num_shards, len(DIMENSIONS)))
    shard_ids = np.arange(num_shards, dtype=np.int32)
    large_assignments = pack_table(
        groups.filter(is_large).toArrow(), free_capacity, shard_ids
    )
    # Skip shards with no byte capacity left; the others split the remaining load in proportion to their free capacity.
    open_shards = shard_ids[free_capacity[:, 0] > 0]
    open_capacity = free_capacity[open_shards].clip(min=1e-12)
    shares = open_capacity / open_capacity.sum(axis=0)

    def pack_lane(lane_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        # Each lane breaks ties in its own order, so that the lanes' remainders do not skew the same shards.
        order = np.random.default_rng(lane_key[0].as_py()).permutation(len(open_shards))
        return pack_table(
            table,
            shares[order] * np.array(list(map(math.fsum, normalise_sizes(table).T))),
            open_shards[order],
        )

    num_lanes = max(
        1,
        math.ceil(
            groups.count()
            / min(GROUPS_PER_LANE_AND_SHARD * num_shards, MAX_LANE_GROUPS)
        ),
    )
    small_groups = (
        groups.filter(~is_large)
        .withColumn("lane", F.pmod(F.xxhash64(*GROUP_KEY), F.lit(num_lanes)))
        .groupBy("lane")
    )
    schema = "digest binary, piece bigint, shard int"
    return small_groups.applyInArrow(pack_lane, schema).unionByName(
        groups.sparkSession.createDataFrame(large_assignments, schema)
    )


def _with_slots(assigned: DataFrame, total_rows: float) -> DataFrame:
    """Add a per-shard row number, ``slot``, computed in enough blocks to scale even if one shard holds all rows."""
    num_blocks = max(MIN_BLOCKS, math.ceil(total_rows / ROWS_PER_SORTED_BLOCK))
    hashed = assigned.withColumn("draw", F.xxhash64("doc_id", "digest")).withColumn(
        "block", F.pmod("draw", F.lit(num_blocks))
    )
    position = Running(F.sum, F.lit(1), Span.THROUGH)
    numbered = with_running_aggregates(
        hashed,
        ["shard"],
        ["block", "draw", "doc_id"],
        F.col("block"),
        position=position,
    )
    return numbered.withColumn("slot", F.col("position") - 1)
