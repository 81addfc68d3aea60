"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet).

Codes are split into m segments, each with a hash table. Two codes at distance d differ by at most d / m in some
segment, so probing the tables at increasing radii finds codes in order of distance. A query stops as soon as its k-th
verified distance is within the range that the probes have fully covered.

The corpus is partitioned into shards and the queries into blocks. A task indexes one shard for one block, and the
per-shard top k results are merged. A shard's k-th neighbour is much further away than the global one, so while many
queries remain, the radius is increased in rounds across all shards and queries that already have k neighbours stop.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from accountlens.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    concat_ranges,
    lengths_to_row_indices,
    chunk_by_weight,
)
from accountlens.llm.texts import to_binary_array, flatten_text_bytes, text_udf
from accountlens.operators.joins import skew_join, union_all
from accountlens.sources.scratch import materialize

MAX_SHARD_ROWS = 1 << 19
MAX_BLOCK_QUERIES = 1 << 16
QUERY_BATCH_SIZE = 1024
CANDIDATE_BATCH_SIZE = 1 << 19
MIN_SEGMENT_BITS = 4


def sign_code(vector: Column | str) -> Column:
    """Quantize ``vector`` to one bit per component, set if it is positive. A null vector gives an empty code."""

    def encode(vectors: pa.ListArray) -> pa.Array:
        lengths = list_lengths(vectors)
        offsets = lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], lengths)] = (
            vectors.flatten().to_numpy(zero_copy_only=False) > 0
        )
        return to_binary_array(np.packbits(bits).tobytes(), offsets).cast(pa.binary())

    return text_udf(encode, "binary")(vector)


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    max_shard_rows: int = MAX_SHARD_ROWS,
    max_block_queries: int = MAX_BLOCK_QUERIES,
) -> DataFrame:
    """Find each query's ``k`` nearest ``corpus`` rows by Hamming distance. Both inputs need ``id`` and ``code``.

    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and ``distance``. Ties go to the smaller id, and a query
    that is in the corpus matches itself. Rows with a null id, or a null or empty code, are dropped from both inputs.
    Duplicate ids keep only their greatest code. Shorter codes are padded with zero bits. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = _clean_codes(queries), _clean_codes(corpus)
    # Deduplicate queries by code, keeping the smallest id, so that each code is searched only once.
    unique_queries = materialize(queries.groupBy("code").agg(F.min("id").alias("id")))
    (num_pending, query_width), (corpus_size, corpus_width) = (
        df.agg(F.count("*"), F.coalesce(F.max(F.length("code")), F.lit(1))).first()
        for df in (unique_queries, corpus)
    )
    width = max(query_width, corpus_width)
    shards = _ShardedCodes(
        corpus, _partition_count(corpus, corpus_size, max_shard_rows), width, k
    )

    # Increasing every segment's radius by one bit extends the covered distance by this much.
    distance_step = _segment_count(8 * width, corpus_size // shards.count)
    pending = unique_queries
    results = []
    max_distance = 2 * distance_step - 1
    while num_pending > max_block_queries and max_distance < 8 * width:
        neighbours = materialize(
            shards.search(
                pending,
                _partition_count(pending, num_pending, max_block_queries),
                max_distance,
            )
        )
        completed_ids = neighbours.filter(F.col("rank") == k).select("id")
        results.append(neighbours.join(completed_ids, "id", "left_semi"))
        pending = materialize(pending.join(completed_ids, "id", "left_anti"))
        num_pending = pending.count()
        max_distance = max_distance + distance_step
    results.append(
        shards.search(
            pending,
            _partition_count(pending, num_pending, max_block_queries),
            8 * width,
        )
    )

    query_mapping = skew_join(
        queries.withColumnRenamed("id", "query_id"), unique_queries, "code", "inner"
    )
    return skew_join(query_mapping, union_all(results), "id", "inner").select(
        "query_id", "rank", "neighbour_id", "distance"
    )


@dataclass(frozen=True)
class _ShardedCodes:
    """Corpus ``rows`` with codes of at most ``width`` bytes, hash-partitioned into ``count`` shards."""

    rows: DataFrame
    count: int
    width: int
    k: int

    def search(
        self, queries: DataFrame, num_blocks: int, max_distance: int
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours within ``max_distance`` for each query ``id``."""
        width, k = self.width, self.k

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = [np.zeros((3, 0), np.int64)]
            if block.num_rows and shard.num_rows:
                index = MultiIndex(
                    _pad_codes(shard["code"], width), shard["id"].to_numpy(), k
                )
                codes = _pad_codes(block["code"], width)
                ids = block["id"].to_numpy()
                for start in range(0, len(ids), QUERY_BATCH_SIZE):
                    query_indices, neighbour_ids, distances = index.search(
                        codes[start : start + QUERY_BATCH_SIZE], max_distance
                    )
                    results.append(
                        [ids[start + query_indices], neighbour_ids, distances]
                    )
            return pa.table(
                list(np.hstack(results)), names=["id", "neighbour_id", "distance"]
            )

        grouped_queries = _partition_and_replicate(
            queries, "block", num_blocks, "shard", self.count
        )
        cogrouped = grouped_queries.cogroup(
            _partition_and_replicate(
                self.rows, "shard", self.count, "block", num_blocks
            )
        )
        neighbours = cogrouped.applyInArrow(
            search_shard, "id bigint, neighbour_id bigint, distance bigint"
        )
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy("distance", "neighbour_id")
        )
        return neighbours.withColumn("rank", rank).filter(F.col("rank") <= k)


class MultiIndex:
    """Per-segment hash tables for ``k``-nearest-neighbour search over one shard's ``codes``, a byte matrix."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray, k: int) -> None:
        # Keep only the k smallest ids per distinct code, since further duplicates can never be returned.
        words = _to_uint64_words(codes)
        order = np.lexsort([ids, *words.T])
        keep_mask = np.ones(len(order), bool)
        keep_mask[k:] = (words[order[k:]] != words[order[:-k]]).any(axis=1)
        keep_indices = order[keep_mask][np.argsort(ids[order[keep_mask]])]

        self.k = k
        self.ids = ids[keep_indices]
        self.words = words[keep_indices]
        self.bits = 8 * codes.shape[1]
        self.widths = [
            len(segment)
            for segment in np.array_split(
                np.arange(self.bits), _segment_count(self.bits, len(keep_indices))
            )
        ]
        self.keys = self._segment_keys(codes[keep_indices])
        self.members = [
            np.argsort(keys, kind="stable").astype(np.int32) for keys in self.keys
        ]
        self.bounds = [
            lengths_to_offsets(np.bincount(keys, minlength=1 << bits))
            for keys, bits in zip(self.keys, self.widths)
        ]

    def search(
        self, codes: np.ndarray, max_distance: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, neighbour ids and distances of the top ``k`` matches within ``max_distance``."""
        words = _to_uint64_words(codes)
        keys = self._segment_keys(codes)
        num_segments = len(self.widths)
        active_queries = np.arange(len(codes))
        top_k = np.zeros((3, 0), np.int64)
        kth_distance = np.full(
            len(codes), self.bits if max_distance is None else max_distance
        )
        # A code still unseen after step s differs by at least the probed radius plus one in every segment, and those
        # lower bounds sum to s + 1. All codes within distance s have therefore been seen.
        for step in count():
            radius, segment = divmod(step, num_segments)
            for query_indices, row_indices in self._candidates(
                segment, radius, keys[segment], active_queries
            ):
                distances = np.bitwise_count(
                    words[query_indices] ^ self.words[row_indices]
                ).sum(axis=1, dtype=np.int64)
                candidates = np.array([query_indices, distances, row_indices])[
                    :, distances <= kth_distance[query_indices]
                ]
                segment_distances = np.bitwise_count(
                    keys[:, candidates[0]] ^ self.keys[:, candidates[2]]
                ).astype(np.int64)
                first_seen_step = (
                    segment_distances * num_segments + np.arange(num_segments)[:, None]
                ).min(axis=0)
                top_k = np.hstack([top_k, candidates[:, first_seen_step == step]])
                top_k = top_k[:, np.lexsort(top_k[::-1])]
                rank = (
                    np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
                )
                kth_distance[top_k[0, rank == self.k]] = top_k[1, rank == self.k]
                top_k = top_k[:, rank <= self.k]
            active_queries = active_queries[kth_distance[active_queries] > step]
            if not len(active_queries):
                return top_k[0], self.ids[top_k[2]], top_k[1]

    def _segment_keys(self, codes: np.ndarray) -> np.ndarray:
        """Pack each code's segments into integer keys, with one row per segment and one column per code."""
        keys = np.zeros((len(self.widths), len(codes)), np.int32)
        for bit, segment in enumerate(lengths_to_row_indices(self.widths)):
            keys[segment] = keys[segment] << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return keys

    def _candidates(
        self, segment: int, radius: int, keys: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and row indices whose keys in ``segment`` differ by exactly ``radius`` bits."""
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << self.widths[segment])) == radius
        )
        offsets = self.bounds[segment]
        bucket_rows = self.members[segment]
        for query_batch in chunk_by_weight(
            np.full(len(query_indices), len(flip_masks)), CANDIDATE_BATCH_SIZE
        ):
            probe_keys = (keys[query_indices[query_batch], None] ^ flip_masks).ravel()
            probe_queries = np.repeat(query_indices[query_batch], len(flip_masks))
            starts = offsets[probe_keys]
            sizes = offsets[probe_keys + 1] - starts
            for probe_batch in chunk_by_weight(sizes, CANDIDATE_BATCH_SIZE):
                yield np.repeat(
                    probe_queries[probe_batch], sizes[probe_batch]
                ), bucket_rows[concat_ranges(starts[probe_batch], sizes[probe_batch])]


def _clean_codes(df: DataFrame) -> DataFrame:
    valid_df = df.select(F.col("id").cast("bigint"), "code").filter(
        F.col("id").isNotNull()
    )
    return materialize(valid_df.groupBy("id").agg(F.max("code").alias("code"))).filter(
        F.length("code") > 0
    )


def _partition_count(df: DataFrame, num_rows: int, max_rows: int) -> int:
    """Return the partition count for one input, with a minimum so that small searches still use the whole cluster."""
    return math.ceil(
        max(
            num_rows / max_rows,
            math.sqrt(2 * df.sparkSession.sparkContext.defaultParallelism),
        )
    )


def _segment_count(num_bits: int, num_rows: int) -> int:
    """Return the segment count that gives each hash table about one bucket per row."""
    return math.ceil(num_bits / max(MIN_SEGMENT_BITS, num_rows.bit_length()))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition rows by id, replicate them to every partition of the other input, and group by shard and block."""
    partition_id = F.pmod(F.hash("id"), F.lit(num_partitions))
    replica_ids = F.sequence(F.lit(0), F.lit(num_replicas - 1))
    return df.withColumns(
        {partition_col: partition_id, replica_col: F.explode(replica_ids)}
    ).groupBy("shard", "block")


def _pad_codes(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    data, offsets = flatten_text_bytes(codes.combine_chunks())
    matrix = np.zeros((len(codes), width), np.uint8)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = np.frombuffer(data, np.uint8)
    return matrix


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
