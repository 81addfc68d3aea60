"""Cluster exact and near-duplicate documents, using Order MinHash for candidates and banded alignment to verify them.

Identical texts are deduplicated into one node, and nodes that share a sketch fall in the same LSH bucket. A bucket can
be very large, either because a text has many near duplicates or because many unrelated texts share a passage. Candidate
pairs are therefore generated in stages, each of which skips texts already known to be in the same class:

1. Compare each node with one head node from its buckets. This resolves groups of near duplicates in linear time.
2. Enumerate the few remaining pairs in small buckets that still contain several classes.
3. Apply a prefix filter to the nodes in large buckets (Xiao et al., "Efficient similarity joins for near duplicate
   detection"), which provably keeps every similar pair but ignores a shared passage. Each node is first compared with
   one hub node per shingle in its prefix, and then only with those other nodes containing the shingle that are still
   in a different class and pass the bitmap filter.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from accountlens.llm.arrays import chunk_by_weight
from accountlens.llm.corpus import (
    sieve,
    split_by_bloom_filter,
    temp_column_name,
    text_digest,
)
from accountlens.llm.order_minhash import BITMAP_WORDS, EPSILON, OrderMinHash
from accountlens.llm.texts import text_udf
from accountlens.operators.graphs import connected_components
from accountlens.operators.joins import skew_join, repartition_evenly, union_all
from accountlens.sources.scratch import materialize

MAX_SMALL_BUCKET_SIZE = 8
# Nodes that share a shingle are compared in tiles with roughly this many nodes per side.
MAX_TASK_HOLDERS = 4096
COMPARISON_BATCH_SIZE = 1 << 15
PAIR_COLUMNS = ["node", "neighbour"]


def find_near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row of ``docs``.

    A class is a connected component of exact or near duplicates, as defined by ``method``. Its id is its minimum
    ``doc_id``, and rows with any other id are duplicates. Texts without words are grouped only with identical texts,
    and null is treated as empty. Rows are clustered by text, so a repeated id can appear in several classes, and
    ``class_id`` is null only if every id in the class is null. Other columns are ignored.
    """
    members = _assign_classes(docs, method).withColumn(
        "class_id", F.col("first.doc_id")
    )
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    return members.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum ``doc_id``, per class from ``find_near_duplicate_classes``.

    Rows that the Bloom filter shows to have no duplicate are not shuffled.
    """
    key_col = temp_column_name()
    duplicates = materialize(_assign_classes(docs, method).filter("class_size > 1"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    keys_to_drop = (
        duplicates.filter(~is_first)
        .select(F.struct("doc_id", "digest").alias(key_col))
        .distinct()
    )
    candidates, unique_docs = split_by_bloom_filter(docs, duplicates, "doc_id")
    keyed = candidates.withColumn(
        key_col, F.struct("doc_id", text_digest().alias("digest"))
    )
    return unique_docs.union(
        keyed.dropDuplicates([key_col])
        .join(keys_to_drop, key_col, "left_anti")
        .drop(key_col)
    )


@dataclass(frozen=True)
class _Classes:
    """Class ``label`` of each ``node`` in a shared bucket. Nodes with the same label are connected by verified edges."""

    labels: DataFrame
    texts: DataFrame
    method: OrderMinHash

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate ``pairs`` that are near duplicates."""
        for endpoint in PAIR_COLUMNS:
            pairs = skew_join(
                pairs, self.texts.toDF(endpoint, f"{endpoint}_text"), endpoint, "inner"
            )
        # Mark the UDF nondeterministic so that Spark does not push it into the preceding join condition.
        verify_udf = text_udf(self.method.verify, "boolean").asNondeterministic()
        return materialize(
            pairs.filter(verify_udf("node_text", "neighbour_text")).select(
                *PAIR_COLUMNS
            )
        )

    def renamed(self, names: DataFrame) -> "_Classes":
        """Return the classes relabelled using ``names``, a two-column mapping from old label to new label."""
        joined = skew_join(self.labels, names.toDF("label", "united"), "label")
        return replace(
            self,
            labels=materialize(
                joined.select("node", F.coalesce("united", "label").alias("label"))
            ),
        )

    def merged(self, pairs: DataFrame) -> "_Classes":
        """Verify the candidate ``pairs`` and return the result of merging the classes they connect."""
        if pairs.isEmpty() or (edges := self.verified(pairs)).isEmpty():
            return self
        for side in PAIR_COLUMNS:
            edges = (
                skew_join(edges, self.labels.toDF(side, "label"), side)
                .drop(side)
                .withColumnRenamed("label", side)
            )
        return self.renamed(connected_components(edges))


def _assign_classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each row's ``doc_id`` and ``digest`` with its class representative (``first``) and ``class_size``."""
    rows = docs.select("doc_id", "text", text_digest().alias("digest"))
    sketch = text_udf(method.sketch, "struct<size bigint, sketches array<bigint>>")(
        "text"
    )
    sketched = materialize(
        rows.withColumn("sketch", sketch).select("doc_id", "digest", "sketch.*")
    )
    by_text = sketched.groupBy("digest", "size", "sketches")
    distinct_texts = by_text.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    labelled = nodes.join(_label_components(nodes, rows, method), "node", "left")
    labelled = materialize(
        labelled.select(
            "digest", "doc_id", "rows", F.coalesce("label", "node").alias("label")
        )
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    classes = labelled.groupBy("label").agg(
        representative.alias("first"), F.sum("rows").alias("class_size")
    )
    class_by_digest = skew_join(
        labelled.select("digest", "label"), classes, "label"
    ).drop("label")
    return skew_join(sketched.select("doc_id", "digest"), class_by_digest, "digest")


def _label_components(
    nodes: DataFrame, rows: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Label each ``node`` in a shared bucket with its connected component in the near-duplicate graph."""
    entries = nodes.filter("size > 0").select(
        "node", "size", F.explode("sketches").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    entries = materialize(skew_join(entries, shared_buckets, "bucket", "inner"))
    candidates = materialize(
        nodes.join(entries, "node", "left_semi").select("doc_id", "digest", "node")
    )
    texts = skew_join(
        sieve(rows, candidates, "doc_id"), candidates, ["doc_id", "digest"], "inner"
    )
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]))
    classes = _Classes(
        candidates.select("node", F.col("node").alias("label")), texts, method
    )

    head_pairs = materialize(_pair_with_bucket_heads(entries, method.similarity))
    classes = classes.renamed(_find_roots(classes.verified(head_pairs)))
    checked_pairs = head_pairs.select(*_ordered_pair(*PAIR_COLUMNS))

    labelled = entries.join(classes.labels, "node")
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("label") != F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = materialize(
        skew_join(labelled, mixed_buckets.select("bucket"), "bucket", "left_semi")
    )
    large_bucket_texts = classes.texts.join(
        unresolved.filter(F.col("members") > MAX_SMALL_BUCKET_SIZE), "node", "left_semi"
    )
    prefixes = materialize(_build_prefix_index(large_bucket_texts, method))
    bucket_pairs = _small_bucket_pairs(
        unresolved.filter(F.col("members") <= MAX_SMALL_BUCKET_SIZE), method.similarity
    )
    second_pass_pairs = materialize(
        bucket_pairs.union(_hub_pairs(prefixes, classes.labels)).subtract(checked_pairs)
    )
    classes = classes.merged(second_pass_pairs)

    remaining_pairs = materialize(
        _prefix_pairs(prefixes, classes).subtract(
            checked_pairs.union(second_pass_pairs)
        )
    )
    return classes.merged(remaining_pairs).labels


def _ordered_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("node"),
        F.greatest(left_col, right_col).alias("neighbour"),
    ]


def _passes_size_filter(left_col: str, right_col: str, similarity: float) -> Column:
    return (
        F.least(left_col, right_col)
        >= F.greatest(left_col, right_col) * similarity - EPSILON
    )


def _pair_with_bucket_heads(entries: DataFrame, similarity: float) -> DataFrame:
    """Pair each node with its most frequent bucket head. A bucket's head is the member with the most LSH collisions."""
    degrees = entries.groupBy("node", "size").agg(
        F.sum("members").alias("mates"), F.collect_list("bucket").alias("of")
    )
    members = degrees.select("node", "size", "mates", F.explode("of").alias("bucket"))
    heads = members.groupBy("bucket").agg(
        F.max(F.struct("mates", "node", "size")).alias("head")
    )
    candidates = skew_join(entries, heads, "bucket").filter(
        F.col("node") != F.col("head.node")
    )
    head_counts = (
        candidates.filter(_passes_size_filter("size", "head.size", similarity))
        .groupBy("node", "head")
        .count()
    )
    return head_counts.groupBy("node").agg(
        F.max(F.struct("count", "head"))["head"]["node"].alias("neighbour")
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping. A head ranks above its bucket's members, so there are no cycles."""
    while not skew_join(
        edges,
        parent_edges := edges.toDF("neighbour", "above"),
        "neighbour",
        "left_semi",
    ).isEmpty():
        joined = skew_join(edges, parent_edges, "neighbour")
        edges = materialize(
            joined.select("node", F.coalesce("above", "neighbour").alias("neighbour"))
        )
    return edges


def _small_bucket_pairs(entries: DataFrame, similarity: float) -> DataFrame:
    """Return candidate pairs with different labels from buckets of at most ``MAX_SMALL_BUCKET_SIZE`` nodes."""
    left, right = (
        entries.select("bucket", F.struct("node", "size", "label").alias(x))
        for x in ("one", "other")
    )
    pairs = left.join(right, "bucket").filter(F.col("one.label") < F.col("other.label"))
    pairs = pairs.filter(_passes_size_filter("one.size", "other.size", similarity))
    return pairs.select(*_ordered_pair("one.node", "other.node"))


def _build_prefix_index(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Index each node's prefix: the shingles that could be the rarest one it shares with a near duplicate.

    Shingles are sorted by document frequency in ``texts``. ``reach`` is the maximum size of a near duplicate whose
    first match is that shingle, and decreases as fewer shingles remain. A text with enough unique shingles has no
    index entries.
    """
    shingles_udf = text_udf(method.shingles, "array<bigint>").asNondeterministic()
    shingled = repartition_evenly(texts).select(
        "node", shingles_udf("text").alias("shingles")
    )
    shingles = shingled.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    doc_freqs = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    ordered = (
        skew_join(shingles, doc_freqs, "shingle", "inner")
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"))
    )
    exploded = ordered.withColumn("total", F.size("shared")).select(
        "*", F.posexplode("shared").alias("at", "shingle")
    )
    # The overlap between near duplicates is at least this fraction of their combined size.
    min_overlap = method.similarity / (1 + method.similarity)
    remaining = F.col("total") - F.col("at")
    max_match_size = F.floor(remaining / min_overlap + EPSILON) - F.col("size")
    prefixes = exploded.filter(remaining >= F.col("size") * method.similarity - EPSILON)
    return prefixes.select("node", "size", "shingle", max_match_size.alias("reach"))


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep ``pairs`` whose prefix entry and ``other`` are in different classes and within each other's size bounds."""
    return pairs.filter(
        "label <> other.label AND other.size <= reach AND size <= other.reach"
    )


def _hub_pairs(prefixes: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each node with the hub of each prefix shingle: the node with the lowest fraction of rarer shingles."""
    entries = prefixes.join(labels, "node")
    hub_rank = F.struct(
        F.col("reach") / F.col("size"), "node", "label", "size", "reach"
    )
    hubs = entries.groupBy("shingle").agg(F.max(hub_rank).alias("other"))
    return _filter_candidate_pairs(skew_join(entries, hubs, "shingle", "inner")).select(
        *_ordered_pair("node", "other.node")
    )


def _prefix_pairs(prefixes: DataFrame, classes: _Classes) -> DataFrame:
    """Return all cross-class pairs that pass both the prefix filter and the bitmap filter.

    The smaller of two near duplicates always has ``reach >= size``. When a class has many such entries for a shingle,
    other nodes are first checked against their aggregated size bounds, which avoids a self-join of the class.
    """
    entries = prefixes.join(classes.labels, "node")
    can_be_smaller = F.col("reach") >= F.col("size")
    is_unresolved = (F.min("label") != F.max("label")) & F.bool_or(can_be_smaller)
    unresolved_shingles = (
        entries.groupBy("shingle")
        .agg(is_unresolved.alias("open"))
        .filter("open")
        .drop("open")
    )
    entries = materialize(
        skew_join(entries, unresolved_shingles, "shingle", "left_semi")
    )
    if entries.isEmpty():
        return entries.select(*_ordered_pair("node", "node"))

    smaller_entries = entries.filter(can_be_smaller)
    size_bounds = F.struct(
        "label", F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    hot_groups = smaller_entries.groupBy("shingle", "label").agg(
        size_bounds.alias("other"), F.count("*").alias("holders")
    )
    hot_groups = hot_groups.filter(F.col("holders") > MAX_SMALL_BUCKET_SIZE).select(
        "shingle", "other", F.col("label").alias("crowd")
    )
    hot_groups = materialize(hot_groups)
    build_side = skew_join(
        smaller_entries,
        hot_groups.select("shingle", "other.label", "crowd"),
        ["shingle", "label"],
    )
    hot_probes = _filter_candidate_pairs(
        skew_join(entries, hot_groups, "shingle", "inner")
    ).drop("other")
    join_sides = union_all(
        [build_side.withColumn("is_host", F.lit(True)), entries, hot_probes]
    ).fillna(False, "is_host")

    similarity = classes.method.similarity
    bitmap = text_udf(classes.method.bitmaps, "array<bigint>")("text")
    bitmaps = materialize(
        classes.texts.join(entries, "node", "left_semi").select(
            "node", bitmap.alias("bitmap")
        )
    )
    tiles = _group_into_tiles(
        join_sides.withColumn("cell", F.struct("shingle", "crowd")), bitmaps
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_candidates(tile, similarity),
        "node bigint, neighbour bigint",
    )


def _group_into_tiles(join_sides: DataFrame, bitmaps: DataFrame) -> GroupedData:
    """Split each cell's build (``is_host``) and probe sides into blocks, and group by every build/probe block pair."""
    is_build = F.col("is_host")
    block_counts = (
        F.ceil(F.count_if(side) / MAX_TASK_HOLDERS) for side in (is_build, ~is_build)
    )
    grids = (
        join_sides.groupBy("cell")
        .agg(*block_counts)
        .toDF("cell", "rows", "columns")
        .filter("rows > 0 AND columns > 0")
    )
    tiled = skew_join(join_sides, grids, "cell", "inner").join(bitmaps, "node")
    for axis, is_partitioned in (("rows", is_build), ("columns", ~is_build)):
        hashed_block = F.array(F.pmod(F.xxhash64("node"), axis))
        all_blocks = F.sequence(F.lit(0), F.col(axis) - 1)
        tiled = tiled.withColumn(
            axis, F.explode(F.when(is_partitioned, hashed_block).otherwise(all_blocks))
        )
    return tiled.drop("cell").groupBy("shingle", "crowd", "rows", "columns")


def _find_tile_candidates(tile: pa.Table, similarity: float) -> pa.Table:
    """Return the cross-class build/probe pairs in ``tile`` that satisfy the size bounds and the bitmap filter."""
    node, label, size, max_size, is_build = (
        tile[x].to_numpy() for x in ("node", "label", "size", "reach", "is_host")
    )
    bitmaps = (
        tile["bitmap"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, BITMAP_WORDS)
    )
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(~is_build)
    probe_bitmaps = bitmaps[probe_rows].T.copy()
    tolerance = size * (1 - similarity) / (1 + similarity) + EPSILON
    pairs = [np.zeros((2, 0), np.int64)]
    for batch in chunk_by_weight(
        np.full(len(build_rows), len(probe_rows)), COMPARISON_BATCH_SIZE
    ):
        hamming_distances = np.zeros(
            (len(build_rows[batch]), len(probe_rows)), np.uint16
        )
        for build_words, probe_words in zip(
            bitmaps[build_rows[batch]].T, probe_bitmaps
        ):
            hamming_distances += np.bitwise_count(build_words[:, None] ^ probe_words)
        rows, columns = np.nonzero(
            hamming_distances
            <= tolerance[build_rows[batch], None] + tolerance[probe_rows]
        )
        left = build_rows[batch][rows]
        right = probe_rows[columns]
        in_bounds = (
            (size[left] <= size[right])
            & (size[right] <= max_size[left])
            & (size[left] <= max_size[right])
        )
        pairs.append(
            np.sort([node[left], node[right]], axis=0)[
                :, in_bounds & (label[left] != label[right])
            ]
        )
    return pa.table(list(np.hstack(pairs)), names=PAIR_COLUMNS)
