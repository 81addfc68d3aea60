"""Line-level deduplication across a corpus, with incremental document inserts and deletes.

Exact tables track which documents contain each line and its document count. Lines whose count reaches the threshold
are also stored in sharded cuckoo filters, at a few bytes per line. When deletes bring a count below the threshold, the
line is removed from its filter too.

Tasks probe the filters so that only likely duplicates are checked against the exact counts. Entries for the most common
lines are broadcast, and the remaining candidates go through a shuffle join. A document's text is shuffled only when one
of those rarer lines must be removed from it.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm import cuckoo
from accountlens.llm.arrays import (
    lengths_to_offsets,
    find,
    to_list_array,
    row_sums,
    to_struct_array,
)
from accountlens.llm.corpus import add_lookup_column, temp_column_name, expand_struct
from accountlens.llm.texts import text_udf
from accountlens.operators.joins import skew_join
from accountlens.sources.literals import create_small_dataframe
from accountlens.sources.scratch import materialize

KEY_COLUMNS = ["key_high", "key_low"]
KEY_BYTES = 16
KEY_SCHEMA = "key_high bigint, key_low bigint"
TABLE_SCHEMAS = {
    "references": f"doc_id bigint, {KEY_SCHEMA}",
    "counts": f"{KEY_SCHEMA}, documents bigint, keeper bigint",
    "filters": "shard bigint, buckets binary",
}
SETTINGS = ("min_chars", "min_documents", "shards", "repeated_lines")
DEDUP_RESULT_SCHEMA = "struct<text string, n_lines bigint, dropped_lines array<struct<position bigint, line string>>>"

# Above this average load factor, the filters are rebuilt with enough shards to bring the load down to half of it.
MAX_LOAD_FACTOR = 0.85
MAX_BROADCAST_BYTES = 64 << 20
# Each common line takes 24 bytes in the broadcast.
MAX_COMMON_LINES = 1 << 20


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of a corpus's lines. ``insert`` and ``delete`` return a new index and leave this one valid.

    Texts are split on line feeds. Lines are compared by a 128-bit digest after trimming ASCII whitespace and
    lowercasing A to Z. A line of at least ``min_chars`` code points counts as repeated once it appears in
    ``min_documents`` documents. The one with the largest ``doc_id`` is the line's ``keeper`` and retains the line.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_documents: int
    shards: int = 1
    repeated_lines: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, *, min_chars: int = 40, min_documents: int = 5
    ) -> "LineIndex":
        """Create an empty index."""
        tables = {
            name: create_small_dataframe(spark, [], schema)
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(**tables, min_chars=min_chars, min_documents=min_documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load the index that ``save`` wrote to ``path``."""
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        return cls(
            **{name: spark.read.parquet(f"{path}/{name}") for name in TABLE_SCHEMAS},
            **settings,
        )

    def save(self, path: str) -> "LineIndex":
        """Write a full snapshot of the index to a new directory and reload it. An incomplete save cannot be loaded."""
        spark = self.counts.sparkSession
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        schema = ", ".join(f"{name} bigint" for name in SETTINGS)
        create_small_dataframe(
            spark, [[getattr(self, name) for name in SETTINGS]], schema
        ).write.parquet(f"{path}/settings")
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add ``docs`` idempotently. Rows sharing an id count as one document, and null ids are skipped."""
        incoming_refs = self._keys(docs.filter(F.col("doc_id").isNotNull())).distinct()
        # Semi-join first, so that a small batch can be broadcast and the references table is scanned without a shuffle.
        existing_refs = self.references.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        new_refs = materialize(
            incoming_refs.join(existing_refs, ["doc_id", *KEY_COLUMNS], "left_anti")
        )
        deltas = _count_references(new_refs).toDF(*KEY_COLUMNS, "gained", "newcomer")
        old_count = F.coalesce("documents", F.lit(0))
        changes = deltas.join(
            self.counts.join(deltas, KEY_COLUMNS, "left_semi"), KEY_COLUMNS, "left"
        ).select(
            *KEY_COLUMNS,
            (old_count + F.col("gained")).alias("documents"),
            F.greatest("keeper", "newcomer").alias("keeper"),
            old_count.alias("before"),
        )
        return self._with_changes(self.references.unionByName(new_refs), changes)

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Remove the documents whose ``doc_id`` is in ``ids``, as if never inserted. Unknown ids are ignored."""
        ids = materialize(ids.select("doc_id").distinct())
        remaining_refs = self.references.join(ids, "doc_id", "left_anti")
        affected_keys = materialize(
            self.references.join(ids, "doc_id", "left_semi")
            .select(*KEY_COLUMNS)
            .distinct()
        )
        old_counts = self.counts.join(affected_keys, KEY_COLUMNS, "left_semi").select(
            *KEY_COLUMNS, F.col("documents").alias("before")
        )
        new_counts = _count_references(
            skew_join(remaining_refs, affected_keys, KEY_COLUMNS, "left_semi")
        )
        return self._with_changes(
            remaining_refs,
            old_counts.join(new_counts, KEY_COLUMNS, "left").fillna(0, "documents"),
        )

    def dedup(
        self,
        docs: DataFrame,
        *,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        max_common_lines: int = MAX_COMMON_LINES,
    ) -> DataFrame:
        """Remove repeated lines from each row of ``docs``, unless that document is the line's ``keeper``.

        Adds ``n_lines`` (the count before removal) and ``dropped_lines``, overwriting any columns with those names;
        ``restore_lines`` uses them to rebuild the text. A null or empty text counts as one line and is left unchanged.
        Rows with a null id also keep their text. At most ``max_broadcast_bytes`` of filters and ``max_common_lines``
        exact entries are broadcast. Unresolved keys are joined to the exact counts, so neither limit affects the result.
        """
        repeated = self.counts.filter(F.col("documents") >= self.min_documents)
        prefilter_args = (
            self.shards,
            *self._sent_filters(max_broadcast_bytes),
            *_collect_common_lines(repeated, max_common_lines),
        )
        prefilter_broadcast = docs.sparkSession.sparkContext.broadcast(prefilter_args)
        candidates = self._keys(
            docs,
            lambda keys: _LinePrefilter(*prefilter_broadcast.value).leaves_open(keys),
        )
        duplicates = skew_join(candidates, repeated, KEY_COLUMNS, "inner").filter(
            F.col("doc_id") != F.col("keeper")
        )
        drop_keys_by_doc = duplicates.groupBy("doc_id").agg(
            F.collect_set(F.struct(*KEY_COLUMNS))
        )
        keys_col = temp_column_name()
        dedup_result = _make_line_removal_udf(self.min_chars, prefilter_broadcast)(
            F.col("text").cast("binary"), "doc_id", keys_col
        ).cast(DEDUP_RESULT_SCHEMA)
        return expand_struct(
            add_lookup_column(docs, F.col("doc_id"), drop_keys_by_doc, keys_col),
            dedup_result,
        ).drop(keys_col)

    def _keys(
        self,
        docs: DataFrame,
        predicate: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> DataFrame:
        """Return one row per distinct line key in each row of ``docs``, optionally filtered by ``predicate``."""
        min_chars = self.min_chars

        def extract_line_keys(texts: pa.Array) -> pa.Array:
            digests_per_doc = [
                {key for _, key in _iter_keyed_lines(text, min_chars) if key}
                for text in texts.to_pylist()
            ]
            keys = _digests_to_keys(map(b"".join, digests_per_doc))
            offsets = lengths_to_offsets(list(map(len, digests_per_doc)))
            if predicate is not None:
                mask = predicate(keys)
                keys = keys[mask]
                offsets = lengths_to_offsets(row_sums(mask, offsets))
            return to_list_array(
                offsets, to_struct_array(key_high=keys[:, 0], key_low=keys[:, 1])
            )

        line_keys_udf = text_udf(extract_line_keys, f"array<struct<{KEY_SCHEMA}>>")
        return docs.select(
            "doc_id", F.inline(line_keys_udf(F.col("text").cast("binary")))
        )

    def _sent_filters(self, max_bytes: int) -> tuple[np.ndarray, list[int]]:
        """Collect as many shard filters as fit in ``max_bytes``, along with the ids of those that have overflowed."""
        n_broadcast_shards = min(self.shards, max_bytes // cuckoo.FILTER_BYTES)
        filters = np.zeros(
            (n_broadcast_shards, cuckoo.BUCKETS, cuckoo.SLOTS_PER_BUCKET), np.uint16
        )
        overflowed = []
        for shard, buckets in self.filters.filter(
            F.col("shard") < n_broadcast_shards
        ).collect():
            if buckets is None:
                overflowed.append(shard)
            else:
                filters[shard] = cuckoo.deserialize_filter(buckets)
        return filters, overflowed

    def _with_changes(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        """Merge in the changed counts, and insert or delete filter entries for keys that cross the threshold."""
        changes = materialize(changes)
        upserts = changes.filter("documents > 0").select(*self.counts.columns)
        counts = self.counts.join(changes, KEY_COLUMNS, "left_anti").unionByName(
            upserts
        )
        is_repeated, was_repeated = (
            F.col(name) >= self.min_documents for name in ("documents", "before")
        )
        filter_updates = changes.filter(is_repeated != was_repeated).select(
            *KEY_COLUMNS, is_repeated.alias("enters")
        )
        repeated_lines = (
            self.repeated_lines
            + filter_updates.agg(2 * F.count_if("enters") - F.count("*")).first()[0]
        )

        shards, filters = self.shards, self.filters
        if repeated_lines > MAX_LOAD_FACTOR * shards * cuckoo.SLOTS:
            shards = math.ceil(2 * repeated_lines / (MAX_LOAD_FACTOR * cuckoo.SLOTS))
            filters = filters.limit(0)
            filter_updates = counts.filter(is_repeated).select(
                *KEY_COLUMNS, F.lit(True).alias("enters")
            )
        updates_by_shard = filter_updates.withColumn(
            "shard", F.pmod("key_high", F.lit(shards))
        ).groupBy("shard")
        filters = materialize(
            updates_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
                _update_shard_filter, TABLE_SCHEMAS["filters"]
            )
        )
        return replace(
            self,
            references=references,
            counts=counts,
            filters=filters,
            shards=shards,
            repeated_lines=repeated_lines,
        )


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Index ``docs`` and remove their repeated lines in one call. See ``LineIndex.dedup`` for the output."""
    index = LineIndex.empty(
        docs.sparkSession, min_chars=min_chars, min_documents=min_documents
    )
    return index.insert(docs).dedup(docs)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Undo ``LineIndex.dedup``, for example to apply it again after documents have been deleted."""

    def restore_text(
        text: bytes | None, n_lines: int, dropped: list[dict]
    ) -> bytes | None:
        if not dropped:
            return text
        retained_lines = iter(text.split(b"\n"))
        dropped_by_position = {line["position"]: line["line"] for line in dropped}
        return b"\n".join(
            (
                dropped_by_position[position]
                if position in dropped_by_position
                else next(retained_lines)
            )
            for position in range(n_lines)
        )

    def restore_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(restore_text, *(column.to_pylist() for column in columns))),
            pa.binary(),
        )

    dropped = F.col("dropped_lines").cast("array<struct<position bigint, line binary>>")
    text = text_udf(restore_batch, "binary")(
        F.col("text").cast("binary"), "n_lines", dropped
    )
    return deduplicated.withColumn("text", text.cast("string")).drop(
        "n_lines", "dropped_lines"
    )


class _LinePrefilter(NamedTuple):
    """Broadcast subset of the index: the first shards' filters, and the most common keys with their keepers."""

    shards: int
    filters: np.ndarray
    overflowed: list[int]
    common_keys: np.ndarray
    common_keepers: np.ndarray

    def leaves_open(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the ``keys`` that need an exact count lookup: they pass the filters but are not common."""
        needs_lookup = self._may_repeat(keys)
        needs_lookup[needs_lookup] = (
            find(self.common_keys, _keys_to_digests(keys[needs_lookup])) < 0
        )
        return needs_lookup

    def keepers(self, digests: list[bytes]) -> dict[bytes, int]:
        """Map each digest that passes the filters and is a common key to its keeper's ``doc_id``."""
        keys = _digests_to_keys(digests)
        candidate_indices = np.flatnonzero(self._may_repeat(keys))
        common_indices = find(
            self.common_keys, _keys_to_digests(keys[candidate_indices])
        )
        return {
            digests[i]: int(self.common_keepers[j])
            for i, j in zip(candidate_indices, common_indices)
            if j >= 0
        }

    def _may_repeat(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = keys[:, 0] % self.shards
        has_filter = (shard_ids < len(self.filters)) & ~np.isin(
            shard_ids, self.overflowed
        )
        result = ~has_filter
        result[has_filter] = cuckoo.may_contain(
            self.filters, shard_ids[has_filter], keys[has_filter, 1]
        )
        return result


def _digests_to_keys(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, len(KEY_COLUMNS))


def _keys_to_digests(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys, "<i8").view(f"S{KEY_BYTES}").ravel()


def _collect_common_lines(
    repeated: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted keys and keepers of lines with at least ``1 / limit`` of the references (at most ``limit`` lines)."""
    total_refs = repeated.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    common = (
        repeated.filter(F.col("documents") * float(limit) >= total_refs)
        .select(*KEY_COLUMNS, "keeper")
        .toArrow()
    )
    keys = _keys_to_digests(
        np.column_stack([common[key_col].to_numpy() for key_col in KEY_COLUMNS])
    )
    order = np.argsort(keys)
    return keys[order], common["keeper"].to_numpy()[order]


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )


def _iter_keyed_lines(
    text: bytes | None, min_chars: int
) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield ``(line, key)`` pairs. The key is ``None`` if the stripped line is shorter than ``min_chars``."""
    for line in (text or b"").split(b"\n"):
        stripped = line.strip()
        is_long_enough = (
            len(stripped) >= 4 * min_chars
            or len(stripped.decode(errors="replace")) >= min_chars
        )
        yield line, (
            hashlib.sha256(stripped.lower()).digest()[:KEY_BYTES]
            if is_long_enough
            else None
        )


def _make_line_removal_udf(
    min_chars: int, prefilter_broadcast: Broadcast
) -> Callable[..., Column]:
    """Build a UDF over binary text that removes the given rare lines and any common lines with a different keeper."""
    line_type = pa.struct({"position": pa.int64(), "line": pa.binary()})
    result_type = pa.struct(
        {
            "text": pa.binary(),
            "n_lines": pa.int64(),
            "dropped_lines": pa.list_(line_type),
        }
    )

    def dedup_batch(texts: pa.Array, ids: pa.Array, rare_keys: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        keyed_lines = [list(_iter_keyed_lines(text, min_chars)) for text in texts]
        keepers = _LinePrefilter(*prefilter_broadcast.value).keepers(
            [key for lines in keyed_lines for _, key in lines if key]
        )

        def dedup_text(
            text: bytes | None,
            lines: list[tuple],
            doc_id: int | None,
            doc_rare_keys: list[dict] | None,
        ) -> tuple:
            drop_keys = {key for _, key in lines if keepers.get(key, doc_id) != doc_id}
            drop_keys.update(
                np.array(list(key.values()), "<i8").tobytes()
                for key in doc_rare_keys or ()
            )
            if not text or not drop_keys or doc_id is None:
                return text, len(lines), []
            dropped = [
                (position, line)
                for position, (line, key) in enumerate(lines)
                if key in drop_keys
            ]
            return (
                b"\n".join(line for line, key in lines if key not in drop_keys),
                len(lines),
                dropped,
            )

        return pa.array(
            list(
                map(
                    dedup_text,
                    texts,
                    keyed_lines,
                    ids.to_pylist(),
                    rare_keys.to_pylist(),
                )
            ),
            result_type,
        )

    return text_udf(dedup_batch, DEDUP_RESULT_SCHEMA.replace("string", "binary"))


def _update_shard_filter(
    shard: tuple[pa.Scalar, ...], moves: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply the inserts and deletes in ``moves`` to one shard's filter.

    A filter that overflows is stored as null and passes all keys until the next rebuild.
    """
    serialized = (
        stored["buckets"][0].as_py() if stored.num_rows else bytes(cuckoo.FILTER_BYTES)
    )
    if serialized is not None and moves.num_rows:
        buckets = cuckoo.deserialize_filter(serialized)
        keys = moves["key_low"].to_numpy()
        is_insert = moves["enters"].to_numpy()
        cuckoo.delete(buckets, keys[~is_insert])
        try:
            cuckoo.insert(buckets, np.sort(keys[is_insert]))
            serialized = buckets.tobytes()
        except cuckoo.FilterFullError:
            serialized = None
    return pa.table(
        {"shard": [shard[0].as_py()], "buckets": pa.array([serialized], pa.binary())}
    )
