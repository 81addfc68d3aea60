"""Detect and remove benchmark contamination in training documents.

Hashes of the benchmark's word windows (n-grams) are broadcast and each task scans its own documents, so the corpus is
never shuffled. Hash matches are verified word by word to rule out collisions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    list_lengths,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
    to_struct_array,
)
from accountlens.llm.corpus import temp_column_name, expand_struct
from accountlens.llm.texts import ROW_OVERHEAD_BYTES, Words, iter_ngram_hashes, text_udf
from accountlens.operators.running import Running, Span, with_position
from accountlens.sources.scratch import materialize

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. The broadcast itself is about ten times this size.
MAX_PART_BYTES = 16 << 20
SPANS_SCHEMA = "array<struct<start bigint, end bigint>>"
FINDINGS_SCHEMA = f"struct<n_words bigint, n_hit bigint, spans {SPANS_SCHEMA}, item_ids array<string>>"
# Number of high hash bits that index the Bloom filter, which rejects most windows before the binary search.
BLOOM_FILTER_BITS = 23


class WindowSet(NamedTuple):
    """An index of distinct benchmark windows, sorted by hash, with the items that contain each window."""

    hashes: np.ndarray
    first_words: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray
    item_ids: pa.Array
    spellings: pa.Array
    used_lengths: frozenset[int]
    sieve: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> "WindowSet":
        """Index every window of ``window_words`` words in each item, or the whole item if it is shorter."""
        words = Words.of(benchmark["text"].combine_chunks())
        item_indices = words.owners()
        tokens = words.spellings()
        required_lengths = words.counts().clip(max=window_words)[item_indices]
        starts = np.flatnonzero(words.remaining() >= required_lengths)
        lengths = required_lengths[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for length, ngram_hashes in iter_ngram_hashes(words.hashes(), window_words):
            hashes[lengths == length] = ngram_hashes[starts[lengths == length]]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = starts[order]
        lengths = lengths[order]

        is_new = np.ones(len(hashes), bool)
        dup_candidates = (
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1]))
            + 1
        )
        is_new[dup_candidates] = ~_word_runs_equal(
            tokens,
            starts[dup_candidates],
            tokens,
            starts[dup_candidates - 1],
            lengths[dup_candidates],
        )
        ids = benchmark["item_id"].combine_chunks().dictionary_encode("encode")
        items = to_list_array(
            np.append(np.flatnonzero(is_new), len(hashes)),
            ids.indices.take(item_indices[starts]),
        )
        bloom_filter = np.zeros(1 << BLOOM_FILTER_BITS, bool)
        bloom_filter[hashes >> 64 - BLOOM_FILTER_BITS] = True
        used_lengths = frozenset(np.unique(lengths).tolist())
        return cls(
            hashes[is_new],
            starts[is_new],
            lengths[is_new],
            items,
            ids.dictionary,
            tokens,
            used_lengths,
            bloom_filter,
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of each verified match in ``words``."""
        remaining = words.remaining()
        candidates = [np.zeros((2, 0), np.int64)]
        for length, ngram_hashes in iter_ngram_hashes(
            words.hashes(), max(self.used_lengths, default=0)
        ):
            if length in self.used_lengths:
                starts = np.flatnonzero(
                    self.sieve[(ngram_hashes >> 64 - BLOOM_FILTER_BITS).view(np.int64)]
                    & (remaining >= length)
                )
                low, high = (
                    np.searchsorted(self.hashes, ngram_hashes[starts], side)
                    for side in ("left", "right")
                )
                hash_matches = np.array(
                    [np.repeat(starts, high - low), concat_ranges(low, high - low)]
                )
                candidates.append(
                    hash_matches[:, self.lengths[hash_matches[1]] == length]
                )
        starts, windows = np.hstack(candidates)
        is_match = _word_runs_equal(
            words.spellings(),
            starts,
            self.spellings,
            self.first_words[windows],
            self.lengths[windows],
        )
        return starts[is_match], windows[is_match]

    def scan(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Return a ``FINDINGS_SCHEMA`` struct for each text. Words inside ``previous_spans`` also count as hits."""
        words = Words.of(texts)
        text_indices = words.owners()
        row_indices = np.arange(len(texts) + 1)
        starts, windows = self.occurrences(words)
        is_hit = np.zeros(len(text_indices), bool)
        is_hit[concat_ranges(starts, self.lengths[windows])] = True
        text_offsets = words.text_bounds[
            lengths_to_row_indices(list_lengths(previous_spans))
        ]
        low, high = (
            np.searchsorted(words.starts, text_offsets + offsets.to_numpy())
            for offsets in previous_spans.flatten().flatten()
        )
        is_hit[concat_ranges(low, high - low)] = True

        matched_texts, windows = np.divmod(
            np.unique(text_indices[starts] << 32 | windows), 1 << 32
        )
        items = self.items.take(windows)
        text_item_pairs = np.unique(
            np.repeat(matched_texts, list_lengths(items)) << 32
            | items.flatten().to_numpy()
        )
        return to_struct_array(
            n_words=words.counts(),
            n_hit=row_sums(is_hit, words.bounds),
            spans=_build_hit_spans(words, is_hit),
            item_ids=to_list_array(
                np.searchsorted(text_item_pairs >> 32, row_indices),
                self.item_ids.take(text_item_pairs % (1 << 32)),
            ),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document word is a hit if it is
    inside a matching window. Null and empty texts have no words. These columns are added or replaced:

    * ``n_words`` and ``n_hit``: the total and hit word counts;
    * ``spans``: the UTF-8 byte ranges of consecutive hit words;
    * ``item_ids``: the distinct matched item ids, sorted as strings. Items with a null id match but are not listed.

    A benchmark larger than ``max_part_bytes`` is broadcast in parts, with one pass over the documents per part.
    """
    df, findings_col = _with_findings(docs, benchmark, window_words, max_part_bytes)
    return expand_struct(df, F.col(findings_col)).drop(findings_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_hit_share: float = 0.0,
    window_words: int = WINDOW_WORDS,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Drop documents whose fraction of hit words exceeds ``max_hit_share``, and remove matched spans from the rest.

    The default drops every contaminated document; 1 keeps them all. Each span is replaced with a newline. Rows
    without hits, including null and empty texts, are unchanged, and the output has the same columns as the input.
    """
    df, findings_col = _with_findings(docs, benchmark, window_words, max_part_bytes)
    findings = F.col(findings_col)
    bytes_col = temp_column_name()
    filtered_df = df.filter(
        findings["n_hit"] <= findings["n_words"] * max_hit_share
    ).withColumn(bytes_col, F.col("text").cast("binary"))
    starts = F.array_prepend(findings["spans"]["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(
        findings["spans"]["start"], F.octet_length(bytes_col).cast("bigint")
    )
    clean_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(bytes_col, start + 1, end - start).cast(
            "string"
        ),
    )
    clean_text = F.when(
        findings["n_hit"] > 0, F.array_join(clean_segments, "\n")
    ).otherwise(F.col("text"))
    return filtered_df.withColumn("text", clean_text).drop(findings_col, bytes_col)


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Add a temporary ``FINDINGS_SCHEMA`` column to ``docs`` and return the DataFrame and the column name."""
    findings_col = temp_column_name()
    part_col = temp_column_name()
    df = docs.withColumn(
        findings_col,
        F.struct(F.lit(0), F.lit(0), F.array(), F.array()).cast(FINDINGS_SCHEMA),
    )
    for part_index, part in enumerate(_split_benchmark(benchmark, max_bytes)):
        if part_index:
            # Materialize the previous pass so that no task holds two benchmark parts in memory.
            df = materialize(df)
        part_findings = _scan_for_matches(
            docs.sparkSession,
            WindowSet.of(part, window_words),
            F.col(findings_col)["spans"],
        )
        ids = F.sort_array(
            F.array_compact(
                F.array_union(
                    F.col(findings_col)["item_ids"], F.col(part_col)["item_ids"]
                )
            )
        )
        df = (
            df.withColumn(part_col, part_findings)
            .withColumn(findings_col, F.col(part_col).withField("item_ids", ids))
            .drop(part_col)
        )
    return df, findings_col


def _scan_for_matches(
    spark: SparkSession, windows: WindowSet, previous_spans: Column
) -> Column:
    broadcast_windows = spark.sparkContext.broadcast(tuple(windows))

    def scan(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return WindowSet(*broadcast_windows.value).scan(texts, spans)

    # Mark the UDF nondeterministic so that Spark does not inline it into a downstream filter and scan every text twice.
    return text_udf(scan, FINDINGS_SCHEMA).asNondeterministic()("text", previous_spans)


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark as one or more Arrow tables, each exceeding ``max_bytes`` by at most one item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text").isNotNull()
    )
    item_bytes = F.octet_length("text") + ROW_OVERHEAD_BYTES
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        yield items.toArrow()
        return
    cumulative_bytes = Running(F.sum, item_bytes, Span.THROUGH)
    offsets_df = with_position(
        items.distinct(), [], [F.xxhash64("item_id", "text")], end=cumulative_bytes
    )
    parts_df = materialize(
        offsets_df.select(
            "item_id", "text", F.floor(F.col("end") / max_bytes).alias("part")
        )
    )
    for part_index in range(parts_df.agg(F.max("part")).first()[0] + 1):
        yield parts_df.filter(F.col("part") == part_index).toArrow()


def _word_runs_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Check whether each word sequence in ``left`` equals the corresponding sequence in ``right``."""
    is_equal = np.ones(len(lengths), bool)
    for step in range(lengths.max(initial=0)):
        offsets = np.minimum(step, lengths - 1)
        is_equal &= np.asarray(
            pc.equal(
                left.take(left_starts + offsets), right.take(right_starts + offsets)
            )
        )
    return is_equal


def _build_hit_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[:-1] & is_hit[1:]
    continues_span[words.bounds] = False
    is_span_start = is_hit & ~continues_span[:-1]
    is_span_end = is_hit & ~continues_span[1:]
    span_counts = row_sums(is_span_start, words.bounds)
    text_offsets = np.repeat(words.text_bounds[:-1], span_counts)
    spans = to_struct_array(
        start=words.starts[is_span_start] - text_offsets,
        end=words.ends[is_span_end] - text_offsets,
    )
    return to_list_array(lengths_to_offsets(span_counts), spans)
