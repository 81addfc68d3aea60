"""Score document quality from pairwise preferences with a Bradley-Terry model.

The model assigns each text a strength, and the log odds of preferring one text to another equal the difference in
their strengths. Strengths are defined only up to an additive constant, so the acceptance threshold is a quantile of
the corpus's strengths.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.llm.arrays import find, matrix_to_list_array, row_sums
from accountlens.llm.corpus import bounded_sample
from accountlens.llm.logistic import fit_logistic
from accountlens.llm.texts import (
    LETTERS,
    NON_SPACE,
    Words,
    byte_mask,
    iter_ngram_hashes,
    flatten_text_bytes,
    text_udf,
)
from accountlens.operators.joins import skew_join
from accountlens.operators.running import Running, Span, with_running_aggregates
from accountlens.sources.scratch import materialize

SENTENCE_MARKS = b".,;:"
SYMBOLS = bytes(
    byte for byte in string.punctuation.encode() if byte not in SENTENCE_MARKS
)
BYTE_CLASSES = (
    LETTERS,
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SENTENCE_MARKS,
    SYMBOLS,
    b"\n",
)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20

# Quantiles of the training sample used as knots for each signal's piecewise linear effect.
KNOT_QUANTILES = (0.0, 0.1, 0.5, 0.9)
MAX_STRENGTH = 100.0
BANDS_PER_UNIT = 64


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute a row of length, character, word shape and repetition signals per text; all 0 if it has no words."""
    data, offsets = flatten_text_bytes(texts)
    words = Words.of(texts, NON_SPACE)
    counts = words.counts()
    lengths = words.ends - words.starts
    hashes = words.hashes()
    remaining = words.remaining()
    first_bytes, last_bytes = (
        np.frombuffer(data, np.uint8)[pos].tobytes()
        for pos in (words.starts, words.ends - 1)
    )
    word_features = (
        lengths.clip(max=LONG_WORD_BYTES),
        lengths <= SHORT_WORD_BYTES,
        lengths >= LONG_WORD_BYTES,
        byte_mask(first_bytes, LETTERS),
        byte_mask(last_bytes, SYMBOLS),
        byte_mask(last_bytes, SENTENCE_MARKS),
        (hashes == np.roll(hashes, -1)) & (remaining > 1),
    )
    word_totals = [row_sums(feature, words.bounds) for feature in word_features]
    # Pack the text index into the top 16 bits so that one sort finds the repeated n-grams of every text in a chunk.
    text_index_bits = words.owners().astype(np.uint64) << 48
    for length, ngram_hashes in iter_ngram_hashes(hashes, 3):
        sorted_keys = np.sort(
            (text_index_bits | ngram_hashes >> 16)[remaining >= length]
        )
        repeats = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        word_totals.append(
            np.bincount((repeats >> 48).astype(np.int64), minlength=len(counts))
        )
    byte_totals = [
        row_sums(byte_mask(data, byte_class), offsets) for byte_class in BYTE_CLASSES
    ]
    signals = [
        np.log1p(counts),
        *(word_totals / counts.clip(min=1)),
        *(byte_totals / np.diff(offsets).clip(min=1)),
    ]
    return np.column_stack(signals) * (counts > 0)[:, None]


@dataclass(frozen=True)
class Ranker:
    """Strength model that is piecewise linear in each signal. An unfitted model returns 0 for any text with words."""

    knots: np.ndarray | None = None
    weights: np.ndarray | None = None

    def strength(self, text: Column | str) -> Column:
        """Return the strength of ``text``. Null, empty and blank texts get the minimum, ``-MAX_STRENGTH``."""

        def predict_strengths(texts: pa.Array) -> pa.Array:
            signals = compute_text_signals(texts)
            raw = (
                0.0
                if self.weights is None
                else (_hinge_features(signals, self.knots) * self.weights).sum(axis=1)
            )
            return pa.array(
                np.where(
                    signals[:, 0] > 0,
                    np.clip(raw, -MAX_STRENGTH, MAX_STRENGTH),
                    -MAX_STRENGTH,
                )
            )

        return text_udf(predict_strengths, "double")(text)


def preferences_from_labels(
    labels: DataFrame, *, max_documents: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (``better``, ``worse``) id pairs from ``labels`` with a ``doc_id`` and a ``quality`` of 1 or 0.

    At most ``max_documents`` are sampled per label, and each is paired with a document of the opposite label at least
    ``pairs_per_doc`` times.
    """
    valid_labels = _filter_valid_labels(labels)
    permute = np.random.default_rng(0).permutation
    samples = (
        bounded_sample(
            valid_labels.filter(F.col("quality") == label), max_documents, "doc_id"
        )
        for label in (1, 0)
    )
    ids_by_label = [
        np.sort(sample.toArrow()["doc_id"].to_numpy()) for sample in samples
    ]
    size = max(map(len, ids_by_label)) if all(map(len, ids_by_label)) else 0
    better, worse = (
        np.concatenate([np.resize(permute(ids), size) for _ in range(pairs_per_doc)])
        for ids in ids_by_label
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"better": better, "worse": worse})
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 80_000,
    penalty: float = 1.0,
) -> Ranker:
    """Minimise the logistic loss on the feature differences of at most ``max_pairs`` sampled ``preferences``.

    Pairs with a null or unknown id, or with a text that has no words, are skipped.
    """
    pairs = bounded_sample(
        preferences.select("better", "worse").dropna(), max_pairs, "better", "worse"
    ).toArrow()
    pair_ids = [column.to_numpy() for column in pairs.columns]
    doc_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.union1d(*pair_ids)})
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(doc_ids), "doc_id", "left_semi"
    )
    doc_signals = sampled_docs.select(
        "doc_id", text_udf(_signal_lists, "array<double>")("text").alias("signals")
    )
    sample = (
        doc_signals.groupBy("doc_id")
        .agg(F.max("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not sample.num_rows:
        return Ranker()

    signals = (
        sample["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
    )
    has_words = signals[:, 0] > 0
    pair_indices = np.array(
        [find(sample["doc_id"].to_numpy()[has_words], ids) for ids in pair_ids]
    )
    better, worse = pair_indices[:, (pair_indices >= 0).all(axis=0)]
    return (
        _fit_bradley_terry(signals[has_words], better, worse, penalty)
        if len(better)
        else Ranker()
    )


@dataclass(frozen=True)
class QualityFilter:
    """Document filter holding a ``ranker``, its ``strengths`` for a corpus, and the minimum accepted strength."""

    ranker: Ranker
    strengths: DataFrame
    reject_share: float
    threshold: float

    @classmethod
    def at_quantile(
        cls, docs: DataFrame, ranker: Ranker, reject_share: float
    ) -> "QualityFilter":
        """Build a filter that rejects the bottom ``reject_share`` of ``docs``, rounded to the nearest row.

        Rows tied with the threshold are accepted.
        """
        strengths = _compute_strengths(docs, ranker)
        return cls(
            ranker, strengths, reject_share, _strength_quantile(strengths, reject_share)
        )

    @classmethod
    def from_labels(cls, docs: DataFrame, labels: DataFrame) -> "QualityFilter":
        """Fit the ranker on 0/1 ``labels`` and set the threshold at the quantile of ``docs`` that best matches them.

        Null labels are skipped. Unless both labels occur, only texts without words are rejected.
        """
        ranker = fit_ranker(docs, preferences_from_labels(labels))
        strengths = _compute_strengths(docs, ranker)
        reject_share = _best_reject_share(
            strengths, labels if ranker.weights is not None else labels.limit(0)
        )
        return cls(
            ranker, strengths, reject_share, _strength_quantile(strengths, reject_share)
        )

    def scores(self, pass_score: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``strength``, ``score`` and ``accepted`` for each row of the corpus.

        The score is the probability of being preferred to a text at the threshold, with the odds scaled so that a
        text at the threshold scores ``pass_score``.
        """
        score = pass_score / (
            pass_score + (1 - pass_score) * F.exp(self.threshold - F.col("strength"))
        )
        return self.strengths.withColumns(
            {"score": score, "accepted": F.col("strength") >= self.threshold}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the accepted rows of ``docs`` unchanged. Each is scored from its own text, which avoids a shuffle."""
        return docs.filter(self.ranker.strength("text") >= self.threshold)


def _signal_lists(texts: pa.Array) -> pa.Array:
    return matrix_to_list_array(compute_text_signals(texts))


def _hinge_features(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.maximum(signals[:, None, :] - knots, 0).reshape(len(signals), -1)


def _fit_bradley_terry(
    signals: np.ndarray, better: np.ndarray, worse: np.ndarray, penalty: float
) -> Ranker:
    knots = np.quantile(signals, KNOT_QUANTILES, axis=0)
    scale = np.tile(signals.std(axis=0), len(knots)).clip(min=0.01)
    features = _hinge_features(signals, knots) / scale

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[better] - strengths[worse]

    def apply_transpose(grads: np.ndarray) -> np.ndarray:
        return (
            np.bincount(better, grads, len(features))
            - np.bincount(worse, grads, len(features))
        ) @ features

    weights = fit_logistic(
        compute_margins,
        apply_transpose,
        np.ones(len(better)),
        np.full(len(scale), penalty),
    )
    return Ranker(knots, weights / scale)


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", "quality").dropna().filter(F.col("quality").isin(0, 1))
    )


def _compute_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    return materialize(docs.select("doc_id", ranker.strength("text").alias("strength")))


def _strength_band() -> Column:
    """Bin ``strength`` into one of 12,801 fixed-width bands."""
    return F.floor(F.col("strength") * BANDS_PER_UNIT)


def _best_reject_share(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of the corpus below the band boundary that misclassifies the fewest labels.

    If several boundaries tie, the middle one is used.
    """
    votes = (
        _filter_valid_labels(labels)
        .distinct()
        .groupBy("doc_id")
        .agg(F.sum(2 * F.col("quality") - 1).alias("vote"))
    )
    aggs = F.count("*").alias("rows"), F.coalesce(F.sum("vote"), F.lit(0)).alias(
        "votes"
    )
    bands = (
        skew_join(strengths, votes, "doc_id")
        .groupBy(_strength_band().alias("band"))
        .agg(*aggs)
        .toArrow()
        .sort_by("band")
    )
    rows_below, errors = (
        np.cumsum([0, *bands[name].to_pylist()]) for name in ("rows", "votes")
    )
    best_cutoffs = np.flatnonzero(errors == errors.min())
    return (
        0.0
        if best_cutoffs[0] == 0
        else float(rows_below[best_cutoffs[len(best_cutoffs) // 2]] / rows_below[-1])
    )


def _strength_quantile(strengths: DataFrame, quantile: float) -> float:
    """Return the exact strength of the first row past ``quantile`` that scores higher than a text without words."""
    counts = strengths.groupBy("strength").agg(F.count("*").alias("rows"))
    cumulative, total = (
        Running(F.sum, F.col("rows"), frame) for frame in (Span.THROUGH, Span.WHOLE)
    )
    ranked = with_running_aggregates(
        counts, [], ["strength"], _strength_band(), through=cumulative, total=total
    )
    accepted = ranked.filter(
        (F.col("through") > F.round(F.col("total") * quantile))
        & (F.col("strength") > -MAX_STRENGTH)
    )
    return accepted.agg(F.coalesce(F.min("strength"), F.lit(2 * MAX_STRENGTH))).first()[
        0
    ]
