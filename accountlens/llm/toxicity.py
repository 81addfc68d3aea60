"""Predict toxicity categories with a classifier chain (Read et al., "Classifier chains for multi-label ...").

Each category has a logistic regression on bag-of-words features and the predicted probabilities of the preceding
categories. Training uses out-of-fold probabilities to avoid label leakage, so that later classifiers weight them
according to how reliable they are on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    list_lengths,
    matrix_to_list_array,
    chunk_by_weight,
    to_struct_array,
)
from accountlens.llm.corpus import bounded_sample, temp_column_name
from accountlens.llm.logistic import fit_logistic, sigmoid
from accountlens.llm.texts import Words, text_udf

FEATURE_BITS = 21
FEATURES = 1 << FEATURE_BITS
# Word prefixes of these lengths are also counted, so that inflected forms share features.
STEM_BYTES = range(4, 9)
# Normalise counts to a rate per RATE_WORDS words, so that isolated matches carry little weight in a long text.
# ADDED_WORDS smooths the text length, so that a single word cannot dominate a short text.
RATE_WORDS = 500
ADDED_WORDS = 100
MIN_CUE_DOCUMENTS = 2
COUNT_BATCH_SIZE = 1 << 21
INTERCEPT_PENALTY = 1e-2
# Fallback intercept for a category with no labels.
UNTRAINED_INTERCEPT = -10.0


class Bags(NamedTuple):
    """A sparse (CSR) bag-of-words matrix with one row per text and one column per hashed word or stem."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, feature_mask: np.ndarray | None = None) -> "Bags":
        """Count the words and stems in each full text, optionally restricted to the features in ``feature_mask``."""
        words = Words.of(texts)
        word_rows = words.owners()
        lengths = words.ends - words.starts
        cell_keys = []
        for stem_length in (None, *STEM_BYTES):
            features = (words.hashes(stem_length) >> 64 - FEATURE_BITS).view(np.int64)
            word_mask = (
                lengths > (stem_length or 0)
                if feature_mask is None
                else (lengths > (stem_length or 0)) & feature_mask[features]
            )
            cell_keys.append(word_rows[word_mask] << FEATURE_BITS | features[word_mask])
        cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
        rows = cell_keys >> FEATURE_BITS
        values = np.log1p(
            counts * RATE_WORDS / (words.counts()[rows] + ADDED_WORDS)
        ).astype(np.float32)
        return cls(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            (cell_keys % FEATURES).astype(np.int32),
            values,
        )

    def entries(
        self, selected_features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return COO rows, columns and values for the sorted ``selected_features``; columns index into that array."""
        is_selected = np.zeros(FEATURES, bool)
        is_selected[selected_features] = True
        indices = np.flatnonzero(is_selected[self.features])
        rows = np.searchsorted(self.bounds, indices, "right") - 1
        return (
            rows,
            np.searchsorted(selected_features, self.features[indices]),
            self.values[indices],
        )

    def frequencies(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency over the rows selected by ``row_mask``."""
        lengths = np.diff(self.bounds)
        counts = np.zeros(FEATURES, np.int32)
        for batch in chunk_by_weight(lengths, COUNT_BATCH_SIZE):
            features = self.features[self.bounds[batch.start] : self.bounds[batch.stop]]
            counts += np.bincount(
                features[np.repeat(row_mask[batch], lengths[batch])], minlength=FEATURES
            )
        return counts


class CategoryClassifier(NamedTuple):
    """A logistic regression model for one category."""

    cues: np.ndarray
    cue_weights: np.ndarray
    chain_weights: np.ndarray
    intercept: float

    def probabilities(self, bags: Bags, earlier: np.ndarray) -> np.ndarray:
        """Predict the category's probability per row. ``earlier`` has one probability column per preceding category."""
        rows, columns, values = bags.entries(self.cues)
        text_logits = np.bincount(
            rows, values * self.cue_weights[columns], len(earlier)
        )
        return sigmoid(
            text_logits + (earlier * self.chain_weights).sum(axis=1) + self.intercept
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category, in prediction order."""

    links: dict[str, CategoryClassifier]

    def probabilities(self, text: Column | str) -> Column:
        """Return an array of per-category probabilities for ``text``, or all zeros if it is null or has no words."""
        classifiers = list(self.links.values())

        def predict(texts: pa.Array) -> pa.Array:
            feature_mask = np.zeros(FEATURES, bool)
            feature_mask[
                np.concatenate([classifier.cues for classifier in classifiers])
            ] = True
            bags = Bags.of(texts, feature_mask)
            scores = np.zeros((len(texts), len(classifiers)))
            for i, classifier in enumerate(classifiers):
                scores[:, i] = classifier.probabilities(bags, scores[:, :i])
            return matrix_to_list_array(scores)

        has_words = F.regexp_like(text, F.lit(r"[0-9A-Za-z]|[^\x00-\x7F]"))
        return F.when(has_words, text_udf(predict, "array<double>")(text)).otherwise(
            F.lit([0.0] * len(classifiers))
        )

    def classify(self, docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
        """Add ``<category>_score`` and ``is_<category>`` columns to ``docs``, overwriting them if present."""
        scores_col, columns = temp_column_name(), {}
        for i, category in enumerate(self.links):
            columns |= {
                f"{category}_score": F.col(scores_col)[i],
                f"is_{category}": F.col(scores_col)[i] >= threshold,
            }
        return (
            docs.withColumn(scores_col, self.probabilities("text"))
            .withColumns(columns)
            .drop(scores_col)
        )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_documents: int = 20_000,
    max_text_bytes: int = 24 << 20,
    folds: int = 4,
    max_cues: int = 512,
    penalty: float = 0.3,
) -> ClassifierChain:
    """Train a classifier chain in ``categories`` order. ``labels`` has a ``doc_id`` and a 0/1 column per category.

    Training uses a sample of whole documents, capped at ``max_documents`` and ``max_text_bytes`` in total. A null label
    excludes the document for that category only, and conflicting labels resolve to 1. A category with no labels, or
    no positive labels, is never predicted. Each classifier uses the ``max_cues`` most discriminative features.
    """
    doc_labels = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.array(*(F.max(F.col(name).cast("double")) for name in categories)).alias(
            "targets"
        )
    )
    bags, targets, fold_ids = _collect_training_sample(
        docs.select("doc_id", "text"), doc_labels, max_documents, max_text_bytes
    )
    targets = targets.reshape(-1, len(categories))
    fold_ids = fold_ids % folds

    classifiers = {}
    out_of_fold = np.zeros(targets.shape)
    for i, category in enumerate(categories):
        earlier = out_of_fold[:, :i]
        target = targets[:, i]
        classifiers[category] = _fit_link(bags, earlier, target, max_cues, penalty)
        for fold in range(folds if category != categories[-1] else 0):
            is_holdout = fold_ids == fold
            classifier = _fit_link(
                bags, earlier, np.where(is_holdout, np.nan, target), max_cues, penalty
            )
            out_of_fold[is_holdout, i] = classifier.probabilities(bags, earlier)[
                is_holdout
            ]
    return ClassifierChain(classifiers)


def _collect_training_sample(
    docs: DataFrame, doc_labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Sample documents and collect their bag-of-words features, targets (NaN for null) and text hashes."""

    def extract_features(texts: pa.Array) -> pa.Array:
        offsets, features, values = Bags.of(texts)
        return to_struct_array(
            features=to_list_array(offsets, features),
            values=to_list_array(offsets, values),
        )

    candidates_df = docs.join(
        F.broadcast(bounded_sample(doc_labels, max_documents, "doc_id")), "doc_id"
    )
    doc_sizes = candidates_df.groupBy("doc_id", "targets").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    doc_sizes = (
        doc_sizes.filter(F.col("bytes") <= max_bytes)
        .withColumn("draw", F.xxhash64("doc_id"))
        .toArrow()
        .sort_by("draw")
    )
    selected_docs = doc_sizes.filter(
        pa.array(np.cumsum(doc_sizes["bytes"].to_numpy()) <= max_bytes)
    )

    sampled_df = docs.dropna().join(
        F.broadcast(docs.sparkSession.createDataFrame(selected_docs)), "doc_id"
    )
    bag = text_udf(
        extract_features, "struct<features array<int>, values array<float>>"
    )("text")
    features_df = sampled_df.select(
        "draw", "targets", F.xxhash64("text").alias("hash"), bag.alias("bag")
    )
    sample = features_df.select("draw", "targets", "hash", "bag.*").toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("hash", "ascending")])
    features, values, targets = (
        sample[name].combine_chunks() for name in ("features", "values", "targets")
    )
    bags = Bags(
        lengths_to_offsets(list_lengths(features)),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return (
        bags,
        targets.flatten().to_numpy(zero_copy_only=False),
        sample["hash"].to_numpy(),
    )


def _select_features(bags: Bags, target: np.ndarray, max_features: int) -> np.ndarray:
    """Select the top features by z-score among those more frequent in positive documents than in negative ones."""
    is_positive = target == 1
    is_negative = target == 0
    positive_doc_freq = bags.frequencies(is_positive)
    candidates = np.flatnonzero(positive_doc_freq >= MIN_CUE_DOCUMENTS)
    positive_counts = positive_doc_freq[candidates]
    total_counts = positive_counts + bags.frequencies(is_negative)[candidates]
    scores = (
        positive_counts
        - total_counts * is_positive.sum() / (is_positive | is_negative).sum()
    ) / np.sqrt(total_counts)
    top_indices = np.argsort(-scores, kind="stable")[:max_features]
    return np.sort(candidates[top_indices[scores[top_indices] > 0]])


def _fit_link(
    bags: Bags, earlier: np.ndarray, target: np.ndarray, max_cues: int, penalty: float
) -> CategoryClassifier:
    """Fit one category's classifier on the rows whose ``target`` is not NaN."""
    is_labelled = ~np.isnan(target)
    if not is_labelled.any():
        return CategoryClassifier(
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(earlier.shape[1]),
            UNTRAINED_INTERCEPT,
        )
    features = _select_features(bags, target, max_cues)
    rows, columns, values = bags.entries(features)
    entry_mask = is_labelled[rows]
    rows, columns, values = (
        (np.cumsum(is_labelled) - 1)[rows[entry_mask]],
        columns[entry_mask],
        values[entry_mask],
    )
    dense = np.column_stack([earlier, np.ones(len(earlier))])[is_labelled]

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, values * weights[columns], len(dense))
            + dense @ weights[len(features) :]
        )

    def multiply_transpose(row_gradients: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(columns, values * row_gradients[rows], len(features)),
                row_gradients @ dense,
            ]
        )

    penalties = np.append(
        np.full(len(features) + earlier.shape[1], penalty), INTERCEPT_PENALTY
    )
    weights = fit_logistic(
        compute_margins, multiply_transpose, target[is_labelled], penalties
    )
    return CategoryClassifier(
        features,
        weights[: len(features)],
        weights[len(features) : -1],
        float(weights[-1]),
    )
