"""Weighted k-means with multiple initialisations run in parallel.

A single run often converges to a poor local optimum, and MLlib does one run per fit with initial centres that depend
on partitioning. Here each pass over the data advances all runs, and initial centres are sampled by hashing the points,
so results are deterministic. Only centres and per-cluster sums are collected to the driver.
"""

import itertools
import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.hashing import hash_uniform

STARTS = 32
# After this many iterations, only the best half of the runs advances to each subsequent iteration.
WARMUP_ITERATIONS = 3
# Stop when the relative error reduction falls below this. There are finitely many clusterings, so it always terminates.
MIN_IMPROVEMENT = 1e-3
# Round away floating-point differences in sums, which depend on row order.
CENTRE_DECIMALS = 12


class LloydStep(NamedTuple):
    """One iteration of a run: its ``centres``, their squared ``error``, and the updated cluster ``means``."""

    centres: np.ndarray
    error: float
    means: np.ndarray


def fit_centres(
    points: DataFrame, feature_cols: Sequence[str], weight_col: str, num_clusters: int
) -> np.ndarray:
    """Return the best run's sorted centres. No cluster is empty; fewer are returned only if distinct points run out."""
    centres = _init_centres(points, feature_cols, weight_col, num_clusters)
    if centres.shape[1] < num_clusters:
        return np.unique(centres[0], axis=0)

    best_centres, best_error = centres[0], np.inf
    for iteration in itertools.count(1):
        steps = sorted(
            _run_lloyd_iteration(points, feature_cols, weight_col, centres),
            key=lambda step: step.error,
        )
        if not steps:
            break
        converged = steps[0].error >= best_error * (1 - MIN_IMPROVEMENT)
        if steps[0].error < best_error:
            best_centres = steps[0].centres
            best_error = steps[0].error
        if iteration >= WARMUP_ITERATIONS:
            if converged:
                break
            steps = steps[: (len(steps) + 1) // 2]
        centres = np.array([step.means for step in steps])
    return np.unique(best_centres, axis=0)


def with_cluster(
    points: DataFrame, feature_cols: Sequence[str], centres: np.ndarray, output_col: str
) -> DataFrame:
    """Add the index of each point's nearest centre as ``output_col``."""
    if not len(centres):
        return points.withColumn(output_col, F.lit(None).cast("int"))
    cluster, _ = _nearest_centre(feature_cols, len(centres))
    return _cross_join_centres(points, centres[np.newaxis]).select(
        *points.columns, cluster.alias(output_col)
    )


def _run_lloyd_iteration(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    run_centres: np.ndarray,
) -> Iterator[LloydStep]:
    """Advance all runs by one Lloyd iteration in a single pass, dropping any run that has an empty cluster."""
    cluster, distance = _nearest_centre(feature_cols, run_centres.shape[1])
    weighted_sums = [
        F.sum(F.col(weight_col) * value)
        for value in (F.lit(1), distance, *map(F.col, feature_cols))
    ]
    totals = np.zeros((*run_centres.shape[:2], len(weighted_sums)))
    for run_id, cluster_id, *values in (
        _cross_join_centres(points, run_centres)
        .groupBy("start", cluster)
        .agg(*weighted_sums)
        .collect()
    ):
        totals[run_id, cluster_id] = values
    for centres, run_totals in zip(run_centres, totals):
        sizes, errors, feature_sums = np.split(run_totals, [1, 2], axis=1)
        if sizes.all():
            yield LloydStep(
                centres,
                np.float32(errors.sum()),
                np.round(feature_sums / sizes, CENTRE_DECIMALS),
            )


def _init_centres(
    points: DataFrame, feature_cols: Sequence[str], weight_col: str, num_clusters: int
) -> np.ndarray:
    """Return k-means++ initial centres, indexed by run, cluster and feature.

    Each point gets an exponentially distributed key with rate equal to its weight times its squared distance to the
    nearest chosen centre. Taking the smallest key samples the next centre in proportion to rate in one aggregation.
    """
    centres = np.empty((STARTS, 0, len(feature_cols)))
    for num_chosen in range(num_clusters):
        rate = F.col(weight_col) * (
            _nearest_centre(feature_cols, num_chosen)[1] if num_chosen else 1
        )
        sampling_key = F.try_divide(
            -F.log(hash_uniform("start", F.lit(num_chosen), *feature_cols)), rate
        )
        sample_aggs = [
            F.min_by(name, sampling_key).alias(name) for name in feature_cols
        ]
        samples = sorted(
            _cross_join_centres(points, centres)
            .groupBy("start")
            .agg(*sample_aggs)
            .dropna()
            .collect()
        )
        if not samples:
            break
        centres = np.concatenate(
            [centres, np.array(samples)[:, np.newaxis, 1:]], axis=1
        )
    return centres


def _cross_join_centres(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Replicate each point once per run, adding the run index as ``start`` and that run's ``centres``."""
    literal = F.from_json(
        F.lit(json.dumps(centres.tolist())), "array<array<array<double>>>"
    )
    return points.select("*", F.posexplode(literal).alias("start", "centres"))


def _nearest_centre(
    feature_cols: Sequence[str], num_clusters: int
) -> tuple[Column, Column]:
    """Return the index of the nearest of a row's ``centres`` and the squared distance to it."""
    deltas = (
        [
            F.col(name) - F.col("centres")[cluster][i]
            for i, name in enumerate(feature_cols)
        ]
        for cluster in range(num_clusters)
    )
    distances = F.array(
        *(sum(delta * delta for delta in centre_deltas) for centre_deltas in deltas)
    )
    min_distance = F.array_min(distances)
    return (F.array_position(distances, min_distance) - 1).cast("int"), min_distance
