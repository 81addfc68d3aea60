"""Hash-based fingerprints and pseudorandom draws that are deterministic across partitionings and task retries."""

import hashlib
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIFORM_STEPS = 2**52
# A Poisson draw with mean 1 exceeds this with probability below 1e-8.
MAX_POISSON_DRAW = 11


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in the open interval (0, 1)."""
    return (hash_bucket(UNIFORM_STEPS, *columns) + 0.5) / UNIFORM_STEPS


def poisson_draw(uniform: Column) -> Column:
    """Convert a uniform value to a Poisson draw with mean 1, using inverse transform sampling."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(MAX_POISSON_DRAW))
    return sum((uniform > threshold).cast("int") for threshold in cdf)


def row_fingerprint(*columns: str) -> list[Column]:
    """Return a 128-bit fingerprint of ``columns`` as two hashes. Null flags are included because hashes skip nulls."""
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"_fingerprint_{seed}")
        for seed in range(2)
    ]


def compute_content_digest(df: DataFrame) -> tuple[int, str]:
    """Return the row count of ``df`` and a digest of its schema and contents that does not depend on row order."""
    fingerprints_df = df.select(*row_fingerprint(*df.columns))
    sum_exprs = (
        F.sum(F.col(column).cast("decimal(28)")) for column in fingerprints_df.columns
    )
    row_count, *checksums = fingerprints_df.agg(F.count("*"), *sum_exprs).first()
    return (
        row_count,
        hashlib.sha256(f"{df.dtypes} {row_count} {checksums}".encode()).hexdigest(),
    )
