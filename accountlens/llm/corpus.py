"""Corpus table access and DataFrame helpers shared by the operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.joins import skew_join, with_columns_of
from accountlens.sources.scratch import materialize

SIEVE_WORDS = 1 << 20


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def add_lookup_column(
    df: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Add the column ``name`` to ``df`` by looking up ``key`` in the two-column (key, value) ``table``.

    Rows rejected by the Bloom filter get null without being shuffled.
    """
    join_key = temp_column_name()
    table = materialize(table.toDF(join_key, name))
    candidate_df, unmatched_df = split_by_bloom_filter(
        df.withColumn(join_key, key), table, join_key
    )
    return (
        skew_join(candidate_df, table, join_key)
        .union(with_columns_of(unmatched_df, table))
        .drop(join_key)
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    The keys are hashed into a broadcast bitmap of at most ``SIEVE_WORDS`` 64-bit words. With tens of millions of keys
    it saturates and the false positive rate rises, but there are never false negatives.
    """
    word_index_col = temp_column_name()
    bits_col = temp_column_name()
    # Cast to a common type, since equal numbers of different widths hash differently.
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias(word_index_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    is_set = (word_index == F.col(word_index_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def sieve(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter before an inner join with ``keys_df``."""
    return split_by_bloom_filter(df, keys_df, key)[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to ``limit`` distinct rows by a hash of ``keys``, so the result is independent of partitioning."""
    return df.distinct().orderBy(F.xxhash64(*keys), *df.columns).limit(limit)
