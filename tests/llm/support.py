"""Test helpers for small tables and synthetic text."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from accountlens.sources.literals import create_small_dataframe


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_small_dataframe(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(partitions)


def words(seed: object, count: int, vocabulary: int = 50_000) -> list[str]:
    """Generate ``count`` random synthetic words."""
    randrange = random.Random(str(seed)).randrange
    return [f"w{randrange(vocabulary)}" for _ in range(count)]


def generate_prose(seed: object, count: int) -> str:
    """Generate ``count`` words of synthetic prose, with short words and punctuation to mimic natural text."""
    rng = random.Random(str(seed))
    syllables = [
        "an",
        "ber",
        "co",
        "den",
        "el",
        "fo",
        "gra",
        "in",
        "lu",
        "mer",
        "no",
        "ra",
        "sti",
        "to",
        "ven",
    ]
    random_words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3, 4])))
        for _ in range(count)
    )
    return " ".join(
        word + rng.choice([""] * 10 + [",", "."]) for word in random_words
    ).capitalize()


def read_table_rows(corpus_dir: str, table: str) -> list[dict]:
    """Read a corpus table as a list of dicts, without Spark."""
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def run_sql(corpus_dir: str, query: str) -> list[tuple]:
    """Run ``query`` in DuckDB on the documents and benchmark tables in ``corpus_dir`` and return the sorted rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        return sorted(conn.execute(query).fetchall())


def write_tables(corpus_dir, **tables: pa.Table) -> str:
    """Write each table as Parquet to ``corpus_dir`` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
