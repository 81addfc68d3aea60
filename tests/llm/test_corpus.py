import pytest
from pyspark.sql import functions as F

from accountlens.llm import corpus
from accountlens.sources.literals import create_small_dataframe
from tests.llm.support import documents, sorted_rows

ROWS = [(None, "no id"), *((n, f"text {n}") for n in range(500)), (499, "text 499")]


@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_bloom_filter_split_preserves_all_rows_without_false_negatives(spark, key_type):
    keys = create_small_dataframe(spark, [(None,), (7,), (499,)], f"doc_id {key_type}")
    candidates, unmatched = corpus.split_by_bloom_filter(
        documents(spark, ROWS), keys, "doc_id"
    )
    assert sorted_rows(candidates.select("doc_id")) == [(None,), (7,), (499,), (499,)]
    assert sorted_rows(candidates.union(unmatched)) == ROWS


@pytest.mark.parametrize("sieve_words", [1, corpus.SIEVE_WORDS])
def test_lookup_values_are_unchanged_when_bloom_filter_is_saturated(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(corpus, "SIEVE_WORDS", sieve_words)
    values = {n: -n for n in range(1, 500, 2)}
    lookup_df = create_small_dataframe(
        spark, list(values.items()), "key bigint, value bigint"
    )
    result = corpus.add_lookup_column(
        documents(spark, ROWS), F.col("doc_id"), lookup_df, "value"
    )
    assert sorted_rows(result) == [
        (doc_id, text, values.get(doc_id)) for doc_id, text in ROWS
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    keys = df.filter("key IS NULL OR key % 10 = 0")
    candidates = corpus.sieve(df, keys, "key")
    assert keys.subtract(candidates).isEmpty() and candidates.count() < 10_100
