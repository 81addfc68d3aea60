import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table
from accountlens.llm.jobs import is_held_out, quality_scores
from accountlens.llm.quality import QualityFilter, fit_ranker
from accountlens.sources.literals import create_small_dataframe
from tests.llm.support import (
    documents,
    generate_prose,
    sorted_rows,
    read_table_rows,
    write_tables,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_prose(seed, fraction):
    """Generate deliberately corrupted test prose by appending symbols to the given ``fraction`` of its words."""
    words = generate_prose(seed, 100).split()
    return " ".join(
        word + "###" * (pos < fraction * len(words)) for pos, word in enumerate(words)
    )


def test_held_out_accuracy(spark, sample):
    scores = quality_scores(spark, sample)
    assert scores.filter(
        "score NOT BETWEEN 0 AND 1 OR predicted <> int(score >= 0.7)"
    ).isEmpty()
    held_out_scores = scores.filter("held_out").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rates = dict(held_out_scores.groupBy("quality").avg("predicted").collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = (
        read_table(spark, sample, "labels").withColumn("quality", flipped).toArrow()
    )
    reordered = pa.Table.from_pylist(read_table_rows(sample, "documents")[::-1])
    modified_dir = write_tables(tmp_path, labels=labels, documents=reordered)
    assert sorted_rows(quality_scores(spark, modified_dir)) == sorted_rows(
        quality_scores(spark, sample)
    )


def test_pairwise_ranker_orders_unseen_documents_and_quantile_threshold_is_exact(spark):
    docs = documents(
        spark, [(n, generate_corrupted_prose(n, n / 100)) for n in range(100)]
    )
    pairs = [(n, n + gap) for n in range(100) for gap in (7, 20)] + [
        (None, 3),
        (4, None),
    ]
    ranker = fit_ranker(
        docs, create_small_dataframe(spark, pairs, "better bigint, worse bigint")
    )

    unseen = documents(
        spark, [(n, generate_corrupted_prose(-n, n / 10)) for n in range(10)]
    )
    quality_filter = QualityFilter.at_quantile(unseen, ranker, reject_share=0.3)
    scores = quality_filter.scores(pass_score=0.7).orderBy(F.desc("score")).collect()
    assert [(row.doc_id, row.accepted) for row in scores] == [
        (n, n < 7) for n in range(10)
    ]
    assert scores[6].score == 0.7
    assert sorted_rows(quality_filter.keep(unseen)) == sorted_rows(
        unseen.filter("doc_id < 7")
    )


def test_handles_edge_case_rows(spark):
    rows = [(n, generate_corrupted_prose(n, n % 2)) for n in range(60)]
    edge_cases = [
        (60, None),
        (61, ""),
        (62, " \n"),
        (None, generate_prose("n", 80)),
        (0, generate_corrupted_prose(0, 0)),
        (63, "buy### " * 400_000),
    ]
    labels = create_small_dataframe(
        spark,
        [(n, 1 - n % 2) for n in range(61)] + [(0, 1), (None, 1), (2, None), (99, 0)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, rows + edge_cases).withColumns(
        {name: F.lit("mine") for name in ("strength", "quality", "score")}
    )
    quality_filter = QualityFilter.from_labels(docs, labels)
    assert quality_filter.scores().filter(F.col("score").between(0, 1)).count() == 66
    assert sorted_rows(quality_filter.keep(docs)) == sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id < 60 AND doc_id % 2 = 0")
    )
    assert QualityFilter.from_labels(docs.limit(0), labels).scores().isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_rejects_only_empty_texts_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, "### ###"), (3, "")])
    accepted = QualityFilter.from_labels(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    ).keep(docs)
    assert sorted_rows(accepted.select("doc_id")) == [(1,), (2,)]
