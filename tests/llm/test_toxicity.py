import random

import pytest
from pyspark.sql import functions as F

from accountlens.llm import toxicity
from accountlens.llm.corpus import read_table
from accountlens.llm.jobs import is_held_out, read_training_labels
from accountlens.llm.toxicity import fit_chain
from accountlens.sources.literals import create_small_dataframe
from tests.llm.support import documents, generate_prose, sorted_rows, words

LABELS_SCHEMA = "doc_id bigint, toxic int, threat int"


@pytest.fixture(scope="module")
def labelled(spark):
    # "grumblo" and "zappit" are synthetic placeholders for an insult and a threat.
    suffixes = {0: " grumblo grumblo zappit", 1: " grumblo grumblo"}
    texts = [generate_prose(n, 40) + suffixes.get(n % 5, "") for n in range(300)]
    docs = documents(spark, [*enumerate(texts), (300, None), (None, "x")])
    rows = [
        (n, int(n % 5 < 2), None if n % 7 == 0 else int(n % 5 == 0)) for n in range(301)
    ]
    return docs, create_small_dataframe(
        spark, [*rows, *rows[:9], (None, 1, 1), (999, 1, 0)], LABELS_SCHEMA
    )


def test_held_out_accuracy(spark, large_sample):
    docs = read_table(spark, large_sample, "documents")
    chain = fit_chain(docs, read_training_labels(spark, large_sample), ["toxic"])
    predictions = (
        chain.classify(docs)
        .join(read_table(spark, large_sample, "labels"), "doc_id")
        .filter(is_held_out())
    )
    filters = ("toxic = 1 AND quality = 1", "toxic = 1", "toxic = 0")
    high_quality_recall, recall, false_positive_rate = predictions.selectExpr(
        *(f"avg(int(is_toxic)) FILTER (WHERE {x})" for x in filters)
    ).first()
    # Some low-quality documents are labelled toxic even though they no longer contain a toxic word.
    assert high_quality_recall > 0.97 and recall > 0.9 and false_positive_rate < 0.005


def test_classifies_multiple_categories_and_edge_case_rows(spark, labelled):
    chain = fit_chain(*labelled, ["toxic", "threat"])
    assert chain.links["threat"].chain_weights.shape == (1,)
    rows = [
        (1, generate_prose("a", 40)),
        (2, generate_prose("b", 40) + " Grumblos, grumblo!"),
        (3, generate_prose("c", 40) + " grumblo grumblo zappit"),
        (3, generate_prose("c", 40) + " grumblo grumblo zappit"),
        (4, generate_prose("d", 300_000) + " grumblo" * 6_000),
        (5, None),
        (None, " ... "),
    ]
    docs = documents(spark, rows).withColumns(
        {"is_toxic": F.lit("mine"), "toxic": F.lit("mine")}
    )
    result = chain.classify(docs)
    assert sorted_rows(result.select("doc_id", "is_toxic", "is_threat")) == [
        (None, False, False),
        (1, False, False),
        (2, True, False),
        (3, True, True),
        (3, True, True),
        (4, True, False),
        (5, False, False),
    ]
    assert result.filter("doc_id = 5").select("toxic", "toxic_score").first() == (
        "mine",
        0,
    )
    assert chain.classify(docs.limit(0)).isEmpty()


def test_downstream_classifier_benefits_from_upstream_classifier_with_more_labels(
    spark,
):
    # Only five of the ten synthetic insults occur in documents labelled for the second category.
    docs = documents(
        spark,
        [
            (n, generate_prose(n, 20) + f" {n % 20}qx {n % 20}qx" * (n % 20 < 10))
            for n in range(600)
        ],
    )
    rows = [
        (n, int(n % 20 < 10), None if 5 <= n % 20 < 10 else int(n % 20 < 10))
        for n in range(600)
    ]
    labels = create_small_dataframe(spark, rows, LABELS_SCHEMA)
    unlabelled_docs = docs.filter("doc_id % 20 BETWEEN 5 AND 9")
    chained_score, standalone_score = (
        fit_chain(docs, labels, categories)
        .classify(unlabelled_docs)
        .agg(F.avg("threat_score"))
        .first()[0]
        for categories in (["toxic", "threat"], ["threat"])
    )
    assert chained_score > 2 * standalone_score


def test_downstream_classifiers_train_on_out_of_fold_predictions(spark, monkeypatch):
    captured_scores = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(features, upstream_scores, *args):
        captured_scores.append(upstream_scores)
        return original_fit_link(features, upstream_scores, *args)

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    random_labels = [random.Random(n).randrange(2) for n in range(400)]
    docs = documents(spark, [(n, " ".join(words(n, 60, 4000))) for n in range(400)])
    chain = fit_chain(
        docs,
        create_small_dataframe(
            spark, [(n, x, x) for n, x in enumerate(random_labels)], LABELS_SCHEMA
        ),
        ["toxic", "threat"],
    )

    in_sample = chain.classify(docs).orderBy(F.xxhash64("doc_id")).collect()
    assert sum(row.is_toxic == random_labels[row.doc_id] for row in in_sample) > 390
    assert (
        sum(
            (score >= 0.5) == random_labels[row.doc_id]
            for row, (score,) in zip(in_sample, captured_scores[-1])
        )
        < 240
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, 0, 0), (2, 0, 0)]])
def test_flags_nothing_without_positive_labels(spark, labelled, rows):
    chain = fit_chain(
        labelled[0],
        create_small_dataframe(spark, rows, LABELS_SCHEMA),
        ["toxic", "threat"],
    )
    assert chain.classify(labelled[0]).filter("is_toxic OR is_threat").isEmpty()
