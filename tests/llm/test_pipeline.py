import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from accountlens.llm.corpus import read_table
from accountlens.llm.jobs import load_piece_model
from accountlens.llm.tokenization import decode_documents
from tests.llm.support import generate_prose, sorted_rows, write_tables

FOOTER = generate_prose("footer", 12)
QUESTION = generate_prose("question", 14)
CLEAN = {n: generate_prose(n, 60 + n) for n in range(60)}
# Deliberately corrupted to simulate low-quality documents.
JUNK = {n: generate_prose(n, 80).replace(" ", "### ") for n in range(60, 90)}
WITH_FOOTER = {n: f"{generate_prose(n, 90)}\n{FOOTER}" for n in range(90, 95)}
EDGE_CASES = {
    95: CLEAN[1],
    96: CLEAN[50] + " venra",
    97: f"{generate_prose(97, 70)} {QUESTION}",
    98: None,
    99: "",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = CLEAN | JUNK | WITH_FOOTER | EDGE_CASES
    lengths = [None if text is None else len(text) for text in texts.values()]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=pa.table(
            {"doc_id": list(texts), "text": list(texts.values()), "n_chars": lengths}
        ),
        labels=pa.table(
            {"doc_id": range(95), "quality": [int(n not in JUNK) for n in range(95)]}
        ),
        benchmark=pa.table({"item_id": [1], "text": [QUESTION]}),
    )


def test_pipeline_applies_all_stages(spark, corpus):
    encoded = corpus_pipeline.run(spark, corpus)
    expected = (
        CLEAN
        | {n: generate_prose(n, 90) for n in range(90, 94)}
        | {94: WITH_FOOTER[94]}
    )
    assert (
        dict(
            decode_documents(encoded, load_piece_model())
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )
    assert encoded.filter("lossless AND n_tokens = size(ids)").count() == len(expected)


def test_interrupted_run_resumes_and_changed_input_triggers_full_rerun(
    spark, tmp_path, output, monkeypatch
):
    started_stages = []

    def make_append_stage(letter):
        def stage(spark, docs, sf_dir):
            started_stages.append(letter)
            suffix = (
                F.raise_error("stopped")
                if started_stages == ["a", "b"]
                else F.lit(letter)
            )
            return docs.withColumn("text", F.concat("text", suffix))

        return letter, stage

    def run_pipeline(text):
        table = pa.table({"doc_id": [1], "text": [text], "commit": ["mine"]})
        corpus_dir = write_tables(
            tmp_path, **dict.fromkeys(corpus_pipeline.INPUTS, table)
        )
        return sorted_rows(corpus_pipeline.run(spark, corpus_dir, output=output))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage("a"), make_append_stage("b")]
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("x")
    assert run_pipeline("x") == run_pipeline("x") == [(1, "xab", "mine")]
    assert started_stages == ["a", "b", "b"]
    assert run_pipeline("y") == [(1, "yab", "mine")]


@pytest.mark.parametrize(
    ("place", "kept"),
    [(0, 68 + 3), (1, 100 + 3), (2, 100 - 3 + 2), (3, 100 - 1 + 3), (4, 100 + 3)],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus, place, kept):
    edge_cases = [
        (0, CLEAN[0], len(CLEAN[0])),
        (None, generate_prose("no id", 70), None),
        (100, generate_prose("long", 20_000), None),
    ]
    docs = read_table(spark, corpus, "documents")
    docs = docs.union(spark.createDataFrame(edge_cases, docs.schema))
    docs = docs.withColumns(
        {
            name: F.lit("mine")
            for name in ("n_lines", "others", "score", "digest", "ids", "a.b")
        }
    )
    _, stage = corpus_pipeline.STAGES[place]
    result = stage(spark, docs, corpus)
    assert result.count() == kept
    if place < len(corpus_pipeline.STAGES) - 1:
        assert result.dtypes == docs.dtypes
        assert sorted_rows(result.drop("doc_id", "text", "n_chars").distinct()) == [
            ("mine",) * 6
        ]
        assert result.filter("n_chars <> length(text)").isEmpty()
    assert stage(spark, docs.limit(0), corpus).isEmpty()
