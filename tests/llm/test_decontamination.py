import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table
from accountlens.llm.decontamination import WindowSet, decontaminate, find_contamination
from accountlens.llm.definitions import CONTAMINATION_REPORT_SQL
from accountlens.llm.jobs import contamination_report
from accountlens.llm.texts import Words
from accountlens.sources.literals import create_small_dataframe
from tests.llm.support import (
    documents,
    physical_plan,
    sorted_rows,
    run_sql,
    write_tables,
)

QUESTION = "Which of the three rivers on the map is the longest one?"
ITEMS_SCHEMA = "item_id bigint, text string"


def test_contamination_report_matches_reference_sql_without_shuffle(spark, sample):
    report = contamination_report(spark, sample)
    expected = run_sql(sample, CONTAMINATION_REPORT_SQL)
    assert any(row[-1] for row in expected)
    assert sorted_rows(report) == expected
    assert (
        "Exchange" not in physical_plan(report)
        and physical_plan(report).count("ArrowEvalPython") == 1
    )


def test_matches_overlapping_ngrams_of_all_lengths_with_single_or_split_benchmark(
    spark, tmp_path
):
    rng = random.Random(2)

    def make_text(count):
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(count)
        )

    items = {
        "item_id": [*range(5, 25), 9, None, 30],
        "text": [*map(make_text, [0, *range(4, 23), 12, 6]), None],
    }
    docs = {"doc_id": range(200), "text": [make_text(n % 40) for n in range(200)]}
    corpus_dir = write_tables(
        tmp_path, benchmark=pa.table(items), documents=pa.table(docs)
    )
    assert sorted_rows(contamination_report(spark, corpus_dir)) == run_sql(
        corpus_dir, CONTAMINATION_REPORT_SQL
    )

    tables = [
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    ]
    assert sorted_rows(find_contamination(*tables, max_part_bytes=900)) == sorted_rows(
        find_contamination(*tables)
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    windows = WindowSet.of(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "x y"]}), 2
    )
    match_starts, _ = windows.occurrences(Words.of(pa.array(["b a b x", "y x y"])))
    assert sorted(match_starts) == [1, 5]


def test_removes_contaminated_spans_or_documents_from_edge_case_rows(spark):
    filler = "filler " * 400_000
    rows = [
        (None, f"Café: {QUESTION.upper()} Née. Mount Tor!"),
        (1, None),
        (2, ""),
        (3, QUESTION),
        (3, QUESTION),
        (4, filler + QUESTION),
        (5, "Which of the three rivers on the map is blue? Mount Torso."),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("n_hit", "spans", "item_id")}
    )
    benchmark = create_small_dataframe(
        spark,
        [(1, QUESTION), (1, QUESTION), (None, "mount tor"), (2, None), (3, "?")],
        ITEMS_SCHEMA,
    )

    def run_decontamination(items, **options):
        result = decontaminate(docs, items, **options)
        assert (
            result.columns == docs.columns
            and physical_plan(result).count("ArrowEvalPython") == 1
        )
        return [row[:2] for row in sorted_rows(result.filter("spans = 'mine'"))]

    assert run_decontamination(benchmark) == [rows[1], rows[2], rows[6]]
    without_spans = [
        (None, "Café: \n? Née. \n!"),
        *rows[1:3],
        (4, filler + "\n?"),
        rows[6],
    ]
    assert run_decontamination(benchmark, max_hit_share=0.9) == without_spans
    assert run_decontamination(benchmark.limit(0)) == rows
    null_id_row = find_contamination(docs, benchmark).filter("doc_id IS NULL").first()
    assert (null_id_row.n_hit, null_id_row.item_ids) == (14, ["1"])
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
