import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountlens.llm import cuckoo
from accountlens.llm.definitions import LINE_DEDUP_MANIFEST_SQL
from accountlens.llm.jobs import line_dedup_manifest
from accountlens.llm.line_dedup import LineIndex, dedup_lines, restore_lines
from accountlens.sources.scratch import materialize
from tests.llm.support import documents, sorted_rows, run_sql
from tests.support import shuffled_rows

FOOTER = "Subscribe to our newsletter for the latest offers"


def brute_force_dedup(indexed_rows, input_rows, min_chars, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    line_docs = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in text.split("\n"):
            line_docs[normalize(line)].add(doc_id)
    max_ids = {
        line: max(ids)
        for line, ids in line_docs.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    return [
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if max_ids.get(normalize(line), doc_id) == doc_id
            ),
        )
        for doc_id, text in input_rows
    ]


def test_line_dedup_manifest_matches_reference_sql(spark, sample):
    expected = run_sql(sample, LINE_DEDUP_MANIFEST_SQL)
    assert sum(row[2] for row in expected) > 0
    assert sorted_rows(line_dedup_manifest(spark, sample)) == expected


@pytest.mark.parametrize("max_common_lines", [0, 1])
def test_handles_edge_case_rows(spark, max_common_lines):
    rows = [
        (1, f"own\n{FOOTER}\n{FOOTER}\n"),
        (2, f" \t{FOOTER.upper()}\r"),
        (3, FOOTER),
        (3, FOOTER),
        (4, f"{'long ' * 500_000}\n{FOOTER}"),
        (5, f"{FOOTER}\nx\n{FOOTER}"),
        (None, FOOTER),
        (6, None),
        (7, ""),
        (8, f"\N{NO-BREAK SPACE}{FOOTER}"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("keeper", "key_low", "n_lines")}
    )
    result = (
        LineIndex.empty(spark)
        .insert(docs)
        .dedup(docs, max_common_lines=max_common_lines)
    )
    assert sorted_rows(
        result.select("doc_id", "text", "n_lines", F.size("dropped_lines"), "keeper")
    ) == [
        (None, FOOTER, 1, 0, "mine"),
        (1, "own\n", 4, 2, "mine"),
        (2, "", 1, 1, "mine"),
        (3, "", 1, 1, "mine"),
        (3, "", 1, 1, "mine"),
        (4, "long " * 500_000, 2, 1, "mine"),
        (5, f"{FOOTER}\nx\n{FOOTER}", 3, 0, "mine"),
        (6, None, 1, 0, "mine"),
        (7, "", 1, 0, "mine"),
        (8, f"\N{NO-BREAK SPACE}{FOOTER}", 1, 0, "mine"),
    ]
    assert sorted_rows(restore_lines(result)) == sorted_rows(docs.drop("n_lines"))
    assert dedup_lines(docs.limit(0)).isEmpty()


def test_thresholds_count_code_points_and_distinct_documents(spark):
    short, long, rare = "é" * 39, "é" * 40, "r" * 50
    rows = [
        (doc_id, f"{short}\n{long}" + f"\n{rare}\n{rare}" * (doc_id > 0))
        for doc_id in range(5)
    ]
    texts = dict(dedup_lines(documents(spark, rows)).select("doc_id", "text").collect())
    assert texts == {
        0: short,
        **dict.fromkeys([1, 2, 3], f"{short}\n{rare}\n{rare}"),
        4: rows[4][1],
    }


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, output):
    rng = random.Random(3)
    rows = [
        (doc_id, "\n".join(f"line {rng.randrange(120)}" for _ in range(6)))
        for doc_id in range(90)
    ]
    docs = documents(spark, rows)

    def check_index(index, indexed_rows, **options):
        result = sorted_rows(index.dedup(docs, **options).select("doc_id", "text"))
        assert result == brute_force_dedup(indexed_rows, rows, 3, 3)
        n_entries = sum(
            np.count_nonzero(cuckoo.deserialize_filter(row.buckets))
            for row in index.filters.collect()
        )
        assert (
            n_entries
            == index.repeated_lines
            == index.counts.filter("documents >= 3").count()
        )

    initial_index = LineIndex.empty(spark, min_chars=3, min_documents=3).insert(
        docs.filter("doc_id < 50")
    )
    check_index(initial_index, rows[:50])
    after_insert = initial_index.insert(docs.filter("doc_id >= 40")).save(output)
    check_index(after_insert, rows, max_broadcast_bytes=0, max_common_lines=0)
    check_index(after_insert, rows, max_common_lines=90)
    after_delete = LineIndex.load(spark, output).delete(
        spark.range(30, 200).toDF("doc_id")
    )
    check_index(after_delete, rows[:30])
    check_index(after_delete.insert(docs.filter("doc_id >= 80")), rows[:30] + rows[80:])


def test_filters_are_resharded_as_they_fill(spark):
    text = "\n".join(f"line {n}" for n in range(cuckoo.SLOTS))
    docs = documents(spark, [(1, f"{text}\nown"), (2, text)])
    index = LineIndex.empty(spark, min_chars=3, min_documents=2).insert(docs)
    assert index.shards == index.filters.dropna().count() == 3
    for n_broadcast_shards in (1, 3):
        result = index.dedup(
            docs,
            max_broadcast_bytes=n_broadcast_shards * cuckoo.FILTER_BYTES,
            max_common_lines=0,
        )
        assert sorted_rows(result.select("doc_id", "text")) == [(1, "own"), (2, text)]


def test_cuckoo_filter_retains_remaining_keys_after_deletes_with_few_false_positives():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    stored_keys = keys[: int(0.9 * cuckoo.SLOTS)]
    absent_keys = keys[cuckoo.SLOTS :]
    buckets = cuckoo.deserialize_filter(bytes(cuckoo.FILTER_BYTES))

    def get_hit_rate(lookup_keys):
        return cuckoo.may_contain(
            buckets[None], np.zeros(len(lookup_keys), int), lookup_keys
        ).mean()

    cuckoo.insert(buckets, stored_keys)
    assert get_hit_rate(stored_keys) == 1 and get_hit_rate(absent_keys) < 3e-4
    cuckoo.delete(buckets, stored_keys[::2])
    assert (
        get_hit_rate(stored_keys[1::2]) == 1 and get_hit_rate(stored_keys[::2]) < 1e-3
    )
    with pytest.raises(cuckoo.FilterFullError):
        cuckoo.insert(buckets, absent_keys)


def test_shuffles_only_documents_with_rare_duplicate_lines_to_drop(spark):
    rows = [
        (n, f"own line {n}\n{FOOTER}" + f"\nrare line {n // 5}" * (n < 20))
        for n in range(3000)
    ]
    docs = materialize(documents(spark, rows))
    index = LineIndex.empty(spark, min_chars=3).insert(docs)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with shuffled_rows(spark) as shuffle_row_counts:
            result = sorted_rows(
                index.dedup(docs, max_common_lines=2).select("doc_id", "text")
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert result == brute_force_dedup(rows, rows, 3, 5)
    assert 0 < max(shuffle_row_counts) < 100


def test_small_update_does_not_shuffle_stored_index(spark, tmp_path):
    rows = [
        (n, "\n".join(f"{FOOTER} {n} {line}" for line in range(100)))
        for n in range(201)
    ]
    index = (
        LineIndex.empty(spark)
        .insert(documents(spark, rows[:-1]))
        .save(str(tmp_path / "index"))
    )
    # This threshold allows broadcasting the update but not the index.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        with shuffled_rows(spark) as shuffle_row_counts:
            updated_index = index.insert(documents(spark, rows[-2:])).delete(
                documents(spark, rows[:2])
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(shuffle_row_counts) < 1000
    assert updated_index.references.count() == updated_index.counts.count() == 199 * 100
