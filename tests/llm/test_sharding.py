import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountlens.llm.jobs import shard_manifest
from accountlens.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.support import documents, generate_prose, sorted_rows, read_table_rows


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def shard_skew(shards, weight_fn):
    loads = [sum(map(weight_fn, shard_rows)) for shard_rows in shards.values()]
    return (max(loads) - min(loads)) / np.mean(loads)


def test_pack_bins_matches_items_to_remaining_capacity():
    capacity = np.array([[9.0, 1.0], [1.0, 9.0]])
    assert pack_bins(
        np.array([[0.0, 4.0], [8.0, 1.0], [1.0, 5.0], [1.0, 0.0]]), capacity, np.ones(2)
    ).tolist() == [1, 0, 1, 0]
    assert not capacity.any()


def test_shard_manifest_balances_bytes_tokens_and_rows_and_colocates_duplicates(
    spark, large_sample
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(large_sample, "documents")
    }
    rows = shard_manifest(spark, large_sample).collect()
    shards = group_by_shard(rows)
    assert sorted(shards) == list(range(40))
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert shard_skew(shards, lambda row: row.size) < 0.01
    assert shard_skew(shards, lambda row: row.tokens) < 0.1
    assert shard_skew(shards, lambda row: 1) < 0.5


def test_oversized_duplicate_group_is_split_and_shards_stay_balanced(spark):
    rows = [
        (n, generate_prose("hot", 20) if n % 3 == 0 else generate_prose(n, 1 + n % 40))
        for n in range(12_000)
    ]
    assignment = assign_shards(documents(spark, rows), 6)
    shards = group_by_shard(assignment.collect())
    assert shard_skew(shards, lambda row: row.size) < 0.01
    assert shard_skew(shards, lambda row: 1) < 0.05
    assert sorted_rows(
        assign_shards(documents(spark, rows[::-1], partitions=7), 6)
    ) == sorted_rows(assignment)


def test_edge_case_rows_are_assigned_and_written(spark, output):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
        (4, "é " * 1_000_000),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("size", "shard", "rows", "digest")}
    )
    assignment = assign_shards(docs, 40)
    assert sorted(map(len, group_by_shard(assignment.collect()).values())) == [
        1,
        1,
        1,
        2,
        2,
    ]
    expected_sizes = [
        (None, 21),
        (1, 16),
        (2, 16),
        (3, 21),
        (3, 21),
        (3, 21),
        (4, 3_000_016),
    ]
    assert sorted_rows(assignment.select("doc_id", "size")) == expected_sizes

    write_shards(docs, assignment, output)
    written_df = spark.read.parquet(output)
    assignment_columns = ["doc_id", "shard", "slot"]
    assert sorted_rows(written_df.select("doc_id", "text")) == sorted_rows(
        docs.select("doc_id", "text")
    )
    assert sorted_rows(written_df.select(*assignment_columns)) == sorted_rows(
        assignment.select(*assignment_columns)
    )
    assert assign_shards(docs.limit(0), 3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(docs, 0)
