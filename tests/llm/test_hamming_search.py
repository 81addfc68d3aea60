import numpy as np
import pytest
from pyspark.sql import functions as F

from accountlens.llm import hamming_search
from accountlens.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from accountlens.llm.jobs import embedding_neighbours
from accountlens.sources.literals import create_small_dataframe
from tests.llm.support import sorted_rows, read_table_rows


def brute_force_search(queries, codes, k):
    """Return each query's ``k`` nearest neighbours by Hamming distance. Both inputs map ids to integer codes."""
    result = []
    for query_id, query_code in sorted(queries.items()):
        nearest = sorted(
            ((query_code ^ code).bit_count(), code_id)
            for code_id, code in codes.items()
        )[:k]
        result += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(nearest, 1)
        ]
    return result


def as_integers(codes):
    return {
        code_id: int.from_bytes(code.tobytes()) for code_id, code in enumerate(codes)
    }


def test_embedding_neighbours_has_full_recall(spark, large_sample):
    rows = read_table_rows(large_sample, "embeddings")
    codes = {
        row["vec_id"]: sum(
            1 << bit for bit, value in enumerate(row["embedding"]) if value > 0
        )
        for row in rows
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 20 == 0}
    assert sorted_rows(embedding_neighbours(spark, large_sample)) == brute_force_search(
        queries, codes, 10
    )


@pytest.mark.parametrize(
    ("rows", "width", "k"),
    [(1, 1, 1), (3, 2, 5), (900, 1, 7), (2000, 8, 10), (300, 21, 3)],
)
def test_index_is_exact_with_ties_and_skewed_codes(rows, width, k):
    codes = np.random.default_rng(rows).integers(0, 256, (rows + 30, width), np.uint8)
    codes[::3] = codes[0]
    indexed_codes = codes[:rows]
    queries = codes[rows:]
    result = zip(
        *(
            column.tolist()
            for column in MultiIndex(indexed_codes, np.arange(rows), k).search(queries)
        )
    )
    expected = brute_force_search(as_integers(queries), as_integers(indexed_codes), k)
    assert list(result) == [
        (query_id, code_id, distance) for query_id, _, code_id, distance in expected
    ]


def test_query_with_close_neighbours_stops_at_small_radius(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (50_000, 8), np.uint8)
    codes[1:4] = codes[0] ^ np.eye(3, 8, dtype=np.uint8)
    index = MultiIndex(codes, np.arange(len(codes)), 4)
    checked_rows = []
    original_candidates = index._candidates

    def candidates_spy(*args):
        batches = list(original_candidates(*args))
        checked_rows.extend(row for _, rows in batches for row in rows)
        return batches

    monkeypatch.setattr(index, "_candidates", candidates_spy)
    assert index.search(codes[:1])[1].tolist() == [0, 1, 2, 3]
    assert len(checked_rows) < 20


def test_search_with_many_shards_and_blocks_matches_brute_force(spark):
    codes = np.random.default_rng(1).integers(0, 256, (500, 2), np.uint8)
    df = create_small_dataframe(
        spark,
        [(n, code.tobytes()) for n, code in enumerate(codes)],
        "id bigint, code binary",
    )
    result = find_nearest_codes(
        df.filter("id < 40"), df, 6, max_shard_rows=50, max_block_queries=5
    )
    assert sorted_rows(result) == brute_force_search(
        as_integers(codes[:40]), as_integers(codes), 6
    )


def test_deduplicates_queries_and_widens_search_only_for_unresolved_queries(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    clustered = np.repeat(rng.integers(0, 256, (20, 8), np.uint8), 6, axis=0)
    clustered[::2, 0] ^= 1
    codes = np.vstack([clustered, rng.integers(0, 256, (3, 8), np.uint8)])
    df = create_small_dataframe(
        spark,
        [(n, code.tobytes()) for n, code in enumerate(codes)],
        "id bigint, code binary",
    )
    passes = []
    original_search = hamming_search._ShardedCodes.search

    def search_spy(shards, queries, blocks, limit):
        passes.append((queries.count(), limit < 64))
        return original_search(shards, queries, blocks, limit)

    monkeypatch.setattr(hamming_search._ShardedCodes, "search", search_spy)
    result = find_nearest_codes(df, df, 6, max_block_queries=10)
    assert sorted_rows(result) == brute_force_search(
        as_integers(codes), as_integers(codes), 6
    )
    first_pass, (n_unresolved, is_radius_limited) = passes
    assert (
        first_pass == (2 * 20 + 3, True) and n_unresolved <= 3 and not is_radius_limited
    )


def test_handles_edge_case_rows(spark):
    vectors = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, None, float("nan")]),
        (3, [0.0, 2.0]),
        (4, [1.0] * 20),
        (5, None),
        (6, []),
        (None, [1.0, 1.0]),
    ]
    df = create_small_dataframe(
        spark, vectors, "id bigint, vector array<double>"
    ).withColumn("code", sign_code("vector"))
    df = df.withColumns({name: F.lit("mine") for name in ("shard", "rank", "distance")})
    result = find_nearest_codes(df.filter("id IS NULL OR id IN (1, 5, 6)"), df, 10)
    assert sorted_rows(result) == [
        (1, 1, 1, 0),
        (1, 2, 2, 1),
        (1, 3, 3, 1),
        (1, 4, 4, 18),
    ]
    assert (
        find_nearest_codes(df, df.limit(0), 3).isEmpty()
        and find_nearest_codes(df.limit(0), df, 3).isEmpty()
    )
