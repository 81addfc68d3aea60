import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accountlens.llm import near_dedup
from accountlens.llm.alignment import banded_edit_distance, is_within_edit_distance
from accountlens.llm.jobs import near_duplicates
from accountlens.llm.near_dedup import drop_near_duplicates, find_near_duplicate_classes
from accountlens.llm.order_minhash import OrderMinHash
from tests.llm.support import documents, sorted_rows, read_table_rows, words

SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row, right = offsets, np.array(right)
    for i, item in enumerate(left, 1):
        costs = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(costs - offsets) + offsets
    return row[-1]


def brute_force_clusters(rows):
    """Cluster near duplicates by comparing all pairs, labelling each connected component with its lowest id."""
    tokens = {
        n: re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for n, text in rows
    }
    counts = {
        n: Counter(tuple(seq[i : i + 5]) for i in range(max(1, len(seq) - 4)))
        for n, seq in tokens.items()
    }
    shingles = {
        n: {hash((ngram, k)) for ngram, freq in c.items() for k in range(freq)}
        for n, c in counts.items()
    }
    clusters = {n: {n} for n in tokens}
    for left, right in combinations(sorted(tokens, key=lambda n: len(shingles[n])), 2):
        if right in clusters[left] or 5 * len(shingles[left]) < 4 * len(
            shingles[right]
        ):
            continue
        if 9 * len(shingles[left] & shingles[right]) >= 4 * (
            len(shingles[left]) + len(shingles[right])
        ):
            if 5 * edit_distance(tokens[left], tokens[right]) <= max(
                len(tokens[left]), len(tokens[right])
            ):
                merged = clusters[left] | clusters[right]
                clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, min(members), len(members), n != min(members))
        for n, members in clusters.items()
    )


def apply_random_edits(original, seed, n_edits):
    rng, result = random.Random(seed), list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.randrange(2)] = words(
            rng.random(), rng.randrange(2), vocabulary=5
        )
    return result


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 8))
def test_banded_edit_distance_agrees_with_full_edit_distance(left, right, margin):
    distance, (longer, shorter) = edit_distance(left, right), sorted(
        (left, right), key=len, reverse=True
    )
    banded = banded_edit_distance(longer, shorter, margin)
    assert (
        banded == distance
        or banded > distance > len(longer) - len(shorter) + 2 * margin
    )
    assert is_within_edit_distance(np.array(left), np.array(right), int(distance))
    assert not distance or not is_within_edit_distance(
        np.array(left), np.array(right), int(distance) - 1
    )


def test_band_widens_for_large_shift():
    base = np.arange(1000)
    assert is_within_edit_distance(
        base, np.roll(base, 100), 200
    ) and not is_within_edit_distance(base, np.roll(base, 100), 199)


def test_sketches_depend_on_order_and_repetition_but_not_batching():
    blocks = [" ".join(words(n, 200)) for n in range(10)]
    texts = [
        " ".join(blocks),
        " ".join(blocks).upper(),
        " ".join(blocks[::-1]),
        " ".join(blocks * 4),
        "",
        "one",
    ]
    minhash = OrderMinHash(sketches=200)
    sketches = minhash.sketch(pa.array(texts)).to_pylist()
    similarities = [
        np.mean(np.equal(sketches[0]["sketches"], other["sketches"]))
        for other in sketches[1:4]
    ]
    assert similarities[0] == 1 and similarities[1] < 0.1 and similarities[2] < 0.1
    assert [
        minhash.sketch(pa.array([text])).to_pylist()[0] for text in texts
    ] == sketches


def test_near_duplicates_job_matches_brute_force(spark, sample):
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")]
    )
    assert sorted_rows(near_duplicates(spark, sample)) == expected


def test_skewed_buckets_keep_full_recall_with_few_comparisons(spark, monkeypatch):
    passage = words("passage", 100)
    original = words("original", 120)
    chain = [words("chain", 100)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = [passage + words(n, 5 + n % 60) for n in range(400)] + [
        apply_random_edits(original, n, n % 7) for n in range(400)
    ]
    texts += [*chain, *(apply_random_edits(texts[n], n, 2) for n in range(30, 400, 9))]
    template = words("template", 150)
    for seed in range(300):
        fill_positions = random.Random(seed).sample(range(len(template)), 3)
        texts.append(
            [
                f"filled{seed}" if pos in fill_positions else word
                for pos, word in enumerate(template)
            ]
        )
    rows = list(
        enumerate(" ".join(text) for text in random.Random(0).sample(texts, len(texts)))
    )

    pair_counts = []
    original_verified = near_dedup._Classes.verified

    def verified_spy(classes, pairs):
        pair_counts.append(pairs.count())
        return original_verified(classes, pairs)

    monkeypatch.setattr(near_dedup, "MAX_TASK_HOLDERS", 100)
    monkeypatch.setattr(near_dedup._Classes, "verified", verified_spy)
    assert sorted_rows(
        find_near_duplicate_classes(documents(spark, rows))
    ) == brute_force_clusters(rows)
    assert sum(pair_counts) < 3 * len(rows)


def test_handles_edge_case_rows(spark):
    long_doc = words("long", 200_000)
    halves = [" ".join(words(seed, 300)) for seed in "ab"]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (4, "Two words"),
        (None, "two, WORDS"),
        (4, "the same id with another text"),
        (5, " ".join(long_doc)),
        (6, " ".join(apply_random_edits(long_doc, 1, 500))),
        (7, " ".join(halves)),
        (8, " ".join(halves[::-1])),
        (None, "alone without an id"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("digest", "node", "class_id", "size")}
    )
    clusters = defaultdict(list)
    for doc_id, class_id, size, _ in sorted_rows(find_near_duplicate_classes(docs)):
        clusters[class_id, size].append(doc_id)
    singletons = {(n, 1): [n] for n in (None, 3, 4, 7, 8)}
    assert clusters == {
        (1, 2): [1, 2],
        (4, 3): [None, 4, 4],
        (5, 2): [5, 6],
        **singletons,
    }

    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted_rows(deduped.select("doc_id", "digest")) == [
        (n, "mine") for n in (None, 1, 3, 4, 4, 5, 7, 8)
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
