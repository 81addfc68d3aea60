import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from accountlens.llm.arrays import concat_ranges, row_sums, chunk_by_weight
from accountlens.llm.logistic import fit_logistic, sigmoid
from accountlens.llm.texts import Words

TEXTS = st.lists(
    st.none() | st.text("aB1é漢 .\n\0", max_size=40), min_size=1, max_size=8
)


@given(TEXTS)
def test_words_match_reference_regex_and_hash_by_spelling(texts):
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    actual = Words.of(pa.array(["not part of the slice", *texts], pa.string())[1:])
    spellings = actual.spellings().to_pylist()
    hashes = actual.hashes().tolist()
    assert actual.counts().tolist() == list(map(len, expected))
    assert spellings == [word for text in expected for word in text]
    assert len(set(spellings)) == len(set(hashes)) == len(set(zip(spellings, hashes)))


def test_ragged_array_helpers_handle_empty_rows():
    assert concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 1])).tolist() == [5, 6, 2]
    assert row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert list(chunk_by_weight(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_fit_logistic_converges():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 6))
    labels = (rng.random(500) < sigmoid(features @ np.arange(6))).astype(float)
    weights = fit_logistic(
        lambda w: features @ w,
        lambda residuals: residuals @ features,
        labels,
        np.ones(6),
    )
    gradient = (sigmoid(features @ weights) - labels) @ features + weights
    assert np.abs(gradient).max() < 0.01
