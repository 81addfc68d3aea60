import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from accountlens.llm.jobs import PIECE_MODEL_FILE, load_piece_model, token_manifest
from accountlens.llm.tokenization import decode_documents, encode_documents
from tests.llm.support import documents, generate_prose, sorted_rows, read_table_rows

FRAGMENTS = [
    *" ▁\n\ta=é漢🧿1",
    "  ",
    " " * 17,
    "aa",
    "the",
    "ing",
    "==",
    "<s>",
    "<0x41>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
IDS = (
    st.integers(0, 31_999)
    | st.integers(0, 262)
    | st.sampled_from([1, 35, 198, 172, 229, 153, 132, 28_705])
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(IDS, max_size=8), min_size=1, max_size=6))
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize(
    "word",
    [
        " " * 127,
        " " * 5000,
        "a" * 129,
        "=" * 3001,
        generate_prose(1, 4000).replace(" ", ""),
    ],
)
def test_encode_handles_long_words(model, library, word):
    assert model.encode(pa.array([word, f"x {word}y"])).to_pylist() == library.encode(
        [word, f"x {word}y"]
    )


def test_token_manifest_matches_sentencepiece(spark, sample, library):
    def build_expected_row(row):
        ids = library.encode(row["text"] or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert sorted_rows(token_manifest(spark, sample)) == sorted(
        map(build_expected_row, read_table_rows(sample, "documents"))
    )


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " twice "),
        (3, " twice "),
        (4, generate_prose(1, 9000) * 100),
    ]
    docs = documents(spark, rows).withColumns(
        {"ids": F.lit("mine"), "decoded": F.lit("mine")}
    )
    encoded = encode_documents(docs, model)
    assert sorted_rows(encoded) == [
        (n, text, library.encode(text or ""), "mine") for n, text in rows
    ]
    decoded = decode_documents(encoded, model).select("doc_id", "text")
    assert sorted_rows(decoded) == [(n, text or "") for n, text in rows]
    assert encode_documents(docs.limit(0), model, round_trip=True).isEmpty()


def test_handles_invalid_utf8_and_out_of_vocabulary_ids(spark, model, library):
    # The middle byte is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert encode_documents(invalid_df, model).select(
        "ids"
    ).first().ids == library.encode("a\N{REPLACEMENT CHARACTER}b")
    invalid_ids = pa.array([None, [None, -5, 32_000]], pa.list_(pa.int32()))
    assert model.decode(invalid_ids).to_pylist() == ["", library.decode([0, 0, 0])]
