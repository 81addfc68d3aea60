"""SentencePiece BPE encoding and decoding that matches the sentencepiece library's output.

Each task splits its texts into words, applies BPE merges once per distinct word, and reuses the token IDs for every
occurrence. The sentencepiece library is only used to load the model file, before any task starts.
"""

import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from accountlens.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    list_lengths,
    concat_ranges,
    lengths_to_row_indices,
    to_struct_array,
)
from accountlens.llm.corpus import expand_struct
from accountlens.llm.merges import PIECE_ID_OFFSET, REMOVED_SYMBOL, MergeTable
from accountlens.llm.texts import to_binary_array, flatten_text_bytes, text_udf

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Use larger chunks than the default, since the fraction of distinct words drops as chunk size grows.
CHUNK_BYTES = 2 << 20
# Detects models that normalise characters, collapse whitespace, or lack the dummy prefix or byte fallback.
PROBE_TEXT = "  Probe \N{LATIN SMALL LIGATURE FI}\t\N{FULLWIDTH LATIN CAPITAL LETTER A}  \U0010fffd\n "


@dataclass(frozen=True)
class PieceModel:
    """An array-backed vocabulary: merge rules, character and byte token IDs, and the decoded bytes of each token."""

    merges: MergeTable
    character_ids: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    unknown_id: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. Null and empty texts produce empty lists."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        data, text_offsets = flatten_text_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            ids.values,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token ID lists. Null lists yield empty strings; null and out-of-range IDs map to the unknown token."""
        lengths, ids = (
            list_lengths(id_lists),
            id_lists.flatten().fill_null(-1).to_numpy(),
        )
        ids, row_offsets = np.where(
            (ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id
        ), lengths_to_offsets(lengths)
        data, byte_offsets = flatten_text_bytes(self.spellings.take(ids))
        is_byte = np.isin(ids, self.byte_ids, kind="table")

        texts = to_binary_array(data, byte_offsets[row_offsets]).to_pylist()
        # A token that decodes to an empty string still terminates a run of byte tokens.
        ends_byte_run = is_byte[:-1] & (byte_offsets[1:-1] == byte_offsets[2:])
        split_run_rows = (
            set(lengths_to_row_indices(lengths)[1:][ends_byte_run].tolist())
            if ends_byte_run.any()
            else ()
        )
        # Strip the leading space added during encoding, but only if it comes from a regular token.
        first_nonempty_token = (
            np.searchsorted(byte_offsets, byte_offsets[row_offsets[:-1]], "right") - 1
        )
        is_regular = ~is_byte & (ids != self.unknown_id)
        for row, text_bytes in enumerate(texts):
            text = text_bytes.decode(errors="replace")
            if row in split_run_rows or "\N{REPLACEMENT CHARACTER}" in text:
                text = self._decode_by_runs(
                    *(
                        array[row_offsets[row] : row_offsets[row + 1]]
                        for array in (ids, is_byte)
                    )
                )
            texts[row] = (
                text.removeprefix(" ")
                if text and is_regular[first_nonempty_token[row]]
                else text
            )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, word_byte_offsets = flatten_text_bytes(words)
        byte_values = np.frombuffer(data, np.uint8)
        char_byte_offsets = np.append(
            np.flatnonzero(byte_values & 0xC0 != 0x80), len(data)
        )
        word_char_offsets = np.searchsorted(char_byte_offsets, word_byte_offsets)
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        merged = self.merges.merge(code_points, word_char_offsets[:-1])

        positions = np.flatnonzero(merged != REMOVED_SYMBOL)
        symbols = merged[positions]
        ids = np.where(
            symbols >= PIECE_ID_OFFSET,
            symbols - PIECE_ID_OFFSET,
            self.character_ids.take(symbols, mode="clip"),
        )
        is_unknown = ids < 0
        token_counts = np.where(
            is_unknown,
            char_byte_offsets[positions + 1] - char_byte_offsets[positions],
            1,
        )
        ids = np.repeat(ids, token_counts)
        ids[ids < 0] = self.byte_ids[
            byte_values[
                concat_ranges(
                    char_byte_offsets[positions[is_unknown]], token_counts[is_unknown]
                )
            ]
        ]
        return to_list_array(
            lengths_to_offsets(token_counts)[
                np.searchsorted(positions, word_char_offsets)
            ],
            ids.astype(np.int32),
        )

    def _decode_by_runs(self, ids: np.ndarray, is_byte: np.ndarray) -> str:
        """Decode each run of byte tokens separately, emitting one replacement character per invalid byte."""
        runs = groupby(
            zip(is_byte, self.spellings.take(ids).to_pylist()),
            key=lambda token: token[0],
        )
        text = "".join(
            b"".join(token_bytes for _, token_bytes in run).decode(
                errors="surrogateescape"
            )
            for _, run in runs
        )
        return re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)


def load_model(path: str) -> PieceModel:
    """Load a SentencePiece model from ``path``, which must be local to the process that plans the job.

    The model must use BPE with byte fallback, apply no normalisation, and have no pieces that span words. This is
    validated by encoding its pieces with both this implementation and the library; a mismatch raises ``ValueError``.
    """
    processor = SentencePieceProcessor(model_file=path)
    pieces = {}
    token_bytes = []
    byte_ids = np.full(256, processor.unk_id())
    for token_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
        if processor.is_byte(token_id):
            token_bytes.append(
                bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            )
            byte_ids[ord(token_bytes[-1])] = token_id
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            token_bytes.append(processor.decode([token_id]).encode())
        else:
            token_bytes.append(piece.encode())
            pieces[piece] = token_id, processor.get_score(token_id)
    code_point_to_id = {
        ord(piece): token_id
        for piece, (token_id, _) in pieces.items()
        if len(piece) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

    model = PieceModel(
        MergeTable.of(pieces),
        character_ids,
        byte_ids,
        pa.array(token_bytes),
        processor.unk_id(),
    )
    probes = [PROBE_TEXT, *pieces]
    if model.encode(pa.array(probes)).to_pylist() != processor.encode(
        probes, num_threads=1
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that works word by word on unnormalised text"
        )
    return model


def encode_documents(
    docs: DataFrame, model: PieceModel, *, round_trip: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the token IDs of each document's full text, without BOS or EOS tokens.

    Null and empty texts produce no tokens, and invalid UTF-8 is read as replacement characters. With ``round_trip``,
    the IDs are also decoded into ``decoded`` in the same pass. Existing columns with these names are overwritten.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return (
            to_struct_array(ids=ids, decoded=model.decode(ids))
            if round_trip
            else to_struct_array(ids=ids)
        )

    fields = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return expand_struct(
        docs,
        text_udf(encode, f"struct<{fields}>", CHUNK_BYTES)(F.make_valid_utf8("text")),
    )


def decode_documents(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting it if present. See ``PieceModel.decode``."""
    return df.withColumn("text", text_udf(model.decode, "string")("ids"))
