"""Vectorised tokenisation and hashing of text batches as flat byte arrays, avoiding a Python object per word."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
    chunk_by_weight,
)

# Bytes of text that a task processes at a time. Its temporary arrays are a few dozen times as large.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64

NON_ASCII = bytes(range(128, 256))
LETTERS = string.ascii_letters.encode() + NON_ASCII
LETTERS_AND_DIGITS = LETTERS + string.digits.encode()
NON_SPACE = bytes(byte for byte in range(256) if byte not in string.whitespace.encode())


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to an array of the same length.

    To bound memory usage, Spark's batches are chunked by the size of the first argument, a text or list column.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            length_func = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            sizes = length_func(columns[0]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
            for chunk in chunk_by_weight(sizes, chunk_bytes):
                yield func(*(column[chunk] for column in columns))

    return F.arrow_udf(apply_in_chunks, return_type)


def flatten_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. This is the inverse of ``flatten_text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_class``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_class for byte in range(256))), bool
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words stored as byte ranges of ``data``.

    ``bounds`` holds each text's offsets in words, and ``text_bounds`` holds them in bytes.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = LETTERS_AND_DIGITS) -> "Words":
        """Tokenise each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
        data, text_offsets = flatten_text_bytes(texts)
        is_word_byte = byte_mask(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data.lower(),
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_row_indices(self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, in 8-byte blocks."""
        lengths = (self.ends - self.starts).clip(0, prefix_bytes)
        block_counts = (lengths + 7) >> 3
        offsets = lengths_to_offsets(block_counts)
        block_indices = concat_ranges(0, block_counts)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        blocks = uint64_view[np.repeat(self.starts, block_counts) + 8 * block_indices]
        blocks[offsets[1:] - 1] <<= ((-lengths & 7) * 8).astype(np.uint64)
        return row_sums(
            mix64(blocks + (block_indices + 1).astype(np.uint64) * GOLDEN_RATIO_64),
            offsets,
        )


def iter_ngram_hashes(
    hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length`` with the hashes of the n-grams starting at each word.

    N-grams can cross text boundaries; use ``Words.remaining`` to filter those out. The yielded array is overwritten
    on each iteration.
    """
    ngram_hashes = np.zeros_like(hashes)
    for length in range(1, max_length + 1):
        last_word_hashes = hashes[length - 1 :]
        ngram_hashes[: len(last_word_hashes)] += last_word_hashes
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes ^= ngram_hashes >> 29
        yield length, ngram_hashes
