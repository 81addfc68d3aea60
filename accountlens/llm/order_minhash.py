"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance") over word shingles.

Each shingle is labelled with its occurrence index, so repeated shingles are counted separately. A sketch consists of
the few labelled shingles with the smallest hashes, in text order. Two texts share a sketch only if they contain those
shingles in the same order, whereas plain MinHash ignores order.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from accountlens.llm.alignment import is_within_edit_distance
from accountlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    matrix_to_list_array,
    mix64,
    concat_ranges,
    lengths_to_row_indices,
    to_struct_array,
)
from accountlens.llm.texts import Words, iter_ngram_hashes

# Floating-point tolerance, so that a product such as 0.8 * 35 does not round to the wrong side of an integer.
EPSILON = 1e-9
TAKEN_SENTINEL = np.iinfo(np.uint64).max
BITMAP_WORDS = 32


@dataclass(frozen=True)
class OrderMinHash:
    """Sketching and verification of near-duplicate texts.

    Two texts are near duplicates if both the Jaccard similarity of their labelled shingles and their word-level edit
    similarity (1 - edits / word count of the longer text) are at least ``similarity``. At 0.8, a three-shingle sketch
    collides about half the time, so sixteen sketches miss fewer than 1 in 50,000 such pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 16
    shingles_per_sketch: int = 3

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of each text's labelled shingles."""
        words = Words.of(texts)
        shingles, offsets = self._labelled_shingles(words, words.hashes())
        return to_list_array(offsets, shingles.view(np.int64))

    def bitmaps(self, texts: pa.Array) -> pa.ListArray:
        """Build a bitmap for each text by toggling one bit per labelled shingle.

        The Hamming distance between two bitmaps is a lower bound on the number of shingles in which the texts differ
        (Sandes et al., "Bitmap filter").
        """
        words = Words.of(texts)
        num_bits = 64 * BITMAP_WORDS
        shingles, offsets = self._labelled_shingles(words, words.hashes())
        flip_counts = np.zeros((len(texts), num_bits), np.uint8)
        np.add.at(
            flip_counts,
            (lengths_to_row_indices(np.diff(offsets)), shingles % num_bits),
            1,
        )
        return matrix_to_list_array(np.packbits(flip_counts & 1, axis=1).view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count (``size``) and hashed ``sketches``, which are invalid if ``size`` is 0."""
        words = Words.of(texts)
        shingles, offsets = self._labelled_shingles(words, words.hashes())
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        positions = concat_ranges(0, sizes).astype(np.uint64)
        sketches = np.zeros((len(sizes), self.sketches), np.uint64)
        for sketch_index, seed in enumerate(
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1
        ):
            # Pack the position into the low bits so that each minimum also gives its argmin.
            sort_keys = shingles * seed & np.uint64(0xFFFFFFFF00000000) | positions
            selected = []
            for _ in range(self.shingles_per_sketch):
                minima = np.minimum.reduceat(sort_keys, starts)
                selected.append(
                    starts
                    + np.where(minima == TAKEN_SENTINEL, 0, minima & 0xFFFFFFFF).astype(
                        np.int64
                    )
                )
                sort_keys[selected[-1]] = TAKEN_SENTINEL
            sketch_hashes = np.full(len(starts), seed)
            for shingle_indices in np.sort(selected, axis=0):
                sketch_hashes = mix64(sketch_hashes + shingles[shingle_indices])
            sketches[sizes > 0, sketch_index] = sketch_hashes
        return to_struct_array(
            size=sizes, sketches=matrix_to_list_array(sketches.view(np.int64))
        )

    def verify(self, left: pa.Array, right: pa.Array) -> pa.BooleanArray:
        """Check element-wise whether the texts in ``left`` and ``right`` are near duplicates."""
        texts = pa.concat_arrays([left, right]).fill_null("").dictionary_encode()
        words = Words.of(texts.dictionary)
        hashes = words.hashes()
        shingles, offsets = self._labelled_shingles(words, hashes)
        words_by_text = np.split(hashes, words.bounds[1:-1])
        shingles_by_text = np.split(shingles, offsets[1:-1])

        def is_near_duplicate(i: int, j: int) -> bool:
            combined = np.sort(
                np.concatenate([shingles_by_text[i], shingles_by_text[j]])
            )
            overlap = np.count_nonzero(combined[1:] == combined[:-1])
            if (
                not overlap
                or overlap < self.similarity * (len(combined) - overlap) - EPSILON
            ):
                return False
            max_edits = math.floor(
                (1 - self.similarity)
                * max(len(words_by_text[i]), len(words_by_text[j]))
                + EPSILON
            )
            return is_within_edit_distance(
                words_by_text[i], words_by_text[j], max_edits
            )

        return pa.array(
            list(map(is_near_duplicate, *texts.indices.to_numpy().reshape(2, -1))),
            pa.bool_(),
        )

    def _labelled_shingles(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the labelled shingle hashes in text order, and each text's offsets into them.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        word_counts = words.counts()
        text_indices = words.owners()
        shingle_lengths = word_counts.clip(max=self.shingle_words)[text_indices]
        shingles = np.zeros_like(hashes)
        for length, ngram_hashes in iter_ngram_hashes(hashes, self.shingle_words):
            np.copyto(shingles, ngram_hashes, where=shingle_lengths == length)
        is_complete = words.remaining() >= shingle_lengths
        shingles = shingles[is_complete]
        text_indices = text_indices[is_complete]

        order = np.argsort(shingles, kind="stable")
        positions = np.arange(len(shingles))
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(shingles[order]) != 0) | (
            np.diff(text_indices[order]) != 0
        )
        occurrence = np.empty(len(order), np.uint64)
        occurrence[order] = positions - np.maximum.accumulate(positions * is_first)
        return mix64(shingles + occurrence * GOLDEN_RATIO_64), lengths_to_offsets(
            np.bincount(text_indices, minlength=len(word_counts))
        )
