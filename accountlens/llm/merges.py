"""Vectorised byte-pair encoding (BPE) merges over a batch of words.

All words are concatenated into one array of symbols. Each round finds the best-ranked pair of every word with a
segmented minimum, merges those pairs simultaneously, and compacts the array, until no mergeable pairs remain.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from accountlens.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

# A single character's symbol is its code point; a longer piece's symbol is its id plus this offset.
PIECE_ID_OFFSET = 0x110000
NO_MERGE = (1 << 31) - 1
REMOVED_SYMBOL = -1
# A word needs one round per merge, so the cost is quadratic in its length. Words longer than this use a heap instead.
MAX_ROUND_SYMBOLS = 128


class LinearProbingTable:
    """Vectorised linear-probing hash table over sorted ``keys``, with a load factor of at most 0.25."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.bits = (4 * len(keys)).bit_length()
        self.places = np.full(1 << self.bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._slots(keys)
        while len(pending):
            is_free = self.places[slots] < 0
            self.places[slots[is_free]] = pending[is_free]
            collided = self.places[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self.places)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key in ``keys``, or -1 if it is absent."""
        slots = self._slots(query_keys)
        indices = self.places[slots]
        pending = np.flatnonzero((indices >= 0) & (self.keys[indices] != query_keys))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.places)
            indices[pending] = candidates = self.places[slots[pending]]
            pending = pending[
                (candidates >= 0) & (self.keys[candidates] != query_keys[pending])
            ]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - self.bits).view(np.int64)


@dataclass(frozen=True)
class MergeTable:
    """Rank and merged symbol for each symbol pair that forms a piece. The last entry is a sentinel for other pairs."""

    pairs: LinearProbingTable
    ranks: np.ndarray
    results: np.ndarray
    neighbours: LinearProbingTable

    @classmethod
    def of(cls, pieces: Mapping[str, tuple[int, float]]) -> "MergeTable":
        """Build the table from each piece's id and score. Higher scores merge first, and equal scores share a rank."""

        def to_symbol(text: str) -> int | None:
            return (
                ord(text)
                if len(text) == 1
                else PIECE_ID_OFFSET + pieces[text][0] if text in pieces else None
            )

        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        merges = sorted(
            (left << 32 | right, rank_by_score[score], to_symbol(piece))
            for piece, (_, score) in pieces.items()
            for left, right in (
                (to_symbol(piece[:split]), to_symbol(piece[split:]))
                for split in range(1, len(piece))
            )
            if left is not None and right is not None
        )
        pairs, ranks, results = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        neighbours = np.unique(
            [
                ord(left) << 32 | ord(right)
                for piece in pieces
                for left, right in pairwise(piece)
            ]
        )
        return cls(
            LinearProbingTable(pairs),
            np.append(ranks, NO_MERGE),
            np.append(results, REMOVED_SYMBOL),
            LinearProbingTable(neighbours),
        )

    def merge(self, characters: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Apply BPE merges to every word.

        Each final symbol is stored at the position of its first character; other positions hold ``REMOVED_SYMBOL``.
        """
        # No merge can span two characters that are never adjacent in any piece, so words can also be split there.
        is_start = np.ones(len(characters), bool)
        is_start[1:] = self.neighbours.find(characters[:-1] << 32 | characters[1:]) < 0
        is_start[word_starts] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(characters))

        merged = np.full(len(characters), REMOVED_SYMBOL)
        is_long = lengths > MAX_ROUND_SYMBOLS
        in_short_word = np.repeat(~is_long, lengths)
        merged[in_short_word] = self._merge_in_rounds(
            characters[in_short_word], lengths[~is_long]
        )
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            merged[start:end] = self._merge_by_heap(characters[start:end])
        return merged

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.find(left << 32 | right)

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        merged = np.full(len(symbols), REMOVED_SYMBOL)
        source_indices = np.arange(len(symbols))
        entries = self._entries(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            entries[offsets[1:] - 1] = -1
            # Pack the position into the low bits so that the minimum is the leftmost pair with the best rank.
            best = np.minimum.reduceat(
                self.ranks[entries] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            active = best >> 32 != NO_MERGE
            keep_mask = np.repeat(active, lengths)
            merged[source_indices[~keep_mask]] = symbols[~keep_mask]

            positions = best[active] & 0xFFFFFFFF
            symbols[positions] = self.results[entries[positions]]
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            source_indices = source_indices[keep_mask]
            entries = entries[keep_mask]
            lengths = lengths[active] - 1
            positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][active]
            for changed in (
                positions[positions > 0] - 1,
                positions[positions + 1 < len(symbols)],
            ):
                entries[changed] = self._entries(symbols[changed], symbols[changed + 1])
        return merged

    def _merge_by_heap(self, characters: np.ndarray) -> list[int]:
        """Apply BPE merges to one word, using a doubly linked list of symbols and a min-heap of candidate pairs."""
        symbols = characters.tolist()
        size = len(characters)
        heap = []
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < size:
                pair = symbols[left] << 32 | symbols[right]
                entry = self.pairs.keys.searchsorted(pair, "right") - 1
                if self.pairs.keys[entry] == pair:
                    heapq.heappush(
                        heap,
                        (
                            int(self.ranks[entry]),
                            left,
                            right,
                            pair,
                            int(self.results[entry]),
                        ),
                    )

        for position in range(size):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, pair, result = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = result, REMOVED_SYMBOL
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return symbols
