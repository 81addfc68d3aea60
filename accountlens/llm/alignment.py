"""Banded edit (Levenshtein) distance between sequences."""

from collections.abc import Sequence

import numpy as np

INITIAL_BAND_MARGIN = 12


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Starts with a narrow band, which finds most alignments, and widens it until an alignment is found or none outside
    the band can be within ``max_distance``.
    """
    longer, shorter = sorted((left, right), key=len, reverse=True)
    for _ in ("front", "back"):
        mismatches = np.flatnonzero(longer[: len(shorter)] != shorter)
        prefix_length = mismatches[0] if len(mismatches) else len(shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    if len(longer) <= max_distance:
        return True
    # Each extra diagonal beyond those between the DP matrix's corners costs one insertion and one deletion.
    max_margin = (max_distance - (len(longer) - len(shorter))) // 2
    margin = INITIAL_BAND_MARGIN
    if max_margin < 0:
        return False
    longer = longer.tolist()
    shorter = shorter.tolist()
    while banded_edit_distance(longer, shorter, min(margin, max_margin)) > max_distance:
        if margin >= max_margin:
            return False
        margin *= 8
    return True


def banded_edit_distance(
    longer: Sequence[int], shorter: Sequence[int], margin: int
) -> int:
    """Return the edit distance within a band extending ``margin`` diagonals beyond the DP matrix's corner diagonals.

    Implements Hyyrö's diagonal variant of Myers' bit-vector algorithm. The in-band part of each matrix column is stored
    as two bit vectors of positive and negative vertical deltas, and the band shifts down one row per column.
    """
    length_diff = len(longer) - len(shorter)
    row_offset = length_diff + margin
    bottom_row_bit = 1 << row_offset + margin
    last_diagonal_bit = 1 << row_offset
    band_mask = 2 * bottom_row_bit - 1
    vertical_neg = (1 << margin) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Maps each symbol to its in-band match mask as of its last occurrence, and the row of that occurrence.
    symbol_masks: dict[int, tuple[int, int]] = {}
    distance = length_diff
    for row in range(row_offset + len(shorter)):
        if row < len(longer):
            mask, last_seen_row = symbol_masks.get(longer[row], (0, row))
            symbol_masks[longer[row]] = (
                mask >> row - last_seen_row | bottom_row_bit,
                row,
            )
        if row < row_offset:
            continue
        mask, last_seen_row = symbol_masks.get(shorter[row - row_offset], (0, row))
        matches = mask >> row - last_seen_row
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos) ^ vertical_pos
            | matches
            | vertical_neg
        ) & band_mask
        horizontal_pos = vertical_neg | band_mask ^ (diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance += not diagonal_zero & last_diagonal_bit
        diagonal_zero >>= 1
        vertical_pos = horizontal_neg | band_mask ^ (diagonal_zero | horizontal_pos)
        vertical_neg = diagonal_zero & horizontal_pos
    return distance
