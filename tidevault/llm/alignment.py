"""Align two sequences by longest common subsequence (LCS) in linear space."""

from collections.abc import Sequence

import numpy as np


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending positions in ``left`` of an LCS of ``left`` and ``right``."""
    common = set(left).intersection(right)
    positions = [i for i, value in enumerate(left) if value in common]
    left_common = [left[i] for i in positions]
    right_common = [value for value in right if value in common]
    if left_common == right_common:
        return positions
    return [
        positions[i]
        for i in _hirschberg(np.array(left_common), np.array(right_common), 0)
    ]


def _hirschberg(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Split ``left`` in half, find the optimal split of ``right``, and recurse on both parts."""
    if not len(left) or not len(right):
        return []
    if len(left) == 1:
        return [offset] if left[0] in right else []
    if np.array_equal(left, right[: len(left)]):
        return list(range(offset, offset + len(left)))
    mid = len(left) // 2
    prefix_lengths = _lcs_prefix_lengths(left[:mid], right)
    suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    return [
        *_hirschberg(left[:mid], right[:split], offset),
        *_hirschberg(left[mid:], right[split:], offset + mid),
    ]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row
