"""Fuzzy hash keys based on the perfect binary Golay code, for 64-bit values within Hamming distance 3.

Every 23-bit word decodes to the unique codeword, out of 4096, within distance 3. A word's nearby codewords
are those that the words at distance 1 decode to: either just its nearest codeword, or six. Words at distance 2
share the codeword that the word between them decodes to. Of two words at distance 1, one has even weight,
and its nearest codeword is a nearby codeword of the other.

Each value is split into three segments. Three bit errors either leave one segment unchanged with at most two
errors in the next, or put one error in each. Keys for the first case combine an exact segment with a nearby
codeword of the next. Keys for the second combine a codeword from each of the first two segments with the last
segment, one third of which is masked out. Values within distance 3 therefore always share a key, while
unrelated values collide about once in 30 million pairs.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
MEAN_KEYS = 46

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_MAX_NEARBY = 6
_THIRD_BITS = 7
_FAMILY_SHIFT = 2 * INDEX_BITS + WORD_BITS


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns of its nearby codewords, nearest first and padded with -1."""
    error_patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(
        error_patterns, compute_syndromes(np.array(error_patterns)).tolist()
    ):
        table[syndrome].append(pattern)
    return np.array([row + [-1] * (_MAX_NEARBY - len(row)) for row in table])


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return six codeword indices per word, nearest first, and a mask of the valid ones."""
    error_patterns = _build_correction_table()[compute_syndromes(words)]
    return (words[:, None] ^ error_patterns) >> CHECK_BITS, error_patterns >= 0


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all keys for the signed 64-bit ``values`` and the value each key came from."""
    segments = [values >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    nearby = [find_nearby_codewords(segment) for segment in segments]
    keys, valid_masks = [], []
    for family, exact_segment in enumerate(segments):
        indices, is_valid = nearby[(family + 1) % len(segments)]
        keys.append(
            family << _FAMILY_SHIFT | exact_segment[:, None] << INDEX_BITS | indices
        )
        valid_masks.append(is_valid)

    # To tolerate a single bit error, an even-weight word needs only its nearest codeword.
    is_odd = np.bitwise_count(segments)[:, :, None] % 2 == 1
    is_nearest = np.arange(_MAX_NEARBY) == 0
    first_mask, second_mask = (nearby[i][1] & (is_odd[i] | is_nearest) for i in (0, 1))
    codeword_pairs = (
        nearby[0][0][:, :, None] << INDEX_BITS | nearby[1][0][:, None]
    ).reshape(len(values), -1)
    for third in range(3):
        masked_segment = segments[2] & ~((1 << _THIRD_BITS) - 1 << third * _THIRD_BITS)
        keys.append(
            len(keys) << _FAMILY_SHIFT
            | masked_segment[:, None] << 2 * INDEX_BITS
            | codeword_pairs
        )
        valid_masks.append(
            (first_mask[:, :, None] & second_mask[:, None]).reshape(len(values), -1)
        )

    key_mask = np.hstack(valid_masks)
    return np.hstack(keys)[key_mask], np.repeat(values, key_mask.sum(axis=1))
