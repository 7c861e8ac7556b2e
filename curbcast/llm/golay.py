"""Fuzzy hashing with the binary Golay code: 64-bit fingerprints within Hamming distance 4 share at least one key.

The Golay code is perfect: every 23-bit word is within three bit errors of exactly one codeword. Two words that differ
in one bit either decode to the same codeword, with error counts that differ by one, or both have three errors and
decode to adjacent codewords. A word's keys therefore combine its codeword index with its error pattern minus any one
bit, and with the index of each of the five codewords at distance 4. Encoding more than the codeword limits each key to
at most 70 words instead of 2,048.

A fingerprint is split into blocks A and B of 23 bits and C of 18. By the pigeonhole principle, four bit errors leave

- A or B unchanged, or else
- one error in A and one in B, and therefore half of B unchanged, or
- one error in A or B and at most one in C, and therefore half of C unchanged, or
- two errors in each of A and B, and therefore C and a third of A unchanged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

_LENGTH = 23
_CHECK_BITS = 11
_GENERATOR = 0b1100_0111_0101
_A, _B, _C, _END = 0, _LENGTH, 2 * _LENGTH, 64
_KEYS_PER_WORD = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _split_bit_masks(start: int, stop: int, num_parts: int) -> list[int]:
    bounds = [
        start + (stop - start) * part // num_parts for part in range(num_parts + 1)
    ]
    return [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]


# Masks for the cases above: bits that must match exactly, either on their own or combined with a decoded block.
_EXACT_MATCH_MASKS = [
    *_split_bit_masks(_A, _C, 2),
    *(
        third | _split_bit_masks(_C, _END, 1)[0]
        for third in _split_bit_masks(_A, _B, 3)
    ),
]
_MASKS_BY_DECODED_BLOCK = {
    _A: [*_split_bit_masks(_B, _C, 2), *_split_bit_masks(_C, _END, 2)],
    _B: _split_bit_masks(_C, _END, 2),
}


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


class GolayHasher:
    """Generates fuzzy hash keys using a lookup table from each syndrome to its error pattern of at most three bits."""

    def __init__(self) -> None:
        bits = [1 << bit for bit in range(_LENGTH)]
        patterns = np.array(
            [
                sum(error_bits)
                for weight in range(4)
                for error_bits in combinations(bits, weight)
            ]
        )
        self._errors = patterns[np.argsort(_syndromes(patterns))]
        self._details = np.array(
            [self._details_of(int(pattern), np.array(bits)) for pattern in self._errors]
        )

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the 12-bit index of each word's nearest codeword."""
        return (words ^ self._errors[_syndromes(words)]) >> _CHECK_BITS

    def _details_of(self, error_pattern: int, bits: np.ndarray) -> list[int]:
        """Return the key prefixes for an error pattern, padded with zeros.

        A positive prefix is an error pattern plus 1; a negative one is the negated XOR offset to an adjacent codeword
        index. The code is linear, so these offsets are the same for every codeword.
        """
        prefixes = [
            error_pattern - bit + 1 for bit in bits.tolist() if error_pattern & bit
        ]
        prefixes += (-np.unique(self.decode(error_pattern ^ bits))[1:]).tolist() or [
            error_pattern + 1
        ]
        return prefixes + [0] * (_KEYS_PER_WORD - len(prefixes))

    def word_keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of keys per 23-bit word and a validity mask. Words within Hamming distance 1 share a key."""
        index = self.decode(words)[:, None]
        prefixes = self._details[_syndromes(words)]
        canonical_index = np.where(
            prefixes < 0, np.minimum(index, index ^ -prefixes), index
        )
        return prefixes << _LENGTH - _CHECK_BITS | canonical_index, prefixes != 0

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indices and keys, with about 49 keys per unsigned fingerprint."""
        tables = [
            (np.zeros((len(fingerprints), 1), np.int64), True, mask)
            for mask in _EXACT_MATCH_MASKS
        ]
        for start, masks in _MASKS_BY_DECODED_BLOCK.items():
            decoded = self.word_keys(
                (fingerprints >> start & (1 << _LENGTH) - 1).astype(np.int64)
            )
            tables += [(*decoded, mask) for mask in masks]
        keys, valid_mask = [], []
        for table_idx, (fuzzy_keys, is_valid, mask) in enumerate(tables):
            salted = (fuzzy_keys * len(tables) + table_idx).view(
                np.uint64
            ) * _HASH_MULTIPLIER
            keys.append(
                (salted ^ salted >> 32) * _HASH_MULTIPLIER
                + (fingerprints & np.uint64(mask))[:, None]
            )
            valid_mask.append(np.broadcast_to(is_valid, fuzzy_keys.shape))
        valid_mask = np.hstack(valid_mask)
        return np.nonzero(valid_mask)[0], np.hstack(keys)[valid_mask].view(np.int64)
