"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code (Berkovich and El-Qawasmeh 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, and within distance 4 of at most
six. If two words differ in one bit, the nearest codeword of each is among the other's six. Exactly one of the two has
odd weight, so listing all nearby codewords for odd-weight words and only the nearest for even-weight words guarantees
that the lists overlap.

A fingerprint is split into three segments. With three differing bits, either each segment differs in one bit, or one
segment is identical and another differs in at most one. Each case has its own key family, for about 50 keys in total.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_MAX_NEARBY_CODEWORDS = 6
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Codewords have a zero syndrome."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, in ascending Hamming weight and padded with -1."""
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    patterns = np.array(
        [
            sum(error_bits)
            for weight in range(5)
            for error_bits in combinations(bit_masks, weight)
        ]
    )
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1)
    counts = np.zeros(1 << _CHECK_BITS, int)
    for pattern, syndrome in zip(patterns, compute_syndromes(patterns), strict=True):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


def find_nearby_codewords(words: np.ndarray, syndrome_table: np.ndarray) -> np.ndarray:
    """Return a row of codeword indices per word, padded with -1. Words within Hamming distance 1 share an index."""
    error_patterns = syndrome_table[compute_syndromes(words)]
    is_candidate = (error_patterns >= 0) & (
        (np.bitwise_count(words) % 2 == 1)[:, None]
        | (np.arange(_MAX_NEARBY_CODEWORDS) == 0)
    )
    return np.where(is_candidate, (words[:, None] ^ error_patterns) >> _CHECK_BITS, -1)


def compute_lsh_keys(
    fingerprints: np.ndarray, syndrome_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return LSH keys and each key's fingerprint index. Fingerprints within Hamming distance 3 share a key."""
    segments = [fingerprints >> start & (1 << width) - 1 for start, width in _SEGMENTS]
    nearby_codewords = [
        find_nearby_codewords(segment, syndrome_table) for segment in segments
    ]
    families = [(np.zeros_like(fingerprints), nearby_codewords)]
    families += [
        (segments[exact], [nearby_codewords[fuzzy]])
        for exact, fuzzy in permutations(range(len(segments)), 2)
    ]

    all_keys, all_fingerprint_indices = [], []
    for family, (keys, segment_codewords) in enumerate(families):
        fingerprint_indices = np.arange(len(fingerprints))
        for codeword_indices in segment_codewords:
            rows, cols = np.nonzero(codeword_indices[fingerprint_indices] >= 0)
            fingerprint_indices = fingerprint_indices[rows]
            keys = (
                keys[rows] << _INDEX_BITS | codeword_indices[fingerprint_indices, cols]
            )
        all_keys.append(keys * len(families) + family)
        all_fingerprint_indices.append(fingerprint_indices)
    return np.concatenate(all_keys), np.concatenate(all_fingerprint_indices)
