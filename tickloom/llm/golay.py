"""Locality-sensitive blocking keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is perfect: every 23-bit word is within Hamming distance three of exactly one of its 4,096 codewords,
and so decodes to a 12-bit index. Two words at distance ``2r`` have a midpoint at distance ``r`` from each. They
therefore share an index if each is also decoded with up to ``r`` bits flipped, which for ``r = 1`` gives at most six
indices.

A fingerprint is split into three segments. The segment that differs most holds at least a third of the differing
bits, so at distance four some pair of segments differs in at most two bits. This requires at most eleven keys for
each of the three pairs.
"""

from itertools import combinations

import numpy as np

from tickloom.llm.arrays import concat_ranges

WORD_BITS, INDEX_BITS, CORRECTED_BITS = 23, 12, 3
CHECK_BITS = WORD_BITS - INDEX_BITS

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

# The bit offset and width of each fingerprint segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_MAX_BIT_FLIPS = 3


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator: zero for codewords, equal for words that differ by a codeword."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


class GolayKeys:
    """Generates blocking keys such that any two fingerprints within Hamming distance ``max_distance`` share one.

    Each key concatenates the indices of ``key_segments`` segments. Using three instead of two produces about four
    times as many keys but far fewer false positives per bucket, which pays off at hundreds of millions of fingerprints.
    """

    def __init__(self, max_distance: int, key_segments: int = 2):
        if max_distance < 0 or not 1 <= key_segments <= len(SEGMENTS):
            raise ValueError(
                "max_distance must not be negative, and a key takes one to three segments"
            )
        max_errors = max_distance
        for n_segments in range(len(SEGMENTS), key_segments, -1):
            max_errors -= -(-max_errors // n_segments)
        self.flips = -(-max_errors // 2)
        if self.flips > _MAX_BIT_FLIPS:
            raise ValueError(
                f"A distance of {max_distance} needs too many keys of {key_segments} segments"
            )
        self.tables = list(combinations(SEGMENTS, key_segments))

        # Sort all reachable error patterns by syndrome, then by the bit flips needed beyond standard decoding.
        weights = range(CORRECTED_BITS + self.flips + 1)
        bit_masks = [1 << bit for bit in range(WORD_BITS)]
        patterns = np.array(
            [
                sum(masks)
                for weight in weights
                for masks in combinations(bit_masks, weight)
            ]
        )
        costs = (np.bitwise_count(patterns).astype(np.int64) - CORRECTED_BITS).clip(0)
        ranks = compute_syndromes(patterns) * (self.flips + 1) + costs
        order = ranks.argsort()
        self.patterns = patterns[order]
        self.costs = costs[order]
        self.first_of_rank = ranks[order].searchsorted(
            np.arange((self.flips + 1 << CHECK_BITS) + 1)
        )

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand signed 64-bit fingerprints into parallel arrays of keys and their source fingerprints."""
        results = []
        for table_idx, segments in enumerate(self.tables):
            key_fingerprints = fingerprints
            keys = np.full(len(key_fingerprints), table_idx)
            flips_left = np.full(len(key_fingerprints), self.flips)
            for bit_offset, width in segments:
                words = key_fingerprints >> bit_offset & (1 << width) - 1
                ranks = compute_syndromes(words) * (self.flips + 1)
                starts = self.first_of_rank[ranks]
                counts = self.first_of_rank[ranks + flips_left + 1] - starts
                pattern_idx = concat_ranges(starts, counts)
                codewords = words.repeat(counts) ^ self.patterns[pattern_idx]
                keys = keys.repeat(counts) << INDEX_BITS | codewords >> CHECK_BITS
                key_fingerprints = key_fingerprints.repeat(counts)
                flips_left = flips_left.repeat(counts) - self.costs[pattern_idx]
            results.append((keys, key_fingerprints))
        keys, key_fingerprints = map(np.concatenate, zip(*results))
        return keys, key_fingerprints
