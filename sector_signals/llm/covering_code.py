"""Map 64-bit fingerprints to anchors: codewords of the 23-bit binary Golay code, which has covering radius 3."""

import numpy as np

BLOCK_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


class GolayCover:
    """The Golay code on the lowest 23 bits of a fingerprint or, with ``num_blocks=2``, its direct sum on the lowest 46.

    The code is perfect, so a fingerprint has exactly one anchor within the covering radius: its nearest anchor. Any
    fingerprint within Hamming distance ``threshold`` of it lies within the radius plus the threshold of that anchor.
    With two blocks, the per-block distances in excess of the radius sum to at most the threshold.
    """

    def __init__(self, threshold: int, num_blocks: int):
        self._threshold = threshold
        self._blocks = num_blocks
        words = np.arange(1 << BLOCK_BITS, dtype=np.int32)
        errors = words[np.bitwise_count(words) <= COVERING_RADIUS + threshold]
        syndromes = _compute_syndromes(errors)
        excess = _excess_error_weight(errors)
        # XORing a word with any error pattern of the same syndrome gives a codeword. Sort by syndrome, nearest first.
        self._errors = errors[np.lexsort((excess, syndromes))]
        counts = np.zeros((1 << CHECK_BITS, threshold + 1), np.int64)
        np.add.at(counts, (syndromes, excess), 1)
        self._within = counts.cumsum(axis=1)
        self._first = self._within[:, -1].cumsum() - self._within[:, -1]

    def anchors(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays (fingerprint, anchor, is nearest anchor) for each fingerprint's anchors in range."""
        anchors = np.zeros(len(fingerprints), np.int64)
        distance_budget = np.full(len(fingerprints), self._threshold)
        for block in range(self._blocks):
            words = (fingerprints >> (BLOCK_BITS * block)) & ((1 << BLOCK_BITS) - 1)
            syndromes = _compute_syndromes(words)
            counts = self._within[syndromes, distance_budget]
            rows = np.repeat(np.arange(len(words)), counts)
            errors = self._errors[
                (self._first[syndromes] - counts.cumsum() + counts)[rows]
                + np.arange(len(rows))
            ]
            anchors = (anchors[rows] << BLOCK_BITS) | (words[rows] ^ errors)
            fingerprints = fingerprints[rows]
            distance_budget = distance_budget[rows] - _excess_error_weight(errors)
        return fingerprints, anchors, distance_budget == self._threshold


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(BLOCK_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (
            ((words >> bit) & 1) * (GENERATOR_POLYNOMIAL << (bit - CHECK_BITS))
        )
    return words


def _excess_error_weight(errors: np.ndarray) -> np.ndarray:
    return np.maximum(np.bitwise_count(errors).astype(np.int64) - COVERING_RADIUS, 0)
