"""Anchor points for Hamming-distance joins (Afrati et al. 2012), derived from perfect covering codes.

Every word lies within the covering radius of exactly one codeword, its *home anchor*. If two words differ by at most
``d`` bits, each is within the radius plus ``d`` of the other's home anchor. Replicating every word to all anchors
within that distance therefore co-locates each close pair at both of its home anchors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from varloom.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class PerfectCode:
    """A cyclic code over ``length`` bits, defined by its generator polynomial."""

    length: int
    radius: int
    generator: int

    @property
    def check_bits(self) -> int:
        return self.generator.bit_length() - 1

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's remainder modulo the generator. Words that differ by a codeword have the same syndrome."""
        for bit in range(self.length - 1, self.check_bits - 1, -1):
            words = words ^ (words >> bit & 1) * (
                self.generator << bit - self.check_bits
            )
        return words


GOLAY = PerfectCode(length=23, radius=3, generator=0b110001110101)
HAMMING = PerfectCode(length=15, radius=1, generator=0b10011)
_FACTORS = (GOLAY, GOLAY, HAMMING)


class _SyndromeTable:
    """Error patterns that map a word to nearby codewords, indexed by syndrome and by weight in excess of the radius."""

    def __init__(self, code: PerfectCode, max_distance: int):
        self.code, self.levels = code, max_distance + 1
        weights = np.bitwise_count(np.arange(1 << code.length, dtype=np.uint32))
        patterns = np.flatnonzero(weights <= code.radius + max_distance)
        excess = np.maximum(weights[patterns], code.radius) - code.radius
        buckets = code.syndromes(patterns) * self.levels + excess
        order = np.argsort(buckets)
        self.patterns = patterns[order].astype(np.int32)
        self.excess = excess[order]
        self.offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=self.levels << code.check_bits)
        )


class Anchors:
    """A product of codes, each covering a separate range of a fingerprint's low bits.

    The ranges share a budget of ``max_distance`` bits beyond their radii. At distance 3, one Golay code has 4,096
    anchors with about 71 near any word; two have 17 million with about 300 nearby, and all three codes have 34 billion.
    """

    def __init__(self, codes: Sequence[PerfectCode], max_distance: int):
        self._factors = [_SyndromeTable(code, max_distance) for code in codes]

    @classmethod
    def sized_for(
        cls, n_fingerprints: int, max_per_anchor: int, max_distance: int
    ) -> "Anchors":
        """Return the smallest product that averages at most ``max_per_anchor`` fingerprints per home anchor."""
        for n_codes in range(1, len(_FACTORS)):
            if n_fingerprints <= max_per_anchor * math.prod(
                1 << c.length - c.check_bits for c in _FACTORS[:n_codes]
            ):
                return cls(_FACTORS[:n_codes], max_distance)
        return cls(_FACTORS, max_distance)

    def near(
        self, fingerprints: np.ndarray, distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor-fingerprint pairs within the covering radius plus ``distance``; 0 gives the home anchors."""
        rows = np.arange(len(fingerprints))
        anchors = np.zeros_like(rows)
        budget = np.full(len(rows), distance)
        shift = 0
        for factor in self._factors:
            words = fingerprints >> shift & (1 << factor.code.length) - 1
            buckets = factor.code.syndromes(words)[rows] * factor.levels
            counts = factor.offsets[buckets + budget + 1] - factor.offsets[buckets]
            pattern_indices = concat_ranges(factor.offsets[buckets], counts)
            rows = np.repeat(rows, counts)
            budget = np.repeat(budget, counts) - factor.excess[pattern_indices]
            anchors = (
                np.repeat(anchors, counts)
                | (words[rows] ^ factor.patterns[pattern_indices]) << shift
            )
            shift += factor.code.length
        return anchors, fingerprints[rows]
