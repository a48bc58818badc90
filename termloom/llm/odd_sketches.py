"""MinHash bands and odd sketches of word shingles (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch hashes every MinHash sample to one bit and flips it. Samples that two texts share
cancel in the XOR of their sketches, so its population count measures only where they differ. The
estimate becomes more precise as similarity increases.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb, exp, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm import words

N_SAMPLES = 512
SKETCH_BITS = 1024
# Use the longest band for which texts at the threshold collide with at least this probability.
BAND_AGREEMENT = 0.4


@dataclass(frozen=True)
class Sketcher:
    """Sketches texts to find pairs whose shingle sets have Jaccard similarity >= ``threshold``.

    The band filter and the sketch filter are each tuned to a false negative rate of about
    ``miss_rate`` for pairs exactly at the threshold. The rate falls steeply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 48
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.n_bands <= N_SAMPLES
        ):
            raise ValueError(f"{self} has a setting out of range")
        if not self.least_bands:
            raise ValueError(
                f"{self.n_bands} bands are too few for threshold {self.threshold}"
            )

    @property
    def band_samples(self) -> int:
        """Number of MinHash samples per band."""
        lengths = range(1, N_SAMPLES // self.n_bands + 1)
        return max(
            (n for n in lengths if self.threshold**n >= BAND_AGREEMENT), default=1
        )

    @property
    def least_bands(self) -> int:
        """Minimum number of bands that a candidate pair must share."""
        p = self.threshold**self.band_samples
        n = self.n_bands
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @property
    def most_odd_bits(self) -> float:
        """Maximum Hamming distance between the sketches of a candidate pair."""
        flips = 2 * N_SAMPLES * (1 - self.threshold)
        decay = exp(-2 * flips / SKETCH_BITS)
        hashing_variance = SKETCH_BITS / 4 * (1 - decay**2) - flips * decay**2
        sampling_variance = 2 * flips * self.threshold * decay**2
        margin = NormalDist().inv_cdf(1 - self.miss_rate) * sqrt(
            hashing_variance + sampling_variance
        )
        return SKETCH_BITS / 2 * (1 - decay) + margin

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes, along with per-text offsets.

        Only ASCII letters are lowercased. A text shorter than a shingle yields a single shingle of
        all its words.
        """
        tokens, offsets = words.split_words(pc.ascii_lower(texts))
        n_words = np.diff(offsets)
        padding = self.shingle_words - 1
        starts = offsets[:-1] + padding * np.arange(len(texts))
        padded_hashes = np.zeros(len(tokens) + padding * len(texts), np.uint64)
        padded_hashes[words.concat_ranges(starts, n_words)] = words.hash_strings(tokens)
        hashes = padded_hashes
        for shift in range(1, self.shingle_words):
            hashes = words.mix64(hashes[:-1]) + padded_hashes[shift:]
        counts = np.maximum(n_words - padding, n_words > 0)
        hashes = words.mix64(hashes[words.concat_ranges(starts, counts)])
        bounds = words.lengths_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[bounds] = True
        unique_idx = np.flatnonzero(is_new)
        return hashes[unique_idx[:-1]], unique_idx.searchsorted(bounds)

    def sign(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's band keys and the bytes of its odd sketch."""
        n_sets = len(offsets) - 1
        nonempty = np.flatnonzero(np.diff(offsets))
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        values = shingles.astype(np.uint32) | 1
        starts = offsets[nonempty]
        factors = words.mix64(np.arange(1, N_SAMPLES + 1)).astype(np.uint32) | 1
        samples = np.zeros((n_sets, N_SAMPLES), np.uint64)
        samples[nonempty] = np.transpose(
            [np.minimum.reduceat(values * f, starts) for f in factors]
        )
        samples = words.mix64(samples | np.arange(N_SAMPLES, dtype=np.uint64) << 32)
        bands = samples[:, : self.n_bands * self.band_samples].reshape(
            n_sets, self.n_bands, -1
        )
        bits = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(n_sets)[
            :, None
        ]
        flips = np.bincount(bits.ravel(), minlength=n_sets * SKETCH_BITS).astype(
            np.uint8
        )
        return bands.sum(axis=2).view(np.int64), np.packbits(flips & 1).reshape(
            n_sets, -1
        )

    def alike(self, n_common: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Test the Jaccard threshold in integer arithmetic, given intersection and summed set sizes."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return ratio.denominator * n_common >= ratio.numerator * (size_sum - n_common)


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """View stored sketches as rows of 64-bit words."""
    return words.raw_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1)


def popcount(bitmaps: np.ndarray) -> np.ndarray:
    """Return the population count of each row."""
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


def build_shingle_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap of each set's shared shingles, so that bitwise AND gives intersections."""
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    shared_mask = is_shared[shingle_ids]
    rows = words.segment_ids(offsets)[shared_mask]
    bits = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + bits // 64,
        1 << bits.view(np.uint64) % 64,
    )
    return bitmaps
