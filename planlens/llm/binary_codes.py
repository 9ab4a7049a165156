"""Binary codes for unit vectors using iterative quantisation (Gong and Lazebnik, CVPR 2011).

Each code is split into substrings, one key per hash table, as in multi-index hashing (Norouzi,
Punjani and Fleet, CVPR 2012). Codes with more bits than input dimensions use multiple rotations.
"""

import math
from dataclasses import dataclass

import numpy as np

ITERATIONS = 20
# Centring balances the bits but widens the angles between neighbours, so cap the centre's norm.
MAX_CENTRE_NORM = 0.3
# Standard deviations added to the expected Hamming distance at the threshold to get the radius.
RADIUS_STDDEVS = 4


def learn_rotation(centred_vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the quantisation error to the binary hypercube's vertices."""
    n_dimensions = centred_vectors.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((n_dimensions, n_dimensions))).Q
    for _ in range(ITERATIONS):
        signs = np.where(centred_vectors @ rotation > 0, 1.0, -1.0)
        # The second term preserves the random initialisation in directions the data doesn't span.
        u, _, vh = np.linalg.svd(centred_vectors.T @ signs + 1e-3 * rotation)
        rotation = u @ vh
    return rotation


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes unit vectors as binary codes and identifies candidate pairs."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        threshold: float,
        key_bits: int,
        recall: float,
        seed: int,
    ) -> "BinaryCoder":
        """Fit enough hash tables to reach ``recall`` for pairs with similarity ``threshold``."""
        mean = sample.sum(axis=0) / max(len(sample), 1)
        centre = mean * MAX_CENTRE_NORM / max(np.linalg.norm(mean), MAX_CENTRE_NORM)
        half_chord = math.sqrt((1 - threshold) / 2) / (1 - np.linalg.norm(centre))
        bit_flip_prob = max(2 * math.asin(half_chord) / math.pi, 0.1)
        n_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-((1 - bit_flip_prob) ** key_bits))
        )
        n_bits = n_tables * key_bits
        stddev = math.sqrt(n_bits * bit_flip_prob * (1 - bit_flip_prob))
        radius = math.ceil(n_bits * bit_flip_prob + RADIUS_STDDEVS * stddev)

        rng = np.random.default_rng(seed)
        n_rotations = math.ceil(n_bits / sample.shape[1])
        rotations = [learn_rotation(sample - centre, rng) for _ in range(n_rotations)]
        return cls(centre, np.hstack(rotations)[:, :n_bits], key_bits, radius)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed bits."""
        return np.packbits((unit_vectors - self.centre) @ self.projection > 0, axis=1)

    def _bits(self, codes: np.ndarray) -> np.ndarray:
        return np.unpackbits(codes, axis=1, count=self.projection.shape[1])

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in every hash table."""
        substrings = self._bits(codes).reshape(-1, self.key_bits)
        n_tables = self.projection.shape[1] // self.key_bits
        return (substrings @ (1 << np.arange(self.key_bits))).reshape(-1, n_tables)

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of codes within the Hamming radius."""
        signs = [
            self._bits(codes).astype(np.float32) * 2 - 1 for codes in (left, right)
        ]
        return signs[0] @ signs[1].T >= self.projection.shape[1] - 2 * self.radius
