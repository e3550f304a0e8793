"""Binary codes for embeddings, learned by iterative quantization (ITQ).

ITQ rotates the centered principal components to minimize binary quantization error; see Gong and
Lazebnik, "Iterative Quantization" (2011). Each code is split into one substring per hash table, as
in Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). The code is
extended with additional rotations until the tables reach the target recall.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretier.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
)

_ROTATION_BITS = 64
_ITQ_ITERATIONS = 30
_MAX_ROTATIONS = 256
_CALIBRATION_PAIRS = 4_000
# Centering widens the angles between vectors near the center. This cap limits that to 2x.
_MAX_CENTER_NORM = 0.5


@dataclass(frozen=True)
class Codebook:
    """Parameters for encoding vectors as substrings, and the Hamming ``radius`` for neighbors."""

    center: np.ndarray
    planes: np.ndarray
    substring_bits: int
    radius: int = 0

    @property
    def substring_type(self) -> np.dtype:
        """The smallest unsigned integer dtype that can hold a substring."""
        return np.min_scalar_type((1 << self.substring_bits) - 1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors as hash keys, with one row per vector and one column per table."""
        num_tables = self.planes.shape[1] // self.substring_bits
        signs = (vectors - self.center) @ self.planes[
            :, : num_tables * self.substring_bits
        ] > 0
        substrings = signs.reshape(len(vectors), num_tables, self.substring_bits)
        return substrings @ (1 << np.arange(self.substring_bits))


def to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Zero-pad or truncate finite, non-zero embeddings to ``dim``, then L2-normalize them.

    ``dim`` defaults to the 99th percentile of the embedding lengths.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    rows = parent_row_indices(lengths)
    columns = concat_ranges(0, lengths)
    values = np.ldexp(values, -exponents[rows])
    matrix = np.zeros((len(lengths), dim or np.quantile(lengths, 0.99, method="lower")))
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return _l2_normalize(matrix)


def learn_codebook(
    sample: np.ndarray,
    substring_bits: int,
    min_cosine: float,
    target_recall: float,
    seed: int,
) -> Codebook:
    """Fit a codebook with the fewest tables that reach ``target_recall`` at ``min_cosine``."""
    rng = np.random.default_rng(seed)
    sample = sample[sample.any(axis=1)]
    center = sample.mean(axis=0)
    center /= max(1, np.linalg.norm(center) / _MAX_CENTER_NORM)
    centered = sample - center
    components = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -_ROTATION_BITS:]
    anchors, neighbors = _make_calibration_pairs(sample, min_cosine, rng)
    planes, projected = [], centered @ components
    while len(planes) < _MAX_ROTATIONS:
        new_rotations = range(len(planes) or 1)
        planes += [components @ learn_rotation(projected, rng) for _ in new_rotations]
        codebook = Codebook(center, np.hstack(planes), substring_bits)
        bit_diffs = codebook.encode(anchors) ^ codebook.encode(neighbors)
        cumulative_recall = np.logical_or.accumulate(bit_diffs == 0, axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= target_recall:
            num_tables = np.argmax(cumulative_recall >= target_recall) + 1
            radius = np.bitwise_count(bit_diffs[:, :num_tables]).sum(axis=1).max()
            return replace(
                codebook,
                planes=codebook.planes[:, : num_tables * substring_bits],
                radius=radius,
            )
    raise ValueError(
        f"recall {target_recall} is out of reach at cosine {min_cosine}; use larger buckets"
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantization and orthogonal Procrustes updates."""
    cross_covariance = rng.normal(size=(points.shape[1], _ROTATION_BITS))
    # Jitter from the random initialization determines directions that a small sample doesn't span.
    jitter = 1e-6 * cross_covariance
    for _ in range(_ITQ_ITERATIONS):
        u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
        rotation = u @ vt
        cross_covariance = points.T @ np.sign(points @ rotation) + jitter
    return rotation


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled anchors with copies rotated toward other samples to similarity ``cosine``."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    targets = targets + 0.1 * _l2_normalize(rng.normal(size=targets.shape))
    orthogonal = _l2_normalize(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, _l2_normalize(
        cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms, norms, 1)
