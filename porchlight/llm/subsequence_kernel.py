"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels".

Two strings are similar if they share character subsequences, contiguous or not. Each skipped
character applies a decay factor, so an insertion lowers a match's weight without eliminating it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from porchlight.llm import arrays
from porchlight.llm.texts import iter_slices, to_bytes

_HASH_BUCKET_BITS = 20
NUM_HASH_BUCKETS = 1 << _HASH_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NUM_COMMON_BUCKETS = 2048
_SLICE_BYTES = 1 << 18


class SparseFeatures(NamedTuple):
    """Feature vectors in sparse coordinate (COO) format, sorted by hash bucket (``cell``)."""

    string: np.ndarray
    cell: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares subsequences of the given ``lengths`` that skip at most ``max_gaps`` characters.

    Start and end markers count as characters. Subsequences are hashed into :data:`NUM_HASH_BUCKETS`
    buckets, and vectors are scaled so that a string with no repeated subsequence has unit norm.
    """

    lengths: tuple[int, ...] = (3, 4, 5)
    max_gaps: int = 2
    decay: float = 0.6

    def features(self, strings: pa.Array) -> SparseFeatures:
        """Compute the explicit feature vectors."""
        string_idx, buckets, values = self._occurrences(strings)
        keys = buckets.astype(np.int64) << 32 | string_idx
        order = np.argsort(keys)
        run_starts = arrays.run_bounds(keys[order])[:-1]
        unique_idx = order[run_starts]
        return SparseFeatures(
            string_idx[unique_idx],
            buckets[unique_idx],
            np.add.reduceat(values[order], run_starts),
        )

    def gram(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between ``strings`` and ``landmarks``.

        The buckets shared by the most landmarks use dense multiplication; the rest a sparse join.
        """
        landmark_features = self.features(landmarks)
        bucket_counts = np.bincount(landmark_features.cell, minlength=NUM_HASH_BUCKETS)
        bucket_bounds = arrays.sizes_to_bounds(bucket_counts)
        common_buckets = np.argpartition(-bucket_counts, _NUM_COMMON_BUCKETS)[
            :_NUM_COMMON_BUCKETS
        ]
        bucket_to_col = np.full(NUM_HASH_BUCKETS, _NUM_COMMON_BUCKETS, np.int16)
        bucket_to_col[common_buckets], bucket_counts[common_buckets] = (
            np.arange(_NUM_COMMON_BUCKETS),
            0,
        )

        def to_dense(entries: SparseFeatures, n_rows: int) -> np.ndarray:
            matrix = np.zeros((n_rows, _NUM_COMMON_BUCKETS + 1), np.float32)
            matrix[entries.string, bucket_to_col[entries.cell]] = entries.value
            return matrix[:, :-1]

        landmark_matrix = to_dense(landmark_features, len(landmarks))
        gram = np.zeros((len(strings), len(landmarks)), np.float32)
        for rows in iter_slices(strings, _SLICE_BYTES // 8):
            features = self.features(strings[rows])
            block = to_dense(features, rows.stop - rows.start) @ landmark_matrix.T
            sizes = bucket_counts[features.cell]
            matches = arrays.concat_ranges(bucket_bounds[features.cell], sizes)
            pairs = (
                np.repeat(features.string * len(landmarks), sizes)
                + landmark_features.string[matches]
            )
            np.add.at(
                block.reshape(-1),
                pairs,
                np.repeat(features.value, sizes) * landmark_features.value[matches],
            )
            gram[rows] = block
        return gram

    def combine(self, strings: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the strings' feature vectors as a dense vector."""
        vector = np.zeros(NUM_HASH_BUCKETS, np.float32)
        for rows in iter_slices(strings, _SLICE_BYTES):
            string_idx, buckets, values = self._occurrences(strings[rows])
            np.add.at(
                vector,
                buckets,
                values * coefficients[rows].astype(np.float32)[string_idx],
            )
        return vector

    def project(self, strings: pa.Array, vector: np.ndarray) -> np.ndarray:
        """Compute the dot product of each string's feature vector with a dense vector.

        The cost is independent of the number of landmarks.
        """
        products = np.zeros(len(strings), np.float32)
        for rows in iter_slices(strings, _SLICE_BYTES):
            code_points, bounds, remaining = _to_code_points(strings[rows])
            sums_by_span = {}
            for buckets, span, weight in self._subsequences(code_points):
                sums_by_span[span] = (
                    sums_by_span.get(span, 0) + vector.take(buckets) * weight
                )
            total = sum(
                values * (remaining >= span) for span, values in sums_by_span.items()
            )
            products[rows] = np.add.reduceat(total, bounds[:-1]) * self._scales(
                np.diff(bounds)
            )
        return products

    def _occurrences(self, strings: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the string index, hash bucket and scaled weight of each subsequence occurrence."""
        code_points, bounds, remaining = _to_code_points(strings)
        string_idx = arrays.group_indices(bounds).astype(np.int32)
        scale = self._scales(np.diff(bounds))[string_idx]
        occurrences = []
        for buckets, span, weight in self._subsequences(code_points):
            starts = np.flatnonzero(remaining >= span)
            occurrences.append(
                (string_idx[starts], buckets[starts], scale[starts] * weight)
            )
        return tuple(map(np.concatenate, zip(*occurrences)))

    def _subsequences(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, float]]:
        """Yield each gap pattern's hash buckets (one per start position), span and weight."""
        size = len(code_points)
        max_length = max(self.lengths)
        padded = np.concatenate(
            [code_points, np.zeros(max_length + self.max_gaps, np.uint32)]
        )
        stack = [(code_points * _HASH_MULTIPLIER, 1, 0)]
        while stack:
            hashes, length, gaps = stack.pop()
            if length in self.lengths:
                yield hashes >> (
                    32 - _HASH_BUCKET_BITS
                ), length + gaps, self.decay**gaps
            if length < max_length:
                mixed = hashes ^ (hashes >> 15)
                for total_gaps in range(gaps, self.max_gaps + 1):
                    next_chars = padded[length + total_gaps :][:size]
                    stack.append(
                        (
                            (mixed + next_chars) * _HASH_MULTIPLIER,
                            length + 1,
                            total_gaps,
                        )
                    )

    def _scales(self, sizes: np.ndarray) -> np.ndarray:
        squared_norms = sum(
            comb(length + gaps - 2, gaps)
            * self.decay ** (2 * gaps)
            * np.maximum(sizes - length - gaps + 1, 0)
            for length in self.lengths
            for gaps in range(self.max_gaps + 1)
        )
        return (np.maximum(squared_norms, 1.0) ** -0.5).astype(np.float32)


def _to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert strings to code points, adding start and end markers.

    Also returns the string offsets and the number of characters left in the string at each position.
    """
    delimited = to_bytes(strings, b"\x02", b"\x03")[0].tobytes().decode()
    sizes = pc.utf8_length(strings).to_numpy() + 2
    bounds = arrays.sizes_to_bounds(sizes)
    remaining = (np.repeat(bounds[1:], sizes) - np.arange(bounds[-1])).astype(np.int32)
    return np.frombuffer(delimited.encode("utf-32-le"), "<u4"), bounds, remaining
