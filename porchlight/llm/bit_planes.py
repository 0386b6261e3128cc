"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others per machine word.

Fingerprints are stored transposed: plane ``b`` holds bit ``b`` of every fingerprint. A *block* is
one 64-bit word from each plane, with one *lane* per fingerprint. Distance counters are also
bit-sliced, with one word per binary digit, so carry-save adders can update all lanes in parallel.
"""

import numpy as np

from porchlight.llm import arrays

LANES = 64
_PLANES_PER_CHECK = 8
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(LANES + 1)], np.uint64)


class BitPlanes:
    """Unsigned 64-bit fingerprints transposed into bit planes."""

    def __init__(self, fingerprints: np.ndarray):
        padded = np.concatenate(
            [fingerprints, np.zeros(-len(fingerprints) % LANES, np.uint64)]
        )
        transposed_bits = np.ascontiguousarray(_unpack_bits(padded).T)
        self._planes = np.packbits(transposed_bits, axis=1, bitorder="little").view(
            "<u8"
        )

    def within(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of all pairs within Hamming distance ``radius``.

        Each query is compared only with the stored rows in its ``[low, high)`` range.
        """
        block_counts = np.where(low < high, (high - 1) // LANES - low // LANES + 1, 0)
        query_idx = np.repeat(np.arange(len(queries)), block_counts)
        block_idx = arrays.concat_ranges(low // LANES, block_counts)
        start_lane, end_lane = (
            np.clip(bound[query_idx] - block_idx * LANES, 0, LANES)
            for bound in (low, high)
        )
        active_lanes = _LOW_LANE_MASKS[end_lane] & ~_LOW_LANE_MASKS[start_lane]

        # Bias the counters so that they overflow exactly when a distance exceeds the radius.
        counter_bits = max(1, radius.bit_length())
        bias = (1 << counter_bits) - 1 - radius
        counters = [
            np.full(len(block_idx), _LOW_LANE_MASKS[LANES * (bias >> digit & 1)])
            for digit in range(counter_bits)
        ]
        for first_plane in range(0, len(self._planes), _PLANES_PER_CHECK):
            values = queries[query_idx]
            for bit in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
                diff_a, diff_b = (
                    self._planes[b][block_idx] ^ -(values >> b & 1)
                    for b in (bit, bit + 1)
                )
                active_lanes &= ~_add_bits_to_counters(counters, diff_a, diff_b)
            # Prune blocks in which every lane already exceeds the radius.
            active_idx = np.flatnonzero(active_lanes)
            query_idx, block_idx, active_lanes = (
                query_idx[active_idx],
                block_idx[active_idx],
                active_lanes[active_idx],
            )
            counters = [counter[active_idx] for counter in counters]
        word_idx, lane_idx = np.nonzero(_unpack_bits(active_lanes))
        return query_idx[word_idx], block_idx[word_idx] * LANES + lane_idx


def _add_bits_to_counters(
    counters: list[np.ndarray], bits_a: np.ndarray, bits_b: np.ndarray
) -> np.ndarray:
    """Add two bits to each lane's counter in place and return a mask of the lanes that overflow."""
    partial_sum = bits_a ^ bits_b
    carry = (bits_a & bits_b) | (partial_sum & counters[0])
    counters[0] ^= partial_sum
    for counter in counters[1:]:
        carry_out = counter & carry
        counter ^= carry
        carry = carry_out
    return carry


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, LANES)
