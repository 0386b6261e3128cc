"""An FM-index over the passages of one shard, with vectorized search for many patterns.

It follows Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The
wavelet tree has the level-wise layout of Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from porchlight.llm.arrays import sizes_to_bounds

_CELL_BITS = 32


class WaveletTree:
    """A sequence of small integers stored as one packed bit vector per bit, with rank counts."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_set = ((symbols >> bit) & 1).astype(bool)
            padded = np.concatenate(
                [is_set, np.zeros(_CELL_BITS - len(is_set) % _CELL_BITS, bool)]
            )
            bits = np.packbits(padded, bitorder="little").view("<u4")
            ranks = sizes_to_bounds(np.bitwise_count(bits))
            # Each cell stores 32 bits and the count of preceding ones, so a rank query is one read.
            self._levels.append(
                (ranks[:-1] << _CELL_BITS | bits, len(is_set) - int(ranks[-1]))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus equal symbols before each position.

        Levels start at the least significant bit, so the leaves are sorted and a position's index
        after the last level already equals that sum.
        """
        for bit, (cells, n_zeros) in enumerate(self._levels):
            cell = cells.take(positions >> 5)
            rank1 = (cell >> _CELL_BITS) + np.bitwise_count(
                cell & ((1 << (positions & 31)) - 1)
            )
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> bit) & 1) * (n_zeros + rank1 - rank0)
        return positions


class RangeMinimumIndex:
    """An index that checks in logarithmic time whether a range contains a value below a limit."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[low, high)`` contains a value below its limit."""
        found = np.zeros(len(low), bool)
        active = np.arange(len(low))
        pending = np.flatnonzero(low < high)
        for level in self._levels:
            if not len(pending):
                break
            active = active[pending]
            low = low[pending]
            high = high[pending]
            found[active] = hit = (
                np.minimum(level[low], level[high - 1]) < limits[active]
            )
            low, high = (low + 1) >> 1, high >> 1
            pending = np.flatnonzero(~hit & (low < high))
        return found


class FMIndex:
    """The Burrows-Wheeler transform of a set of passages, with the age of each suffix's passage.

    ``symbols`` are positive integers, split into passages by ``bounds``. Neither the original
    symbols nor the suffix array are retained.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, ages: np.ndarray):
        text = np.insert(symbols, bounds[1:], 0)
        order = _build_suffix_array(text)
        self._rows = len(text)
        self._transform = WaveletTree(text[order - 1])
        self._ages = RangeMinimumIndex(
            np.repeat(ages.astype(np.int32), np.diff(bounds) + 1)[order]
        )

    def matching_statistics(
        self, stream: np.ndarray, starts: np.ndarray, ends: np.ndarray, ages: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each ``stream[start:end]``.

        Only passages with a smaller age than the pattern's can match.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(starts < ends)
        row_ranges = np.repeat([[0], [self._rows]], len(active), axis=1)
        while len(active):
            positions = ends[active] - lengths[active] - 1
            row_ranges = self._transform.sorted_rank(
                stream[positions].astype(np.int64), row_ranges
            )
            matched = self._ages.any_below(row_ranges[0], row_ranges[1], ages[active])
            lengths[active] += matched
            pending = np.flatnonzero(matched & (positions > starts[active]))
            active = active[pending]
            row_ranges = row_ranges.take(pending, axis=1)
        return lengths

    def long_matches(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ages: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return intervals covering all matches of at least ``min_length`` symbols in each pattern.

        The result has three rows: pattern index, start and end. Candidate end positions are pruned
        from both sides. From the right, a long match covers every end whose last ``min_length``
        symbols it contains. From the left, a short match rules out every end whose match would
        include the mismatched symbol.
        """
        intervals = [np.zeros((3, 0), np.int64)]
        min_ends = starts + min_length
        max_ends = ends.copy()
        matches_at_min_end = np.zeros(len(ends), bool)
        while len(active := np.flatnonzero(min_ends <= max_ends)):
            stops = max_ends[active]
            lengths = self.matching_statistics(
                stream, starts[active], stops, ages[active]
            )
            intervals.append(
                np.stack([active, stops - lengths, stops])[:, lengths >= min_length]
            )
            max_ends[active] -= 1 + np.maximum(lengths - min_length, 0)

            active = np.flatnonzero((min_ends <= max_ends) & ~matches_at_min_end)
            lengths = self.matching_statistics(
                stream, starts[active], min_ends[active], ages[active]
            )
            matches_at_min_end[active] = lengths >= min_length
            min_ends[active] += np.maximum(min_length - lengths, 0)
        return np.concatenate(intervals, axis=1)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, treating each separator as a unique symbol."""
    size = len(text)
    keys = np.where(text == 0, np.arange(size) - size, text)
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        sorted_ranks = sizes_to_bounds(np.diff(keys[order]) != 0)
        if sorted_ranks[-1] >= size - 1:
            return order
        ranks = np.empty(size, np.int64)
        ranks[order] = sorted_ranks
        keys = ranks * size
        keys[:-prefix_length] += ranks[prefix_length:]
        prefix_length *= 2
