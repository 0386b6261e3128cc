"""Sample segmentations without replacement, by A* search over Gumbel-perturbed log probabilities.

Adding independent Gumbel noise to each segmentation's log probability and taking the top k gives a
sample without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). Here the
noise is drawn top down (Maddison et al., "A* Sampling", 2014): each prefix in the frontier stores
the maximum perturbed value in its subtree. That bound is exact, so the search pops a prefix,
descends to the leaf with that value, and pushes the sibling branches with lower values.

The texts in a batch are searched together, with one pop per text per iteration. Each random draw is
a hash of the row's seed and the position in its text, so samples do not depend on other rows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from porchlight.llm import arrays
from porchlight.llm.piece_lattice import COST_UNIT, Lattice, PieceVocabulary
from porchlight.llm.texts import distinct, from_bytes, to_bytes

# Prune branches that are this many nats less likely than the prefix being expanded.
# The probability that one of them belongs in the sample is below double precision.
_PRUNING_THRESHOLD = int(45 / COST_UNIT)


class Samples(NamedTuple):
    """One sampling round: a segmentation for each text that is not yet exhausted."""

    text: np.ndarray
    piece_ids: pa.ListArray
    log_probability: np.ndarray
    log_inclusion: np.ndarray


class _Branches(NamedTuple):
    """Path prefixes: ``depth`` stored edges from offset ``origin``, then an ``edge`` in ``word``.

    ``edge`` is -1 for the empty prefix.
    """

    text: np.ndarray
    value: np.ndarray
    cost: np.ndarray
    origin: np.ndarray
    depth: np.ndarray
    edge: np.ndarray
    word: np.ndarray

    def take(self, indices: np.ndarray) -> "_Branches":
        return _Branches(*(column[indices] for column in self))


def gumbel_top_k(
    vocabulary: PieceVocabulary,
    texts: pa.Array,
    seeds: np.ndarray,
    k: int,
    alpha: float,
) -> list[Samples]:
    """Return up to ``k`` distinct segmentations of each full text, in sampling order."""
    search = _SegmentationSearch(vocabulary, texts, alpha)
    zeros = np.zeros(len(texts), np.int64)
    frontier = _Branches(
        np.arange(len(texts)),
        _sample_gumbel(seeds),
        zeros,
        zeros,
        zeros,
        zeros - 1,
        search.bounds[:-1],
    )
    samples = []
    for sample_no in range(k):
        prefixes, frontier = _pop_best(frontier)
        piece_ids, costs, siblings = search.descend(
            prefixes, arrays.mix64(seeds + (sample_no + 1))
        )
        samples.append((prefixes.text, piece_ids, -costs * COST_UNIT))
        frontier = _Branches(*map(np.concatenate, zip(frontier, siblings)))

    # A segmentation is sampled if and only if its perturbed value exceeds the best unsampled one.
    runner_up = _pop_best(frontier)[0]
    thresholds = np.full(len(texts), -np.inf)
    thresholds[runner_up.text] = runner_up.value
    return [
        Samples(
            text_idx,
            piece_ids,
            log_probs,
            _log_gumbel_survival(log_probs - thresholds[text_idx]),
        )
        for text_idx, piece_ids, log_probs in samples
    ]


class _SegmentationSearch:
    """Search state for a batch of texts: a shared word lattice and all paths found so far.

    Texts are split into words at boundaries that no piece can cross, so words are independent and
    the lattice is built only once per distinct word.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array, alpha: float):
        data, text_bounds = to_bytes(texts, before=vocabulary.prefix)
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = vocabulary.seams.take(
            data[:-1] + 256 * data[1:].astype(np.uint16)
        )
        is_word_start[text_bounds] = True
        offsets = np.flatnonzero(is_word_start)
        words, codes = distinct(from_bytes(data, offsets))
        self.lattice = Lattice(vocabulary, words, alpha)
        self.bounds = np.searchsorted(offsets, text_bounds)
        # An empty text has no pieces, not even for its prefix.
        in_empty_text = np.repeat(
            np.diff(text_bounds) == len(vocabulary.prefix), np.diff(self.bounds)
        )
        self._roots = np.where(
            in_empty_text, self.lattice.end, self.lattice.roots[codes]
        )
        self._trail = np.zeros(0, np.int32)

    def descend(
        self, prefixes: _Branches, seeds: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray, _Branches]:
        """Extend each prefix to a full path. Return the piece ids, costs and sibling branches."""
        lattice = self.lattice
        seeds = seeds[prefixes.text]
        has_edge = prefixes.edge >= 0
        words_left = self.bounds[prefixes.text + 1] - prefixes.word
        word_bounds = arrays.sizes_to_bounds(words_left)
        nodes = self._roots[arrays.concat_ranges(prefixes.word, words_left)]
        nodes[word_bounds[:-1][has_edge]] = lattice.target[prefixes.edge[has_edge]]
        word_seeds = arrays.concat_ranges(seeds.view(np.int64), words_left).view(
            np.uint64
        )
        suffix_edges, word_edge_bounds = lattice.walk(nodes, word_seeds)
        starts = word_edge_bounds[word_bounds[:-1]]
        ends = word_edge_bounds[word_bounds[1:]]

        shared_edges = self._trail[
            arrays.concat_ranges(prefixes.origin, prefixes.depth)
        ]
        prefix_edges = np.insert(
            shared_edges, np.cumsum(prefixes.depth)[has_edge], prefixes.edge[has_edge]
        )
        prefix_sizes = prefixes.depth + has_edge
        paths = np.insert(suffix_edges, np.repeat(starts, prefix_sizes), prefix_edges)
        path_bounds = arrays.sizes_to_bounds(prefix_sizes + ends - starts)
        origins = len(self._trail) + path_bounds
        self._trail = np.concatenate([self._trail, paths], dtype=np.int32)

        cum_cost = arrays.sizes_to_bounds(lattice.cost[suffix_edges])
        n_steps = (
            np.minimum(
                np.searchsorted(cum_cost, cum_cost[starts] + _PRUNING_THRESHOLD), ends
            )
            - starts
        )
        step = arrays.concat_ranges(starts, n_steps)
        path = np.repeat(np.arange(len(starts)), n_steps)
        node = lattice.source[suffix_edges[step]]
        degrees = lattice.first_edge[node + 1] - lattice.first_edge[node]
        edge = arrays.concat_ranges(lattice.first_edge[node], degrees)
        step = np.repeat(step, degrees)
        path = np.repeat(path, degrees)
        is_sibling = edge != suffix_edges[step]
        step = step[is_sibling]
        path = path[is_sibling]
        edge = edge[is_sibling]

        cost = (
            prefixes.cost[path]
            + cum_cost[step]
            - cum_cost[starts[path]]
            + lattice.cost[edge]
        )
        branch_seeds = seeds[path] - (
            arrays.positions_in_group(arrays.run_bounds(path)) + 1
        ).astype(np.uint64)
        word_offsets = (
            np.searchsorted(word_edge_bounds, step, "right") - 1 - word_bounds[path]
        )
        siblings = _Branches(
            text=prefixes.text[path],
            value=-np.logaddexp(
                -prefixes.value[path], cost * COST_UNIT - _sample_gumbel(branch_seeds)
            ),
            cost=cost,
            origin=origins[path],
            depth=prefix_sizes[path] + step - starts[path],
            edge=edge,
            word=prefixes.word[path] + word_offsets,
        )
        piece_ids = arrays.to_list_array(lattice.piece[paths], path_bounds)
        return piece_ids, prefixes.cost + cum_cost[ends] - cum_cost[starts], siblings


def _pop_best(frontier: _Branches) -> tuple[_Branches, _Branches]:
    """Return the highest-valued branch for each text, and the remaining frontier."""
    max_values = np.full(frontier.text.max(initial=0) + 1, -np.inf)
    np.maximum.at(max_values, frontier.text, frontier.value)
    candidates = np.flatnonzero(frontier.value == max_values[frontier.text])
    best = candidates[np.unique(frontier.text[candidates], return_index=True)[1]]
    return frontier.take(best), frontier.take(
        np.delete(np.arange(len(frontier.text)), best)
    )


def _sample_gumbel(seeds: np.ndarray) -> np.ndarray:
    uniform = ((arrays.mix64(seeds) >> 11) | 1) * 2.0**-53
    return -np.log(-np.log(uniform))


def _log_gumbel_survival(margin: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - exp(-exp(margin)))`` without underflow."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )
