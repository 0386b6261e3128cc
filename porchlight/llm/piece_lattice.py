"""A SentencePiece vocabulary and the segmentation lattice for a batch of words."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from porchlight.llm import arrays
from porchlight.llm.texts import get_buffers, from_bytes, to_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
# Costs are integer multiples of this unit, so their sums are exact in any order.
COST_UNIT = 2.0**-30
_SPACE_MARK = "▁"
_REPLACEMENT = "�".encode()
# UTF-8 sequence length for each leading byte; 0 for a continuation byte.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


@dataclass(frozen=True)
class PieceVocabulary:
    """The bytes and log probability of every piece, and a trie over them.

    Trie transition ``s`` leads to node ``s + 1``, and ``trie_steps[s]`` encodes it as
    ``256 * source_node + byte``. ``trie_pieces[s]`` is the piece that ends there, or -1.
    ``seams[a + 256 * b]`` is true if no piece or character contains byte ``a`` followed by ``b``.
    """

    surfaces: pa.LargeBinaryArray
    scores: np.ndarray
    byte_pieces: np.ndarray
    trie_steps: pd.Index
    trie_pieces: np.ndarray
    seams: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceVocabulary":
        """Load a model file, by default :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

        The model must support byte fallback. Unigram scores are already log probabilities. A BPE
        model has only merge ranks, which are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(model.get_piece_size())
        byte_pieces = [piece for piece in ids if model.is_byte(piece)]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        if len(byte_pieces) != 256:
            raise ValueError(
                "The model has no byte fallback, so it cannot spell every text"
            )

        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, np.rint(scores)):
            frequencies = 1 / np.arange(1, len(pieces) + 1)
            scores[list(pieces)] = np.log(frequencies / frequencies.sum())
        scores[byte_pieces] = scores[list(pieces)].min()

        transitions = {}
        piece_by_node = {}
        can_split = np.repeat(_CHARACTER_BYTES > 0, 256)
        for piece, text in pieces.items():
            node = 0
            for byte in text:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_by_node[node] = piece
            for left_byte, right_byte in pairwise(text):
                can_split[left_byte + 256 * right_byte] = False
        surfaces = {model.unk_id(): _REPLACEMENT, **pieces}
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)}
        has_prefix = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        surfaces_by_id = [surfaces.get(piece, b"") for piece in ids]
        return cls(
            pa.array([*surfaces_by_id, _REPLACEMENT], pa.large_binary()),
            scores,
            np.array(byte_pieces, np.int32),
            pd.Index(list(transitions)),
            np.array(
                [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
            ),
            can_split,
            b" " * has_prefix,
        )

    def decode(self, piece_ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of piece ids to bytes. Null or unknown ids decode to U+FFFD."""
        flat_ids, bounds = arrays.from_list_array(piece_ids)
        ids = flat_ids.fill_null(-1).to_numpy()
        unknown_id = len(self.scores)
        valid_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = get_buffers(self.surfaces.take(valid_ids))
        decoded = from_bytes(data, offsets[bounds]).view(pa.large_binary())
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), without_prefix, decoded)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Return ``(offsets, piece ids, length)`` for matches up to ``max_lengths``, longest first.

        Characters without a piece of their own fall back to byte pieces.
        """
        matches_by_length = []
        character_bytes = _CHARACTER_BYTES[data]
        needs_fallback = np.ones(len(data), bool)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 1
        while len(starts):
            transitions = self.trie_steps.get_indexer(
                nodes * 256 + data[starts + (length - 1)]
            )
            pieces = np.where(transitions < 0, -1, self.trie_pieces[transitions])
            matched = np.flatnonzero(pieces >= 0)
            offsets = starts[matched]
            matches_by_length.append((offsets, pieces[matched], length))
            needs_fallback[offsets[character_bytes[offsets] == length]] = False
            pending = np.flatnonzero(
                (transitions >= 0) & (max_lengths[starts] > length)
            )
            starts = starts[pending]
            nodes = transitions[pending] + 1
            length = length + 1
        offsets = np.flatnonzero(needs_fallback)
        return [
            *reversed(matches_by_length),
            (offsets, self.byte_pieces[data[offsets]], 1),
        ]


class Lattice:
    """A segmentation lattice with a node per byte of each word and an edge per matching piece.

    Node ``n`` has the edges ``first_edge[n]`` up to ``first_edge[n + 1]``, and all words share the
    terminal node ``end``. A segmentation's weight is the product of its piece probabilities raised
    to the power ``alpha``. An edge's ``cost`` is its negative log probability given its source
    node, marginalized over all continuations.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array, alpha: float):
        data, bounds = to_bytes(words)
        remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        # Number nodes by distance from the word's end, so each backward-pass step is one slice.
        order = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        self.end = len(data)
        node_ids = np.full(len(data) + 1, self.end)
        node_ids[order] = np.arange(len(data))
        self.roots = node_ids[bounds[:-1]]

        matches = vocabulary.matches(data, remaining)
        degrees = np.bincount(
            np.concatenate([pos for pos, _, _ in matches]), minlength=len(data)
        )
        self.first_edge = arrays.sizes_to_bounds(degrees[order])
        self.source = arrays.group_indices(self.first_edge)
        self.target, self.piece = np.empty_like(self.source), np.empty(
            len(self.source), np.int32
        )
        next_free_edge = self.first_edge[node_ids]
        for pos, pieces, length in matches:
            edges = next_free_edge[pos]
            next_free_edge[pos] = edges + 1
            self.piece[edges] = pieces
            self.target[edges] = np.where(
                remaining[pos] == length, self.end, node_ids[pos + length]
            )
        self._weigh(
            alpha * vocabulary.scores[self.piece], arrays.run_bounds(remaining[order])
        )

    def _weigh(self, scores: np.ndarray, level_bounds: np.ndarray) -> None:
        backward_scores = np.zeros(self.end + 1)
        for low, high in pairwise(level_bounds.tolist()):
            edges = slice(self.first_edge[low], self.first_edge[high])
            scores[edges] += backward_scores[self.target[edges]]
            edge_offsets = self.first_edge[low:high] - edges.start
            backward_scores[low:high] = np.logaddexp.reduceat(
                scores[edges], edge_offsets
            )
        neg_log_probs = backward_scores[self.source] - scores
        self.cost = np.rint(neg_log_probs / COST_UNIT).astype(np.int64)

        # Sampling picks a node's first edge whose cumulative probability is at least the draw.
        cumulative_probs = np.exp(-neg_log_probs)
        edges = self.first_edge[:-1]
        last_edges = self.first_edge[1:] - 1
        cumulative_probs[last_edges] = 1
        while len(pending := np.flatnonzero(edges + 1 < last_edges)):
            edges = edges[pending] + 1
            last_edges = last_edges[pending]
            cumulative_probs[edges] += cumulative_probs[edges - 1]
        self._limit = (np.minimum(cumulative_probs, 1) * (2**32 - 1)).astype(np.uint32)

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the terminal node; return the edges and path bounds."""
        sampled_steps = []
        lengths = np.zeros(len(nodes), np.int64)
        active = np.arange(len(nodes))
        while len(pending := np.flatnonzero(nodes != self.end)):
            active = active[pending]
            seeds = arrays.mix64(seeds[pending] + arrays.GOLDEN_RATIO_64)
            draws = seeds.astype(np.uint32)
            edges = self.first_edge[nodes[pending]]
            over_limit = np.flatnonzero(draws > self._limit[edges])
            while len(over_limit):
                edges[over_limit] = next_edges = edges[over_limit] + 1
                over_limit = over_limit.compress(
                    draws[over_limit] > self._limit[next_edges]
                )
            sampled_steps.append((active, edges))
            lengths[active] = len(sampled_steps)
            nodes = self.target[edges]
        bounds = arrays.sizes_to_bounds(lengths)
        path_edges = np.empty(bounds[-1], np.int64)
        for step, (active, edges) in enumerate(sampled_steps):
            path_edges[bounds[active] + step] = edges
        return path_edges, bounds
