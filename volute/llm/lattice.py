"""Subword segmentation lattices, summed over all paths with the forward-backward algorithm in log space."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from volute.llm.batches import offsets_to_parent_indices, flatten_bytes

# Edges are materialised for this many bytes at a time, regardless of word length.
_STRETCH = 1 << 17


def read_pieces(path: str) -> dict[bytes, float]:
    """Load a SentencePiece model and return the probability of each piece that can occur in a lower-cased word.

    Unigram model scores are log probabilities. BPE model scores are merge ranks, which are converted to probabilities
    using Zipf's law. Every byte is added as a fallback piece, so that any word can be segmented.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    scores = np.array([model.get_score(i) for i in ids])
    scores_are_ranks = np.array_equal(scores, np.round(scores))
    weights = (
        1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        if scores_are_ranks
        else np.exp(scores)
    )
    pieces = {bytes([byte]): weights.min() for byte in range(256)}
    pieces |= {
        model.id_to_piece(i).replace("▁", " ").encode(): weight
        for i, weight in zip(ids, weights)
    }
    valid_pieces = {
        piece: weight for piece, weight in pieces.items() if _fits_in_word(piece)
    }
    total = sum(valid_pieces.values())
    return {piece: weight / total for piece, weight in valid_pieces.items()}


def _fits_in_word(piece: bytes) -> bool:
    stripped = piece.removeprefix(b" ")
    return piece == b" " or stripped.lower().split() == [stripped]


def build_trie(pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each trie node's children by byte (0 if absent) and the id of the piece ending there (-1 if none)."""
    nodes = {b"": 0}
    for piece in pieces:
        for length in range(1, len(piece) + 1):
            nodes.setdefault(piece[:length], len(nodes))
    children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
    for prefix, node in list(nodes.items())[1:]:
        children[nodes[prefix[:-1]], prefix[-1]] = node
    piece_by_node = np.full(len(nodes), -1, np.int32)
    piece_by_node[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
    return children, piece_by_node


@dataclass(frozen=True)
class _Edges:
    origin: np.ndarray
    target: np.ndarray
    piece: np.ndarray


class Lattice:
    """Segmentation lattices for a batch of words. States are byte boundaries and edges are pieces."""

    def __init__(
        self,
        words: pa.Array,
        trie: tuple[np.ndarray, np.ndarray],
        log_weights: np.ndarray,
    ):
        # Each word gets a leading space. The trailing newline matches no piece and reserves an index for the final state.
        self._data, offsets = flatten_bytes(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "\n", "")
        )
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        positions = (
            np.arange(len(self._data)) - offsets[offsets_to_parent_indices(offsets)]
        )
        self._places = positions.astype(np.min_scalar_type(positions.max(initial=0)))
        self._children, self._piece_at = trie
        self._log_weights = log_weights

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward()[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        forward = self._forward()
        backward = np.full(len(self._data), -np.inf)
        backward[self._lasts] = np.log(word_counts) - forward[self._lasts]
        piece_counts = np.zeros(len(self._log_weights))
        for start in reversed(range(0, len(self._data), _STRETCH)):
            edges = self._edges(start)
            weights = self._log_weights[edges.piece]
            _propagate_log_sums(
                backward,
                edges.target,
                edges.origin,
                weights,
                reversed(self._steps(edges.target)),
            )
            edge_counts = np.exp(
                forward[edges.origin] + weights + backward[edges.target]
            )
            piece_counts += np.bincount(edges.piece, edge_counts, len(piece_counts))
        return piece_counts

    def _forward(self) -> np.ndarray:
        forward = np.full(len(self._data), -np.inf)
        forward[self._firsts] = 0
        for start in range(0, len(self._data), _STRETCH):
            edges = self._edges(start)
            _propagate_log_sums(
                forward,
                edges.origin,
                edges.target,
                self._log_weights[edges.piece],
                iter(self._steps(edges.origin)),
            )
        return forward

    def _edges(self, start: int) -> _Edges:
        """Find a chunk's outgoing edges by traversing the trie from all of its states at once."""
        origin = np.arange(start, min(start + _STRETCH, len(self._data)))
        node, edges = np.zeros(len(origin), np.int64), []
        for length in count(1):
            node = self._children.take(
                node * 256 + self._data[origin + (length - 1)]
            ).astype(np.int64)
            active = np.flatnonzero(node)
            origin, node = origin[active], node[active]
            piece = self._piece_at[node]
            matches = np.flatnonzero(piece >= 0)
            edges.append((origin[matches], origin[matches] + length, piece[matches]))
            if not len(origin):
                return _Edges(*map(np.concatenate, zip(*edges)))

    def _steps(self, states: np.ndarray) -> list[np.ndarray]:
        """Group edges by the given endpoint's position in its word. Opposite endpoints are unique within a group."""
        positions = self._places[states]
        order = np.argsort(positions, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(positions[order])) + 1)


def _propagate_log_sums(
    log_sums: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    edge_groups: Iterator,
) -> None:
    for group in edge_groups:
        target_states = target[group]
        log_sums[target_states] = np.logaddexp(
            log_sums[target_states], log_sums[source[group]] + weights[group]
        )
