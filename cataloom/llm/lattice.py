"""Vectorized forward-backward algorithm over all segmentations of words into vocabulary pieces.

The vocabulary must contain every single byte, so that every word has a segmentation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cataloom.llm.texts import iter_chunks, from_flat_bytes, to_flat_bytes
from cataloom.llm.vocabulary import PieceTrie

# Longer words are split into spans of this many bytes to limit the number of sequential steps.
SPAN_BYTES = 64

_LATTICE_BYTES = 1 << 17
# Per-byte scaling factor for probabilities. It keeps the sums over a span within the range of a
# double, provided that every single byte has a probability of at least 1e-8.
_SCALE = 2.0**12


def log_likelihoods(trie: PieceTrie, words: pa.Array, probs: np.ndarray) -> np.ndarray:
    """Return each word's log-likelihood over all segmentations, per column of `probs[piece]`."""
    weights = probs * _SCALE ** trie.lengths[:, None]
    totals = np.zeros((len(words), probs.shape[1]))
    for word_ids, lattice in _build_lattices(trie, words):
        np.add.at(totals, word_ids, lattice.log_totals(weights))
    return totals


def expected_counts(
    trie: PieceTrie, words: pa.Array, probs: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count under one distribution, weighted by `word_counts`."""
    weights = probs * _SCALE**trie.lengths
    counts = np.zeros(len(probs))
    for word_ids, lattice in _build_lattices(trie, words):
        counts += lattice.uses(weights, word_counts[word_ids])
    return counts


class _Lattice:
    """Segmentation lattice for a batch of spans: a node per byte boundary, an edge per match."""

    def __init__(self, trie: PieceTrie, spans: pa.Array) -> None:
        data, offsets = to_flat_bytes(spans)
        span_ids = np.arange(len(spans))
        self._lengths = np.diff(offsets)
        self._firsts = offsets[:-1] + span_ids
        self._lasts = offsets[1:] + span_ids
        self._span_of_node = np.repeat(span_ids, self._lengths + 1)
        span_of_byte = np.repeat(span_ids, self._lengths)
        edges = []
        for length, starts, pieces in trie.matches(
            data, np.arange(len(data)), offsets[span_of_byte + 1]
        ):
            nodes = starts + span_of_byte[starts]
            edges.append((nodes, nodes + length, pieces))
        self._sources, self._targets, self._pieces = map(
            np.concatenate, zip(*edges, strict=True)
        )

    def log_totals(self, weights: np.ndarray) -> np.ndarray:
        """Return each span's log-likelihood under each column of scaled probabilities."""
        sums = self._sum_paths(self._firsts, self._sources, self._targets, weights)
        return np.log(sums[self._lasts]) - np.log(_SCALE) * self._lengths[:, None]

    def uses(self, weights: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by `span_counts`."""
        forward = self._sum_paths(self._firsts, self._sources, self._targets, weights)
        backward = self._sum_paths(self._lasts, self._targets, self._sources, weights)
        edge_mass = (
            forward[self._sources] * weights[self._pieces] * backward[self._targets]
        )
        span_of_edge = self._span_of_node[self._sources]
        posteriors = edge_mass / forward[self._lasts[span_of_edge]]
        return np.bincount(
            self._pieces, posteriors * span_counts[span_of_edge], len(weights)
        )

    def _sum_paths(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sum the weights of all paths from each span's origin to each node (forward algorithm).

        The computation is vectorized across spans and advances one byte per step.
        """
        sums = np.ones((len(self._span_of_node), *weights.shape[1:]))
        node_depths = np.abs(np.arange(len(sums)) - origins[self._span_of_node])
        edge_depths = node_depths.astype(np.uint8)[targets]
        target_order = np.argsort(targets, kind="stable")
        edge_order = target_order[np.argsort(edge_depths[target_order], kind="stable")]
        for edges in np.split(edge_order, np.cumsum(np.bincount(edge_depths)))[1:-1]:
            edge_targets = targets[edges]
            run_starts = np.flatnonzero(np.diff(edge_targets, prepend=-1))
            path_weights = sums.take(sources[edges], 0) * weights.take(
                self._pieces[edges], 0
            )
            sums[edge_targets[run_starts]] = np.add.reduceat(path_weights, run_starts)
        return sums


def _build_lattices(
    trie: PieceTrie, words: pa.Array
) -> Iterator[tuple[np.ndarray, _Lattice]]:
    """Yield (word index per span, lattice) pairs. Lattice size is bounded for any word length."""
    data, offsets = to_flat_bytes(words)
    n_spans = -(-np.diff(offsets) // SPAN_BYTES)
    word_ids = np.repeat(np.arange(len(words)), n_spans)
    index_in_word = np.arange(len(word_ids)) - (np.cumsum(n_spans) - n_spans)[word_ids]
    spans = from_flat_bytes(
        data, np.append(offsets[word_ids] + SPAN_BYTES * index_in_word, len(data))
    )
    for chunk in iter_chunks(spans, _LATTICE_BYTES):
        yield word_ids[chunk], _Lattice(trie, spans[chunk])
