"""Loaders for public tokenizer vocabularies, and a trie for vectorized token matching.

Vocabulary files are read on the driver, and the lookup tables are serialized with the tasks.
"""

import base64
import itertools
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd


def resolve_vocabulary_path(path: str) -> Path:
    """Return `path` as a Path, resolving a bare file name against `$TOKENIZER_DIR`."""
    return (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken file into a mapping from piece to rank."""
    lines = map(bytes.split, resolve_vocabulary_path(path).read_bytes().splitlines())
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


class PieceTrie:
    """Trie mapping byte strings to ids. Edges share one hash table keyed by `node << 8 | byte`."""

    def __init__(self, pieces: Mapping[bytes, int]) -> None:
        nodes, edges = {b"": 0}, [-1]
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(edges)
                    edges.append(nodes[piece[: end - 1]] << 8 | piece[end - 1])
        self._edges = pd.Index(edges)
        self._pieces = np.array([pieces.get(prefix, -1) for prefix in nodes], np.int32)
        self.lengths = np.bincount(list(pieces.values()), list(map(len, pieces)))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find all pieces that begin at one of `starts` and end within its limit, shortest first.

        Yields a length, the indices into `starts` with a match of that length, and the piece ids.
        """
        max_lengths = limits - starts
        active = np.flatnonzero(max_lengths > 0)
        nodes = np.zeros(len(active), np.int64)
        for length in itertools.count(1):
            if not len(active):
                return
            nodes = self._edges.get_indexer(
                nodes << 8 | data[starts[active] + (length - 1)]
            )
            piece_ids = self._pieces[nodes]
            matched = np.flatnonzero((nodes >= 0) & (piece_ids >= 0))
            yield length, active[matched], piece_ids[matched]
            still_active = np.flatnonzero((nodes >= 0) & (max_lengths[active] > length))
            active = active[still_active]
            nodes = nodes[still_active]
