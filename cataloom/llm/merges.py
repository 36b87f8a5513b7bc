"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap candidate can thus
be verified pair by pair, and only words with an invalid pair fall back to step-by-step merging.

Token ids are assigned in creation order: the 256 bytes, then one per merge. An encoding is an array
with one entry per byte, holding the id of the token that starts there, or `NO_TOKEN`.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from cataloom.llm.vocabulary import PieceTrie

NO_TOKEN = -1

_N_BYTES = 256
_NO_MERGE_RANK = 1 << 30
# Vectorized merging is quadratic in word length, so longer words use a heap instead.
_SHORT_WORD_LENGTH = 64


class MergeTable:
    """The BPE merge rules of a vocabulary, in priority order."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        token_ids = {bytes([byte]): byte for byte in range(_N_BYTES)}
        children = [(byte, byte) for byte in range(_N_BYTES)]
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError("each merge must make a new token of two earlier ones")
            token_ids[left + right] = len(children)
            children.append((token_ids[left], token_ids[right]))
        self.pieces = list(token_ids)
        self._left, self._right = np.array(children).T.copy()
        self._pairs = pd.Index((self._left << 32 | self._right)[_N_BYTES:])
        is_reachable = self._encodes_to_itself()
        self._trie = PieceTrie(
            {piece: token for piece, token in token_ids.items() if is_reachable[token]}
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode the non-empty words delimited by `offsets` in the byte array `data`."""
        lengths = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        tokens = self.propose(data, offsets)

        starts = np.flatnonzero(tokens != NO_TOKEN)
        intra_word_pairs = np.flatnonzero(word_ids[starts[:-1]] == word_ids[starts[1:]])
        left_starts = starts[intra_word_pairs]
        right_starts = starts[intra_word_pairs + 1]
        is_invalid = np.zeros(len(lengths), bool)
        is_invalid[
            word_ids[
                left_starts[~self.compatible(tokens[left_starts], tokens[right_starts])]
            ]
        ] = True

        short_positions = np.flatnonzero(
            (is_invalid & (lengths <= _SHORT_WORD_LENGTH))[word_ids]
        )
        tokens[short_positions] = self._merge_side_by_side(
            data[short_positions], word_ids[short_positions]
        )
        for word_id in np.flatnonzero(is_invalid & (lengths > _SHORT_WORD_LENGTH)):
            span = slice(offsets[word_id], offsets[word_id + 1])
            tokens[span] = self._merge_with_heap(data[span].tolist())
        return tokens

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a candidate encoding for each word by greedy longest-match tokenization."""
        tokens = np.full(len(data), NO_TOKEN)
        starts, limits = offsets[:-1], offsets[1:]
        while len(starts):
            ends = starts.copy()
            for length, matched, pieces in self._trie.matches(data, starts, limits):
                tokens[starts[matched]] = pieces
                ends[matched] = starts[matched] + length
            unfinished = np.flatnonzero(ends < limits)
            starts = ends[unfinished]
            limits = limits[unfinished]
            # Candidates are verified later, so split long remainders and match both halves at once.
            long_spans = np.flatnonzero(limits - starts > _SHORT_WORD_LENGTH)
            midpoints = (starts[long_spans] + limits[long_spans]) // 2
            starts = np.append(starts, midpoints)
            limits = np.append(limits, limits[long_spans])
            limits[long_spans] = midpoints
        return tokens

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check for each token pair that no merge ranked before `rank_limit` crosses its boundary.

        The merges that built both tokens are undone in reverse order. A pair is incompatible if, at
        any step, the pieces adjacent to the boundary could have merged with each other before
        either was merged within its own token.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._merged(left, right) < rank_limit
            is_compatible[pairs[crosses_boundary]] = False
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= _N_BYTES)
            )
            pairs = pairs[pending]
            left = left[pending]
            right = right[pending]
            left_is_later = left > right
            # Equal merges apply left to right, so the boundary merge wins a tie with the right one.
            rank_limit = np.where(left_is_later, left, right + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def _encodes_to_itself(self) -> np.ndarray:
        """Return a mask of tokens that are the encoding of their own bytes. No others can occur."""
        is_reachable = self.compatible(
            self._left, self._right, np.arange(len(self.pieces))
        )
        while (
            invalidated := is_reachable
            & ~(is_reachable[self._left] & is_reachable[self._right])
        ).any():
            is_reachable &= ~invalidated
        return is_reachable

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merge_indices = self._pairs.get_indexer(left << 32 | right)
        return np.where(merge_indices < 0, _NO_MERGE_RANK, merge_indices + _N_BYTES)

    def _merge_side_by_side(self, data: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply the leftmost highest-priority merge in all words at once, until none remain."""
        tokens = data.astype(np.int64)
        active = np.arange(len(tokens))
        while len(active):
            word_starts = np.flatnonzero(np.diff(word_ids[active], prepend=-1))
            candidates = np.append(
                self._merged(tokens[active[:-1]], tokens[active[1:]]), _NO_MERGE_RANK
            )
            candidates[word_starts - 1] = _NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                candidates << 32 | np.arange(len(active)), word_starts
            )
            has_merge = best_merges >> 32 != _NO_MERGE_RANK
            positions = best_merges[has_merge] & 0xFFFFFFFF
            tokens[active[positions]], tokens[active[positions + 1]] = (
                candidates[positions],
                NO_TOKEN,
            )
            is_active = np.repeat(has_merge, np.diff(word_starts, append=len(active)))
            is_active[positions + 1] = False
            active = active[is_active]
        return tokens

    def _merge_with_heap(self, tokens: list[int]) -> list[int]:
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap: list[int] = []

        def get_merged_token(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            return self._merged_by_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if merged := get_merged_token(pos):
                heapq.heappush(heap, merged << 32 | pos)

        for pos in range(end):
            push_candidate(pos)
        while heap:
            merged, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_merged_token(pos) == merged:
                tokens[pos], tokens[next_pos[pos]] = merged, NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens

    @cached_property
    def _merged_by_pair(self) -> dict[int, int]:
        return {
            pair: token for token, pair in enumerate(self._pairs.tolist(), _N_BYTES)
        }
