"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is the correct BPE output if and only if each token is the encoding of its own text and each
adjacent pair is the encoding of its concatenated text (Berglund and van der Merwe 2023). A cheap candidate
tokenization can therefore be verified without applying any merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

import numpy as np

_MISSING = np.iinfo(np.int64).max


class _PairMap:
    """A mapping keyed by pairs of 32-bit integers, with vectorized lookups."""

    def __init__(self, pairs: np.ndarray, values: np.ndarray):
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], _MISSING)
        self._values = np.append(values[order], _MISSING)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 32 | second
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._values[indices], _MISSING)


class MergeTable:
    """BPE merge rules for a vocabulary. Words are passed as a flat array of single-character token ids plus boundary offsets."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        table = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
            np.int64,
        )
        pairs = table[:, :2]
        merged_ids = table[:, 2]
        ranks = np.arange(len(table))
        self._products = merged_ids.tolist()
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right) in enumerate(pairs.tolist())
        }
        self._pair_ranks = _PairMap(pairs, ranks)
        self._rank, self._left, self._right = np.full(
            (3, max(vocabulary.values()) + 1), -1
        )
        self._rank[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            pairs[:, 0],
            pairs[:, 1],
        )
        if (self._rank[merged_ids] != ranks).any() or (
            self._rank[pairs].max(axis=1) >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge, listed after the merges of its parts"
            )
        self._build_trie(table[self._compatible(pairs[:, 0], pairs[:, 1], ranks)])

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words, returning the tokens in order and each token's word index."""
        tokens, word_indices = self.propose(symbols, offsets)
        failed_words = self.failing_words(tokens, word_indices)
        reencoded = [
            self.merge(symbols[offsets[i] : offsets[i + 1]].tolist())
            for i in failed_words.tolist()
        ]
        is_verified = ~np.isin(word_indices, failed_words, kind="table")
        tokens = np.append(
            tokens[is_verified], np.fromiter(chain.from_iterable(reencoded), np.int64)
        )
        word_indices = np.append(
            word_indices[is_verified],
            np.repeat(failed_words, np.fromiter(map(len, reencoded), np.int64)),
        )
        order = np.argsort(word_indices, kind="stable")
        return tokens[order], word_indices[order]

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize left to right by greedy longest match, returning the tokens and their word indices."""
        word_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        word_ends = offsets[1:][word_indices]
        longest_tokens = symbols.copy()
        ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = symbols
        length = 1
        while len(starts):
            within_word = starts + length < word_ends[starts]
            starts = starts[within_word]
            nodes = self._children.get(nodes[within_word], symbols[starts + length])
            starts = starts[nodes != _MISSING]
            nodes = nodes[nodes != _MISSING]
            length = length + 1
            is_token = self._node_tokens[nodes] >= 0
            longest_tokens[starts[is_token]] = self._node_tokens[nodes[is_token]]
            ends[starts[is_token]] = starts[is_token] + length

        is_selected = np.zeros(len(symbols), bool)
        starts = offsets[:-1][np.diff(offsets) > 0]
        while len(starts):
            is_selected[starts] = True
            starts = ends[starts[ends[starts] < word_ends[starts]]]
        return longest_tokens[is_selected], word_indices[is_selected]

    def failing_words(self, tokens: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain incompatible adjacent tokens."""
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        compatible = self._compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), _MISSING),
        )
        return np.flatnonzero(np.bincount(word_indices[pair_starts[~compatible]]))

    def merge(self, tokens: list[int | None]) -> list[int]:
        """Encode one word with exact BPE: repeatedly apply the lowest-rank merge at its leftmost position."""
        get_rank = self._rank_of_pair.get
        queue = [
            (rank, index)
            for index, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        ]
        heapq.heapify(queue)
        # The trailing None is a sentinel for both ends: after the last token and, at index -1, before the first.
        tokens = [*tokens, None]
        prev_index = list(range(-1, len(tokens)))
        next_index = list(range(1, len(tokens) + 1))
        while queue:
            rank, index = heapq.heappop(queue)
            right_index = next_index[index]
            if get_rank((tokens[index], tokens[right_index])) != rank:
                continue
            tokens[index], tokens[right_index] = self._products[rank], None
            next_index[index], prev_index[next_index[right_index]] = (
                next_index[right_index],
                index,
            )
            for left, right in ((prev_index[index], index), (index, next_index[index])):
                if (rank := get_rank((tokens[left], tokens[right]))) is not None:
                    heapq.heappush(queue, (rank, left))
        return [token for token in tokens if token is not None]

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge with a rank below `rank_limit` would cross its boundary.

        Undoes the merges that built the tokens in reverse order. At each step, the two subtokens at the boundary
        must not have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        result = np.ones(len(left), bool)
        indices = np.arange(len(left))
        while len(indices):
            crosses_boundary = self._pair_ranks.get(left, right) < rank_limit
            result[indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            indices = indices[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._rank[left] > self._rank[right]
            rank_limit = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return result

    def _build_trie(self, valid_merges: np.ndarray) -> None:
        """Build a trie of the tokens reachable by merging. A single character's node id is its token id."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._rank < 0).tolist()
        }
        children: dict[tuple[int, int], int] = {}
        token_by_node: dict[int, int] = {}
        for left, right, merged_id in valid_merges.tolist():
            if left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[merged_id] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    node = children.setdefault(
                        (node, symbol), len(self._rank) + len(children)
                    )
                token_by_node[node] = merged_id
        edges = np.array(list(children), np.int64).reshape(-1, 2)
        self._children = _PairMap(edges, np.fromiter(children.values(), np.int64))
        self._node_tokens = np.full(len(self._rank) + len(children), -1)
        self._node_tokens[list(token_by_node)] = list(token_by_node.values())
