"""Vectorised byte-pair encoding: tokenize greedily, validate, and run full BPE only on the words that fail.

A token sequence is the encoding of its word if and only if every adjacent pair, encoded on its own, yields that pair
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap candidate can thus be validated pairwise.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from rentspark.llm import arrays

# Maximum number of symbols per word in one vectorised operation. This bounds the number of array passes.
_MAX_VECTORISED_SYMBOLS = 48
_NO_TOKEN = -1


class Merges:
    """A tokenizer's merge rules, given as (left, right, result) rows of token ids in rank order."""

    def __init__(self, merges: np.ndarray, vocab_size: int):
        left, right, self._results = merges.T
        self._id_count = vocab_size
        self._never = len(merges)
        self._pairs = pd.Index(left * vocab_size + right)
        # Each token's merge rank and its left and right children. Base symbols have rank -1, before all merges.
        self._born, self._left, self._right = np.full((3, vocab_size), -1)
        self._born[self._results] = np.arange(len(merges))
        self._left[self._results], self._right[self._results] = left, right
        self._edges, self._node_tokens = _build_trie(
            self._spellings(merges), vocab_size
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as base symbol ids, and return their tokens and word offsets."""
        tokens = self.propose(symbols, offsets)
        failed = self.failing_words(tokens, offsets)
        starts = offsets[failed]
        lengths = np.diff(offsets)[failed]
        tokens[arrays.concat_ranges(starts, lengths)] = _NO_TOKEN
        is_short = lengths <= _MAX_VECTORISED_SYMBOLS
        self._merge_short_words(symbols, starts[is_short], lengths[is_short], tokens)
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            tokens[start : start + length] = self._merge_long_word(
                symbols[start : start + length]
            )
        has_token = tokens != _NO_TOKEN
        return tokens[has_token], arrays.lengths_to_offsets(has_token)[offsets]

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match, left to right. Each token is stored at the index of its first symbol."""
        chunk_counts = -(-np.diff(offsets) // _MAX_VECTORISED_SYMBOLS)
        starts = offsets[:-1].repeat(
            chunk_counts
        ) + _MAX_VECTORISED_SYMBOLS * arrays.concat_ranges(0, chunk_counts)
        ends = np.append(starts[1:], len(symbols))
        tokens = np.full(len(symbols), _NO_TOKEN)
        while len(starts):
            tokens[starts], match_ends = self._longest_matches(symbols, starts, ends)
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return tokens

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of the words whose proposed tokens differ from their BPE encoding."""
        positions = np.flatnonzero(tokens != _NO_TOKEN)
        word_ids = arrays.parent_indices(offsets)[positions]
        tokens = tokens[positions]
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = word_ids[
            pairs[
                ~self._compatible(
                    tokens[pairs], tokens[pairs + 1], np.full(len(pairs), self._never)
                )
            ]
        ]
        return failed[arrays.run_starts(failed)]

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, self._id_count): rank for rank, pair in enumerate(self._pairs)
        }

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            (left * self._id_count + right).ravel()
        ).reshape(left.shape)
        return np.where(ranks < 0, self._never, ranks)

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below `rank_limit` crosses the boundary between two tokens as they are built.

        Merges are undone in reverse order: the later token is replaced by its child at the boundary, until only base
        symbols remain.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            compatible[pending[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            split_left = left_rank > right_rank
            # Ties go to the leftmost merge, so a merge across the boundary precedes the same merge in the right token.
            rank_limit = np.where(split_left, left_rank, right_rank + 1)[active]
            left = np.where(split_left, self._right[left], left)[active]
            right = np.where(split_left, right, self._left[right])[active]
            pending = pending[active]
        return compatible

    def _spellings(self, merges: np.ndarray) -> dict[int, tuple[int, ...]]:
        """Map each token to its symbols, if they encode back to that token. No other token is ever proposed."""
        ranks = np.arange(len(merges))
        children_precede = self._born[merges[:, :2]].max(axis=1, initial=-1) < ranks
        if not (children_precede & (self._born[self._results] == ranks)).all():
            raise ValueError(
                "each token must be made by one merge, from parts that are made earlier"
            )
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._born < 0).tolist()
        }
        for left, right, token in merges[
            self._compatible(merges[:, 0], merges[:, 1], ranks)
        ].tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        return token_symbols

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the longest matching token at each start position, and the end of each match."""
        tokens, match_ends = symbols[starts], starts + 1
        pending = np.flatnonzero(match_ends < ends)
        nodes = tokens[pending]
        positions = match_ends[pending]
        while len(pending):
            edges = self._edges.get_indexer(nodes * self._id_count + symbols[positions])
            positions += 1
            node_tokens = self._node_tokens[edges]
            matched = np.flatnonzero(node_tokens != _NO_TOKEN)
            tokens[pending[matched]], match_ends[pending[matched]] = (
                node_tokens[matched],
                positions[matched],
            )
            active = np.flatnonzero((edges >= 0) & (positions < ends[pending]))
            pending = pending[active]
            nodes = edges[active] + self._id_count
            positions = positions[active]
        return tokens, match_ends

    def _merge_short_words(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Run BPE in batches of equal length. After its lowest-ranked merge, a word moves to the next shorter batch."""
        max_length = lengths.max(initial=0)
        batch = np.empty((0, max_length), np.int64)
        batch_starts = starts[:0]
        for length in range(max_length, 1, -1):
            new_starts = starts[lengths == length]
            batch = np.concatenate(
                [batch, symbols[new_starts[:, None] + np.arange(length)]]
            )
            batch_starts = np.concatenate([batch_starts, new_starts])
            ranks = self._ranks(batch[:, :-1], batch[:, 1:])
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(batch)), positions]
            done = min_ranks == self._never
            out[batch_starts[done, None] + np.arange(length)] = batch[done]
            batch = batch[~done]
            batch_starts = batch_starts[~done]
            positions = positions[~done]
            min_ranks = min_ranks[~done]
            batch = np.where(
                np.arange(length - 1) < positions[:, None], batch[:, :-1], batch[:, 1:]
            )
            batch[np.arange(len(batch)), positions] = self._results[min_ranks]
        out[batch_starts] = batch.ravel()

    def _merge_long_word(self, symbols: np.ndarray) -> list[int]:
        """Run BPE on one word in O(n log n) time, using a heap over a doubly linked list."""
        tokens = [*symbols.tolist(), _NO_TOKEN]
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))

        def get_rank(pos: int) -> int:
            return self._rank_of_pair.get(
                (tokens[pos], tokens[min(next_pos[pos], end)]), self._never
            )

        heap = (
            self._ranks(symbols[:-1], symbols[1:]) * end + np.arange(end - 1)
        ).tolist()
        heapq.heapify(heap)
        while heap and heap[0] < self._never * end:
            rank, pos = divmod(heapq.heappop(heap), end)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._results[rank]), _NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (new_rank := get_rank(changed_pos)) < self._never:
                        heapq.heappush(heap, new_rank * end + changed_pos)
        return tokens[:end]


def _build_trie(
    token_symbols: dict[int, tuple[int, ...]], vocab_size: int
) -> tuple[pd.Index, np.ndarray]:
    """Build a trie and return its edge keys (node * vocab_size + symbol) and the token that each edge completes.

    A word's first symbol is its start node, and edge i leads to node vocab_size + i.
    """
    edges, token_by_node = {}, {}
    for token, (node, *suffix) in token_symbols.items():
        for symbol in suffix:
            node = vocab_size + edges.setdefault(node * vocab_size + symbol, len(edges))
        token_by_node[node] = token
    # The extra entry is a sentinel for index -1, which a failed edge lookup returns.
    tokens = [
        token_by_node.get(vocab_size + edge, _NO_TOKEN)
        for edge in range(len(edges) + 1)
    ]
    return pd.Index(list(edges)), np.array(tokens)
