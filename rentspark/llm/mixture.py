"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) over token queues.

Each round has a fixed capacity. Queues are served in turn: each is credited with its weighted share of the remaining
capacity, sends the integer part of its credit, and carries the fraction into the next round as its deficit. The last
queue takes all remaining capacity, so every round is full, and each queue deviates from its share by fewer tokens than
there are queues. When a queue is exhausted, its share is redistributed among the later queues.

The state before any round can be computed from the cumulative capacity. Tasks can therefore resume the schedule at any
round, with exactly the deficits that simulating all earlier rounds would produce.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A schedule for queues with the given total `tokens` and `weights`.

    Weights must be positive and sum to less than 2 ** 31. Queues must be listed in the order they are exhausted.
    """

    tokens: Sequence[int]
    weights: Sequence[int]
    round_tokens: int

    @property
    def rounds(self) -> int:
        """The number of rounds needed to drain all queues. Only the last round may be partial."""
        return -(-sum(self.tokens) // self.round_tokens)

    def sent_before(
        self, queue: int, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts sent before each of `rounds`, by `queue` and by all preceding queues combined."""
        capacity = np.minimum(rounds * self.round_tokens, sum(self.tokens))
        preceding = sent = np.zeros_like(capacity)
        remaining_weight = sum(self.weights)
        remaining_tokens = sum(self.tokens)
        for tokens, weight in zip(self.tokens[: queue + 1], self.weights):
            preceding = preceding + sent
            capacity = capacity - sent
            remaining_tokens = remaining_tokens - tokens
            # Full weight cycles leave no deficit. The fractional credit for the remainder carries over.
            cycles, remainder = np.divmod(capacity, remaining_weight)
            credit = cycles * weight + remainder * weight // remaining_weight
            sent = np.minimum(np.maximum(credit, capacity - remaining_tokens), tokens)
            remaining_weight -= weight
        return sent, preceding

    def turns(self, queue: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the queue offset and output offset of each turn that sends the queue's tokens in [start, end)."""
        first_round, last_round = self._rounds_of(queue, np.array([start, end - 1]))
        if last_round - first_round <= end - start:
            rounds = np.arange(first_round, last_round + 1)
        else:
            # A low-weight queue skips most rounds, so looking up each token is cheaper than evaluating every round.
            rounds = np.unique(self._rounds_of(queue, np.arange(start, end)))
        (sent, preceding), (sent_after, preceding_after) = self.sent_before(
            queue, rounds
        ), self.sent_before(queue, rounds + 1)
        is_active = sent_after > sent
        return (
            sent[is_active],
            (rounds * self.round_tokens + preceding_after - preceding)[is_active],
        )

    def _rounds_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Find the round that sends the token at each queue position, using binary search."""
        rounds = np.zeros_like(positions)
        for bit in reversed(range(self.rounds.bit_length())):
            rounds += (self.sent_before(queue, rounds + (1 << bit))[0] <= positions) * (
                1 << bit
            )
        return rounds
