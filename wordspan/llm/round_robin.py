"""Deficit round-robin scheduling (Shreedhar and Varghese, 1996) over token queues, with one round per window.

Each queue is credited with a share of the window's remaining capacity, weighted among the queues not yet served in
that round. It emits the integer part of that credit and carries the fraction over as its deficit. This keeps windows
full, prevents queues from drifting from their shares, and redistributes an empty queue's share proportionally.

The deficits before any window depend only on the queue lengths and weights. A task can therefore start at any window
and produce the same schedule as if it had run all earlier rounds. Token counts and deficits use integer arithmetic.
"""

import math
from collections.abc import Hashable, Iterator, Mapping
from fractions import Fraction
from typing import NamedTuple


class TokenQueue(NamedTuple):
    """A queue of length ``tokens`` that receives ``part / whole`` of the remaining window capacity."""

    name: Hashable
    tokens: int
    part: int
    whole: int


class RoundRobinScheduler:
    """Schedules tokens from queues of the given lengths into windows. ``queues`` is in service order."""

    def __init__(
        self,
        window: int,
        tokens: Mapping[Hashable, int],
        weights: Mapping[Hashable, int],
    ):
        # Serve queues in the order they are exhausted, so the last queue can always fill the window.
        names = sorted(
            tokens,
            key=lambda name: (
                Fraction(tokens[name], weights[name]) if weights[name] else math.inf
            ),
        )
        self.window = window
        self.queues = []
        for queue_index, name in enumerate(names):
            remaining_weight = sum(
                weights[queue_name] for queue_name in names[queue_index:]
            )
            self.queues.append(
                TokenQueue(
                    name,
                    tokens[name],
                    *((weights[name], remaining_weight) if remaining_weight else (1, 1))
                )
            )

    def state_before(self, window_index: int) -> tuple[list[int], list[int]]:
        """Return emitted token counts and deficits (in ``1 / whole`` tokens) before a window, in service order."""
        emitted = []
        deficits = []
        capacity = window_index * self.window
        for queue in self.queues:
            credit, deficit = divmod(capacity * queue.part, queue.whole)
            emitted.append(min(credit, queue.tokens))
            deficits.append(deficit)
            capacity -= emitted[-1]
        return emitted, deficits

    def rounds(self, first_window: int) -> Iterator[list[int]]:
        """Yield the token count per queue, in service order, for each window starting at ``first_window``."""
        emitted, deficits = self.state_before(first_window)
        while True:
            allocations, capacity = [], self.window
            for queue_index, (_, tokens, weight, remaining_weight) in enumerate(
                self.queues
            ):
                credit, deficits[queue_index] = divmod(
                    deficits[queue_index] + capacity * weight, remaining_weight
                )
                count = min(credit, tokens - emitted[queue_index])
                allocations.append(count)
                emitted[queue_index] += count
                capacity -= count
            if capacity == self.window:
                return
            yield allocations

    def window_of(self, queue_index: int, position: int) -> int:
        """Return the index of the window containing the token at ``position`` in the given queue."""
        # Compute the cumulative capacity this queue needs to emit the token, then work back through earlier queues.
        capacity = -(
            -(position + 1)
            * self.queues[queue_index].whole
            // self.queues[queue_index].part
        )
        for _, tokens, weight, remaining_weight in reversed(self.queues[:queue_index]):
            capacity_if_active = (
                (capacity - 1) * remaining_weight // (remaining_weight - weight) + 1
                if weight < remaining_weight
                else math.inf
            )
            capacity = min(capacity_if_active, capacity + tokens)
        return (capacity - 1) // self.window
