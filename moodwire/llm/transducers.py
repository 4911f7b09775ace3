"""Deterministic weighted finite-state transducers whose weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on an input symbol: the next state, the output symbol and the weight."""

    state: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table with exactly one arc at ``arcs[state][symbol]``. State 0 is the start state."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def explore(
        cls,
        n_symbols: int,
        start: Hashable,
        transition_fn: Callable[[Hashable, int], Arc],
    ) -> Transducer:
        """Build the transition table for all states reachable from ``start``."""
        states, state_ids, rows = [start], {start: 0}, []
        for state in states:
            arcs = [transition_fn(state, symbol) for symbol in range(n_symbols)]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            rows.append(
                tuple(
                    Arc(state_ids[arc.state], int(arc.output), arc.weight)
                    for arc in arcs
                )
            )
        return cls(tuple(rows))

    def compose(self, other: Transducer) -> Transducer:
        """Return a single transducer equivalent to feeding this one's output into ``other``."""

        def compose_arcs(states: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.explore(len(self.arcs[0]), (0, 0), compose_arcs)

    def path(self, symbols: Iterable[int]) -> Iterator[Arc]:
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
