"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol.

Symbols are integers starting at 0, state 0 is the initial state, and weights are summed along a path.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table where ``arcs[state][symbol]`` holds the next state, output symbol and weight."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def from_rule(
        cls,
        transition: Callable[[Hashable, int], Arc],
        initial_state: Hashable,
        n_symbols: int,
    ) -> Transducer:
        """Build a transducer by evaluating ``transition`` for every state reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            row = [transition(state, symbol) for symbol in range(n_symbols)]
            for next_state, _, _ in row:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                tuple(
                    (state_ids[next_state], int(out_symbol), weight)
                    for next_state, out_symbol, weight in row
                )
            )
        return cls(tuple(arcs))

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def compose_arcs(states: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, out_symbol, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), out_symbol, first_weight + second_weight

        return self.from_rule(compose_arcs, (0, 0), len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> tuple[list[int], list[float]]:
        """Return the output symbol and weight for each input symbol."""
        state, output, weights = 0, [], []
        for symbol in symbols:
            state, out_symbol, weight = self.arcs[state][symbol]
            output.append(out_symbol)
            weights.append(weight)
        return output, weights
