"""Minimum-cost repair of role sequences, using dynamic programming over a state machine.

The state is the role of the last output turn. Each input turn is either merged into that turn or
starts a new one, and may be relabelled or preceded by inserted empty turns where necessary.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START = ""

# An optional system turn, followed by alternating user and assistant turns.
ALTERNATING_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


class TurnEdit(NamedTuple):
    """The edit for one input turn: its output ``role`` and any empty turns ``inserted`` before it."""

    cost: float
    role: str
    merged: bool
    relabelled: bool
    inserted: tuple[str, ...]


class RepairPlan(NamedTuple):
    """One edit per input turn, plus the empty turns appended to reach a final state."""

    cost: float
    moves: list[TurnEdit]
    closing: tuple[str, ...]


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions (``follows``), valid final roles and the cost of each edit.

    Assigning a role to a turn with a missing or unknown role costs only ``guess``.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    final: Sequence[str] = ("assistant",)
    merge: float = 2
    insert: float = 4
    relabel: float = 5
    guess: float = 1

    @cached_property
    def states(self) -> list[str]:
        """The start state and all roles, in tie-breaking order."""
        return list(self.follows)

    def repair(
        self,
        roles: Sequence[str | None],
        start_state: str = START,
        end_state: str | None = None,
    ) -> RepairPlan:
        """Find the minimum-cost edits from ``start_state`` to ``end_state`` (default: any final)."""
        costs, backpointers = self._forward(roles, start_state)
        closing = ()
        if end_state is None:
            end_state = self._best_ending(costs)
            closing = self._closings[end_state]
        edits, state = [], end_state
        for pointers in reversed(backpointers):
            state, edit = pointers[state]
            edits.append(edit)
        return RepairPlan(
            costs[end_state] + self.insert * len(closing), edits[::-1], closing
        )

    def crossing_costs(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the matrix of minimum repair costs for ``roles``, by start state and end state."""
        costs_by_start = (
            self._forward(roles, start_state)[0] for start_state in self.states
        )
        return [
            [costs.get(state, math.inf) for state in self.states]
            for costs in costs_by_start
        ]

    def junctions(
        self, cost_matrices: Sequence[Sequence[Sequence[float]]]
    ) -> list[str]:
        """Return the state after each conversation chunk on the globally optimal repair path."""
        states, backpointers = range(len(self.states)), []
        costs = [0 if state == START else math.inf for state in self.states]
        for matrix in cost_matrices:
            costs, pointers = zip(
                *(min((costs[s] + matrix[s][t], s) for s in states) for t in states),
                strict=True,
            )
            backpointers.append(pointers)
        path = [
            self.states.index(
                self._best_ending(dict(zip(self.states, costs, strict=True)))
            )
        ]
        for pointers in backpointers[:0:-1]:
            path.append(pointers[path[-1]])
        return [self.states[state] for state in reversed(path)]

    def _best_ending(self, costs: Mapping[str, float]) -> str:
        closings = self._closings
        candidates = (state for state in costs if state in closings)
        return min(
            candidates,
            key=lambda state: costs[state] + self.insert * len(closings[state]),
        )

    def _forward(
        self, roles: Sequence[str | None], start_state: str
    ) -> tuple[dict, list[dict]]:
        """Run the Viterbi forward pass, returning end-state costs and per-turn backpointers."""
        costs, backpointers = {start_state: 0}, []
        for role in roles:
            edits_by_state = self._moves.get(role) or self._moves[None]
            next_costs, pointers = {}, {}
            for state, cost in costs.items():
                for edit in edits_by_state[state]:
                    if cost + edit.cost < next_costs.get(edit.role, math.inf):
                        next_costs[edit.role], pointers[edit.role] = cost + edit.cost, (
                            state,
                            edit,
                        )
            costs = next_costs
            backpointers.append(pointers)
        return costs, backpointers

    @cached_property
    def _routes(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """The shortest path of new turns from each state to each role, by breadth-first search."""
        paths_by_state = {state: {} for state in self.states}
        for state, paths in paths_by_state.items():
            queue = deque((role,) for role in self.follows[state])
            while queue:
                path = queue.popleft()
                if paths.setdefault(path[-1], path) is path:
                    queue.extend((*path, role) for role in self.follows[path[-1]])
        return paths_by_state

    @cached_property
    def _closings(self) -> dict[str, tuple[str, ...]]:
        closings = dict.fromkeys(self.final, ())
        for state, paths in self._routes.items():
            if paths_to_final := [paths[role] for role in self.final if role in paths]:
                closings.setdefault(state, min(paths_to_final, key=len))
        return closings

    @cached_property
    def _moves(self) -> dict[str | None, dict[str, list[TurnEdit]]]:
        roles = [None, *(state for state in self.states if state != START)]
        return {
            role: {state: self._options(role, state) for state in self.states}
            for role in roles
        }

    def _options(self, input_role: str | None, state: str) -> list[TurnEdit]:
        def build_edit(role: str, merged: bool, inserted: tuple[str, ...]) -> TurnEdit:
            relabel_cost = (
                0
                if role == input_role
                else self.guess if input_role is None else self.relabel
            )
            cost = relabel_cost + self.merge * merged + self.insert * len(inserted)
            return TurnEdit(cost, role, merged, role != input_role, inserted)

        new_turn_edits = [
            build_edit(role, False, path[:-1])
            for role, path in self._routes[state].items()
        ]
        return (
            new_turn_edits
            if state == START
            else [*new_turn_edits, build_edit(state, True, ())]
        )
