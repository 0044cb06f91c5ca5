"""Find the minimum-cost edits that give a conversation a valid role order, using depth-first branch-and-bound.

A valid conversation is either empty, or an optional system turn followed by one or more user/assistant pairs. This is
modelled as a state machine over `STATES`. A *step* covers one or more consecutive rows and lists the *transitions*
available from each state. An *audit* is an edit script made of K(eep), R(erole), D(elete) and I(nsert) operations.

An insertion is part of the next row's transition, so the audits of the transitions from any state are prefix-free.
Full audits therefore sort transition by transition, and a chunk of rows can be replaced by its optimal transitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)
STATES = (EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
# A conversation's outline encodes each row as its role's initial plus one of these flags, and ends with `END_MARKER`.
SOUND, TRUNCATED, USELESS = ".", "~", "x"
END_MARKER = "$$"
# Search time is quadratic in the depth, so longer outlines are searched in chunks.
MAX_DEPTH = 12


class EditCosts(NamedTuple):
    """The cost of each edit operation and the penalty for keeping a truncated row. All must be positive."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transition(NamedTuple):
    """A path through a step: its edit script, cost and resulting `state`."""

    audit: str
    cost: int
    state: int


# Transitions indexed by source state and sorted by audit.
Step = tuple[tuple[Transition, ...], ...]


def build_steps(outline: str, costs: EditCosts) -> list[Step]:
    """Build one step for each two-character code in an outline."""
    return [
        _build_row_step(outline[i : i + 2], costs) for i in range(0, len(outline), 2)
    ]


def find_min_cost_path(
    steps: Sequence[Step], entry: int = EMPTY, goal: int = CLOSED
) -> Transition:
    """Return the minimum-cost path from `entry` to a reachable `goal`, breaking ties by the smallest audit."""
    return branch_and_bound(_compact_steps(steps), entry, goal)


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose `steps` into one step with the optimal transition between each pair of connected states."""
    return _merge_steps(_compact_steps(steps))


def branch_and_bound(steps: Sequence[Step], entry: int, goal: int) -> Transition:
    """Search depth-first until no remaining prefix can improve on the incumbent.

    A prefix is pruned if its lower bound (its cost plus the cheapest transition of each later step) cannot beat the
    incumbent, or if a better prefix reached the same state at the same depth, since both have the same continuations.
    """
    min_costs = [
        min(transition.cost for transitions in step for transition in transitions)
        for step in steps
    ]
    suffix_bounds = list(accumulate(reversed(min_costs), initial=0))[::-1]
    incumbent = unreached = (math.inf, "")
    best_prefixes: list[dict[int, tuple]] = [{} for _ in suffix_bounds]
    stack = [(0, entry, 0, "")]
    while stack:
        depth, state, cost, audit = stack.pop()
        if (cost + suffix_bounds[depth], audit) >= incumbent or (
            cost,
            audit,
        ) >= best_prefixes[depth].get(state, unreached):
            continue
        best_prefixes[depth][state] = cost, audit
        if depth < len(steps):
            for transition in reversed(steps[depth][state]):
                stack.append(
                    (
                        depth + 1,
                        transition.state,
                        cost + transition.cost,
                        audit + transition.audit,
                    )
                )
        elif state == goal:
            incumbent = cost, audit
    return Transition(incumbent[1], incumbent[0], goal)


def apply_edits(
    audit: str, outline: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Apply an audit and return each turn's source row index (None if inserted) and new role (None if unchanged)."""
    turns, row = [], 0
    for edit in audit:
        role, next_state = _next_role_and_state(state)
        if edit != "D":
            turns.append((None if edit == "I" else row, None if edit == "K" else role))
            state = (
                AFTER_SYSTEM if edit == "K" and outline[2 * row] == "s" else next_state
            )
        row += edit != "I"
    return turns


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


@lru_cache(maxsize=1 << 10)
def _build_row_step(row: str, costs: EditCosts) -> Step:
    if row == END_MARKER:
        missing_turns = {EMPTY: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
        return tuple(
            (
                Transition(
                    "I" * missing_turns[state],
                    costs.insert * missing_turns[state],
                    CLOSED,
                ),
            )
            for state in STATES
        )
    role_initial, flag = row
    penalty = costs.truncated if flag == TRUNCATED else 0

    def keep_or_rerole(state: int) -> Transition:
        role, next_state = _next_role_and_state(state)
        return (
            Transition("K", penalty, next_state)
            if role_initial == role[0]
            else Transition("R", penalty + costs.rerole, next_state)
        )

    def build_transitions(state: int) -> tuple[Transition, ...]:
        transitions = [Transition("D", costs.delete, state)]
        if flag != USELESS:
            after_insert = keep_or_rerole(_next_role_and_state(state)[1])
            transitions += [
                keep_or_rerole(state),
                Transition(
                    f"I{after_insert.audit}",
                    costs.insert + after_insert.cost,
                    after_insert.state,
                ),
            ]
            if state == EMPTY and role_initial == "s":
                transitions.append(Transition("K", penalty, AFTER_SYSTEM))
        return tuple(sorted(transitions))

    return tuple(map(build_transitions, STATES))


def _compact_steps(steps: Sequence[Step]) -> tuple[Step, ...]:
    steps = tuple(steps)
    while len(steps) > MAX_DEPTH:
        steps = tuple(
            _merge_steps(steps[i : i + MAX_DEPTH])
            for i in range(0, len(steps), MAX_DEPTH)
        )
    return steps


@lru_cache(maxsize=1 << 12)
def _merge_steps(steps: tuple[Step, ...]) -> Step:
    def find_best_transitions(entry: int) -> tuple[Transition, ...]:
        reachable = {entry}
        for step in steps:
            reachable = {
                transition.state for state in reachable for transition in step[state]
            }
        return tuple(sorted(branch_and_bound(steps, entry, goal) for goal in reachable))

    return tuple(map(find_best_transitions, STATES))
