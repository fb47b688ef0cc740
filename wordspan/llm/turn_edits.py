"""Minimum-cost edits that make a conversation a valid chat: an optional system turn, then user/assistant pairs.

Each turn is represented by its role initial and a fault code. An audit string lists the edits by initial: Keep,
Rerole, Delete and Insert. A state is the initial of the last role emitted, or ``START`` or ``END``.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

from wordspan.llm.trails import Transition, find_min_cost_paths

START, END = "^", "$"
SOUND = "."
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"

# The cost of each edit, and the penalty for keeping a truncated turn.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

# The role expected next in each state. At the start, a system turn is also allowed.
_NEXT_ROLE = {START: "u", "s": "u", "u": "a", "a": "u"}
_STATES = "".join(_NEXT_ROLE)

# The number of turns that must be inserted to end a conversation from each state.
_MISSING_TURNS_AT_END = {START: 0, "s": 2, "u": 1, "a": 0}
_FINAL_TRANSITIONS = [
    Transition(state, END, EDIT_COSTS["I"] * count, b"I" * count)
    for state, count in _MISSING_TURNS_AT_END.items()
]


def cheapest_edits(
    initials: str, faults: str, entry: str = START, exit: str = END
) -> tuple[int, str]:
    """Return the cost and audit string of the minimum-cost edit sequence from state ``entry`` to state ``exit``."""
    steps = chain(
        map(_get_transitions, initials, faults),
        [_FINAL_TRANSITIONS] if exit == END else [],
    )
    cost, trail = find_min_cost_paths(entry, steps)[exit]
    return cost, bytes(trail).decode()


def compose_transitions(initials: str, faults: str) -> Iterator[Transition]:
    """Collapse a segment of turns into one minimum-cost transition per state pair, preserving audit sort order."""
    steps = list(map(_get_transitions, initials, faults))
    for entry in _STATES:
        paths = find_min_cost_paths(entry, steps)
        for rank, exit in enumerate(
            sorted(paths, key=lambda state: paths[state].trail)
        ):
            yield Transition(
                entry,
                exit,
                paths[exit].cost,
                bytes([rank * len(_STATES) + _STATES.index(exit)]),
            )


def find_boundary_states(segments: Iterable[Iterable[Transition]]) -> str:
    """Return the states before, between and after the segments in the best repair, given their composed transitions."""
    final_transitions = [
        transition._replace(symbols=b"") for transition in _FINAL_TRANSITIONS
    ]
    best_symbols = bytes(
        find_min_cost_paths(START, chain(segments, [final_transitions]))[END].trail
    )
    return (
        START
        + "".join(_STATES[symbol % len(_STATES)] for symbol in best_symbols[:-1])
        + END
    )


def _get_transitions(initial: str, fault: str) -> tuple[Transition, ...]:
    return _TRANSITIONS[initial if initial in "sua" else "?", fault]


def _generate_transitions(initial: str, fault: str) -> Iterator[Transition]:
    """Yield the edits for one turn. Repeated insertions, or one before a deletion, can always be deferred."""
    for state in _STATES:
        yield Transition(state, state, EDIT_COSTS["D"], b"D")
        if fault in (BLANK, DUPLICATE):
            continue
        penalty = TRUNCATION_COST * (fault == TRUNCATED)
        if state == START and initial == "s":
            yield Transition(state, "s", EDIT_COSTS["K"] + penalty, b"K")
        for insertion, expected_role in (
            ("", _NEXT_ROLE[state]),
            ("I", _NEXT_ROLE[_NEXT_ROLE[state]]),
        ):
            edits = insertion + ("K" if initial == expected_role else "R")
            yield Transition(
                state,
                expected_role,
                sum(map(EDIT_COSTS.get, edits)) + penalty,
                edits.encode(),
            )


_TRANSITIONS = {
    (initial, fault): tuple(_generate_transitions(initial, fault))
    for initial in "sua?"
    for fault in (SOUND, BLANK, DUPLICATE, TRUNCATED)
}
