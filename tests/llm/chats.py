"""Brute-force reference implementation of conversation repair."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

_VALID_CHAT_PATTERN = re.compile("(s?(ua)+)?")
_CHAT_PREFIX_PATTERN = re.compile("s?(ua)*u?")
_ROLES = ("assistant", "user")

# (edit cost, audit string of edit operations, repaired turns as (role, text) pairs)
RepairCandidate = tuple[int, str, tuple[tuple[str, str], ...]]


def detect_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\x0b\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in turns[:index],
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
    return faults


def find_best_repair(
    turns: list[tuple[str, str]], exhaustive: bool = False
) -> RepairCandidate:
    """Return the lowest-cost repair. Unless ``exhaustive``, prune each step to the best candidate per last role."""
    candidates = _expand_with_insertions([(0, "", ())])
    for turn, fault in zip(turns, detect_faults(turns)):
        candidates = _expand_with_insertions(
            edited
            for candidate in candidates
            for edited in _generate_edits(candidate, *turn, fault)
        )
        if not exhaustive:
            candidates = list(
                {
                    _get_role_initials(candidate)[-1:]: candidate
                    for candidate in sorted(candidates, reverse=True)
                }.values()
            )
    return min(
        candidate
        for candidate in candidates
        if _VALID_CHAT_PATTERN.fullmatch(_get_role_initials(candidate))
    )


def compute_expected_repairs(rows: Iterable[tuple]) -> dict[int | None, tuple]:
    """Return ``gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` for each conversation."""
    rows_by_conv, expected = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in rows_by_conv.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        cost, audit, repaired = find_best_repair(turns)
        expected[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(detect_faults(turns).count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in zip(turns, turns[1:])
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return expected


def _generate_edits(
    candidate: RepairCandidate, role: str, text: str, fault: str | None
) -> Iterator[RepairCandidate]:
    cost, audit, repaired = candidate
    yield cost + 3, audit + "D", repaired
    if fault not in ("blank", "duplicate"):
        cost += fault == "truncated"
        yield cost, audit + "K", (*repaired, (role, text))
        yield from (
            (cost + 2, audit + "R", (*repaired, (new_role, text)))
            for new_role in _ROLES
        )


def _expand_with_insertions(
    candidates: Iterable[RepairCandidate],
) -> list[RepairCandidate]:
    expanded = []
    for _ in range(3):
        candidates = [
            candidate
            for candidate in candidates
            if _CHAT_PREFIX_PATTERN.fullmatch(_get_role_initials(candidate))
        ]
        expanded += candidates
        candidates = [
            (cost + 2, audit + "I", (*repaired, (role, "")))
            for cost, audit, repaired in candidates
            for role in _ROLES
        ]
    return expanded


def _get_role_initials(candidate: RepairCandidate) -> str:
    return "".join(role[:1] or "?" for role, _ in candidate[2])
