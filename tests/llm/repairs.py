"""Reference implementation of conversation repair using uniform-cost search over edit sequences."""

import heapq
import re
from collections import Counter
from itertools import pairwise

COMPLETE_ROLES_PATTERN = re.compile("(s?(ua)+)?")
PREFIX_ROLES_PATTERN = re.compile("s?(ua)*u?")


def find_turn_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the minimum cost, its edit script and the repaired ``(role, text)`` turns.

    Valid continuations depend only on the last role, so search states are keyed by input position and last role.
    """
    violations = find_turn_violations(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edit_script, n_read, output = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in output)
        if (
            not PREFIX_ROLES_PATTERN.fullmatch(role_codes)
            or (n_read, role_codes[-1:]) in visited
        ):
            continue
        if n_read == len(turns) and COMPLETE_ROLES_PATTERN.fullmatch(role_codes):
            return cost, edit_script, output
        visited.add((n_read, role_codes[-1:]))
        edits = [(2, "I", [(role, "")]) for role in ("user", "assistant")]
        if n_read < len(turns):
            edits.append((3, "D", []))
            if violations[n_read] not in ("blank", "duplicate"):
                penalty, text = int(violations[n_read] == "truncated"), turns[n_read][1]
                edits.append((penalty, "K", [turns[n_read]]))
                edits += [
                    (2 + penalty, "R", [(role, text)]) for role in ("user", "assistant")
                ]
        for edit_cost, op, added_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + op,
                    n_read + (op != "I"),
                    (*output, *added_turns),
                ),
            )


def compute_expected_report_and_turns(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return report values in column order and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, _, _ in rows if has_number}
    turns = [row[2:] for row in rows]
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    counts = Counter(find_turn_violations(turns))
    n_invalid = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, edit_script, repaired = find_min_cost_repair(turns)
    return (
        n_gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        n_invalid,
        cost,
        edit_script,
    ), repaired
