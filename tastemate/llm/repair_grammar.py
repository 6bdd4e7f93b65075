"""Weighted CYK parsing to find the minimum-cost edits that give a sequence of turns a valid role order.

The grammar is in Chomsky normal form. Each nonterminal is a valid role sequence, named by its first and last initial:
``ua`` represents user, assistant, user, ... assistant. An extra nonterminal represents fully deleted spans. A binary
rule joins two sequences across a valid role transition, and a terminal rule keeps, relabels or deletes one turn.

A span's *cell* maps each nonterminal to its minimum ``(cost, audit)``, where the audit is the edit script. Equal-cost
scripts for the same span are never prefixes of each other, so a span's minimum script is the concatenation of the
minimum scripts of its parts.
"""

from collections.abc import Iterable, Sequence

Cell = dict[str, tuple[int, str]]

# Cost by edit code: keep, relabel the role, delete, insert. Retaining a truncated turn adds a penalty.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

# Roles that an edit can assign, and the allowed transitions as pairs of role initials.
NEW_ROLES = {"u": "user", "a": "assistant"}
VALID_TRANSITIONS = ("su", "ua", "au")

# Single-character fault codes for a turn.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

EMPTY_SYMBOL = ""
SPAN_SYMBOLS = ("ss", "su", "sa", "uu", "ua", "au", "aa")

# A valid conversation is either empty or an optional system turn followed by user/assistant exchanges.
ACCEPTING_SYMBOLS = (EMPTY_SYMBOL, "sa", "ua")

# Binary rules as (head, left, right).
PRODUCTION_RULES = (
    (EMPTY_SYMBOL, EMPTY_SYMBOL, EMPTY_SYMBOL),
    *(
        rule
        for symbol in SPAN_SYMBOLS
        for rule in ((symbol, symbol, EMPTY_SYMBOL), (symbol, EMPTY_SYMBOL, symbol))
    ),
    *(
        (a[0] + b[1], a, b)
        for a in SPAN_SYMBOLS
        for b in SPAN_SYMBOLS
        if a[1] + b[0] in VALID_TRANSITIONS
    ),
)

_MAX_CACHED_SPANS = 50_000


class ParseChart:
    """Cache of cells keyed by role initials and fault codes, shared across conversations as they have few patterns."""

    def __init__(self) -> None:
        self._cells: dict[tuple, Cell] = {}

    def parse(self, role_initials: str, fault_codes: str) -> Cell:
        """Return the cell for one or more turns, computing all subspans in order of increasing length."""
        turns = tuple(zip(role_initials, fault_codes, strict=True))
        cells = self._cells
        if turns in cells:
            return cells[turns]
        if len(cells) > _MAX_CACHED_SPANS:
            cells.clear()
        for length in range(1, len(turns) + 1):
            for span in {
                turns[start : start + length]
                for start in range(len(turns) - length + 1)
            }:
                if span not in cells:
                    splits = (
                        (cells[span[:mid]], cells[span[mid:]])
                        for mid in range(1, length)
                    )
                    cells[span] = (
                        _derive_cell(splits)
                        if length > 1
                        else _close_under_insertions(_build_terminal_cell(*span[0]))
                    )
        return cells[turns]


def concat_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans into one by pairwise reduction.

    Splitting a valid role sequence anywhere yields two valid sequences, so checking one split point is sufficient.
    """
    while len(cells) > 1:
        cells = [
            *(_derive_cell([pair]) for pair in zip(cells[::2], cells[1::2])),
            *cells[len(cells) & ~1 :],
        ]
    return cells[0]


def _build_terminal_cell(role_initial: str, fault_code: str) -> Cell:
    cell = {EMPTY_SYMBOL: (EDIT_COSTS["D"], "D")}
    if fault_code not in (BLANK, DUPLICATE):
        penalty = TRUNCATION_COST * (fault_code == TRUNCATED)
        cell |= {2 * role: (EDIT_COSTS["R"] + penalty, "R") for role in NEW_ROLES}
        if 2 * role_initial in SPAN_SYMBOLS:
            cell[2 * role_initial] = (EDIT_COSTS["K"] + penalty, "K")
    return cell


def _close_under_insertions(cell: Cell) -> Cell:
    """Return the closure of a cell under turn insertions at either end. Combining closed cells preserves closure."""
    insertions = {2 * role: (EDIT_COSTS["I"], "I") for role in NEW_ROLES}
    while (
        expanded := _derive_cell([(insertions, cell), (cell, insertions)], cell)
    ) != cell:
        cell = expanded
    return cell


def _derive_cell(
    splits: Iterable[tuple[Cell, Cell]], base_cell: Cell | None = None
) -> Cell:
    best = dict(base_cell or {})
    for left, right in splits:
        for head, left_symbol, right_symbol in PRODUCTION_RULES:
            if left_symbol in left and right_symbol in right:
                entry = (
                    left[left_symbol][0] + right[right_symbol][0],
                    left[left_symbol][1] + right[right_symbol][1],
                )
                if head not in best or entry < best[head]:
                    best[head] = entry
    return best
