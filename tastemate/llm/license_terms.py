"""Licence classification and parsing of SPDX expressions with AND, OR and WITH."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Categories of licence terms, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)

# Maps each licence family to its terms. Identifiers are assigned to a family by longest prefix match.
FAMILY_TERMS = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "0bsd": "permissive",
    "apache": "permissive",
    "bsd": "permissive",
    "bsl": "permissive",
    "cc-by": "permissive",
    "isc": "permissive",
    "mit": "permissive",
    "zlib": "permissive",
    "cddl": "weak-copyleft",
    "epl": "weak-copyleft",
    "lgpl": "weak-copyleft",
    "mpl": "weak-copyleft",
    "agpl": "copyleft",
    "cc-by-sa": "copyleft",
    "eupl": "copyleft",
    "gfdl": "copyleft",
    "gpl": "copyleft",
    "busl": "restricted",
    "cc-by-nc": "restricted",
    "cc-by-nd": "restricted",
    "other": "unknown",
    "all-rights-reserved": "proprietary",
}

# Exceptions that allow linking, which turns copyleft into weak copyleft.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.IGNORECASE | re.ASCII
)
_OTHER_LICENSE_PATTERN = re.compile(
    r"-\d|^licenseref-|-exception|-note$", re.IGNORECASE
)


class LicenseExpression(NamedTuple):
    """A parsed expression: its fully parenthesized text, the licence families it references, and its effective terms."""

    text: str
    families: frozenset[str]
    terms: str


def get_license_family(identifier: str) -> str:
    parts = identifier.lower().rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:length]) for length in (3, 2, 1))
    return next((prefix for prefix in prefixes if prefix in FAMILY_TERMS), "other")


def parse_expression(text: str, start: int = 0) -> LicenseExpression | None:
    """Parse and evaluate the expression at ``start``, or return None if it is malformed. Trailing text is ignored.

    Operator precedence is WITH, then AND, then OR. AND takes the more restrictive terms and OR the less restrictive.
    """
    operands: list[LicenseExpression] = []
    try:
        for token in _to_postfix(_tokens(text, start)):
            if token in _PRECEDENCE:
                right = operands.pop()
                operands.append(_combine_expressions(operands.pop(), token, right))
            else:
                operands.append(
                    LicenseExpression(
                        token,
                        frozenset([get_license_family(token)]),
                        FAMILY_TERMS[get_license_family(token)],
                    )
                )
    except ValueError:
        return None
    return operands.pop()


def _tokens(text: str, position: int) -> Iterator[str]:
    """Yield tokens, stopping at the first one that cannot continue the expression. Operators are lowercased.

    An operator that is not uppercase may be ordinary prose, so it is accepted only if the next token looks like a licence.
    """
    expects_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1].lower() if match[1].lower() in _PRECEDENCE else match[1]
        position = match.end()
        must_follow_operand = token in _PRECEDENCE or token == ")"
        if must_follow_operand == expects_operand or (token == ")" and not depth):
            break
        if (
            token in _PRECEDENCE
            and not match[1].isupper()
            and not _is_license_token(_TOKEN_PATTERN.match(text, position))
        ):
            break
        depth += (token == "(") - (token == ")")
        expects_operand = token in _PRECEDENCE or token == "("
        yield token
    if expects_operand or depth:
        raise ValueError("The expression is incomplete.")


def _is_license_token(token: re.Match | None) -> bool:
    return bool(token) and (
        token[1] == "("
        or get_license_family(token[1]) != "other"
        or bool(_OTHER_LICENSE_PATTERN.search(token[1]))
    )


def _to_postfix(tokens: Iterator[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order using the shunting-yard algorithm. Operators are left-associative."""
    operator_stack: list[str] = []
    for token in tokens:
        if token in _PRECEDENCE or token == ")":
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                yield operator_stack.pop()
        if token == ")":
            operator_stack.pop()
        elif token in _PRECEDENCE or token == "(":
            operator_stack.append(token)
        else:
            yield token
    yield from reversed(operator_stack)


def _combine_expressions(
    left: LicenseExpression, operator: str, right: LicenseExpression
) -> LicenseExpression:
    text = f"({left.text} {operator.upper()} {right.text})"
    if operator != "with":
        select_terms = max if operator == "and" else min
        return LicenseExpression(
            text,
            left.families | right.families,
            select_terms(left.terms, right.terms, key=TERMS.index),
        )
    if "(" in (left.text[0], right.text[0]):
        raise ValueError("WITH joins one licence and one exception.")
    has_linking_exception = left.terms == "copyleft" and right.text.lower().startswith(
        LINKING_EXCEPTIONS
    )
    return LicenseExpression(
        text, left.families, "weak-copyleft" if has_linking_exception else left.terms
    )
