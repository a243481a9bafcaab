"""Licence families, their restriction levels, and parsing and evaluation of SPDX-style licence expressions."""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

UNRESTRICTED = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
NO_GRANT = 1.0
UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"

# Restriction level of each licence family, named after its SPDX identifier without the version.
RESTRICTIONS = {
    **dict.fromkeys(["0bsd", "cc0", "unlicense"], UNRESTRICTED),
    **dict.fromkeys(
        ["apache", "artistic", "bsd", "bsl", "cc-by", "isc", "mit", "psf", "zlib"],
        PERMISSIVE,
    ),
    **dict.fromkeys(["cddl", "epl", "lgpl", "mpl"], WEAK_COPYLEFT),
    **dict.fromkeys(["agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"], COPYLEFT),
    **dict.fromkeys(["busl", "cc-by-nc", "cc-by-nd", "sspl", UNKNOWN], LIMITED_USE),
    RESERVED: NO_GRANT,
}
# Exceptions that allow linking, which downgrades copyleft to weak copyleft.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

# Phrases that identify each family or exception in a licence notice.
NOTICE_PHRASES = {
    "agpl": ("affero general public license", "gnu agpl", "agplv3"),
    "apache": (
        "apache license",
        "apache licence",
        "apache software license",
        "apache org licenses",
    ),
    "artistic": ("artistic license 1", "artistic license 2"),
    "bsd": (
        "bsd license",
        "bsd licence",
        "bsd 2 clause",
        "bsd 3 clause",
        "use in source and binary forms",
    ),
    "bsl": ("boost software license",),
    "busl": ("business source license",),
    "cc-by": ("cc by", "creative commons attribution"),
    "cc-by-nc": (
        "cc by nc",
        "creative commons attribution noncommercial",
        "attribution non commercial",
    ),
    "cc-by-nd": (
        "cc by nd",
        "creative commons attribution noderivatives",
        "creative commons attribution noderivs",
    ),
    "cc-by-sa": (
        "cc by sa",
        "creative commons attribution sharealike",
        "creative commons attribution share alike",
    ),
    "cc0": ("cc0", "public domain dedication"),
    "cddl": ("common development and distribution license",),
    "epl": ("eclipse public license",),
    "eupl": ("european union public licence",),
    "gfdl": ("free documentation license",),
    "gpl": (
        "general public license",
        "general public licence",
        "gnu gpl",
        "gplv2",
        "gplv3",
    ),
    "isc": ("isc license",),
    "lgpl": (
        "lesser general public license",
        "library general public license",
        "gnu lgpl",
        "lgplv2",
        "lgplv3",
    ),
    "mit": (
        "mit license",
        "mit licence",
        "permission is hereby granted free of charge",
    ),
    "mpl": ("mozilla public license",),
    "odbl": ("open database license",),
    "psf": ("python software foundation license",),
    "sspl": ("server side public license",),
    "unlicense": ("free and unencumbered software released into the public domain",),
    "zlib": ("zlib license",),
    RESERVED: ("all rights reserved",),
    "classpath-exception": ("classpath exception",),
    "gcc-exception": ("gcc runtime library exception",),
    "llvm-exception": ("llvm exception", "llvm exceptions"),
}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*+([()]|[A-Za-z0-9](?:[.-]*+[A-Za-z0-9+])*+)")


class LicenseExpression(NamedTuple):
    """An evaluated expression: its ``postfix`` tokens (None if malformed), ``labels`` and ``restriction`` level."""

    postfix: list[str] | None
    labels: list[str]
    restriction: float


def tokenize_expression(text: bytes, start: int, stop: int) -> Iterator[str]:
    """Yield lower-cased tokens from ``start`` until the end of the line, a comment marker or trailing prose."""
    expects_operator = False
    while match := _TOKEN.match(text, start, stop):
        token = match[1].decode().lower()
        start = match.end()
        if expects_operator and token != ")" and token not in PRECEDENCE:
            return
        expects_operator = token != "(" and token not in PRECEDENCE
        yield token


def get_license_family(identifier: str, restrictions: Mapping[str, float]) -> str:
    """Return the identifier's family by longest prefix match, e.g. ``gpl`` for ``gpl-2.0-or-later``."""
    normalized = identifier.removesuffix("+") + "-"
    candidates = [
        name
        for name in (*restrictions, *LINKING_EXCEPTIONS)
        if normalized.startswith(f"{name}-")
    ]
    return max(candidates, key=len, default=UNKNOWN)


def to_postfix(tokens: Iterable[str]) -> list[str] | None:
    """Convert infix tokens to postfix with the shunting-yard algorithm, or return None if they are malformed.

    Both operands of ``with`` must be identifiers.
    """
    output, operator_stack, previous = [], ["("], "("
    for token in (*tokens, ")"):
        expects_operand = previous == "(" or previous in PRECEDENCE
        if not operator_stack or expects_operand == (
            token == ")" or token in PRECEDENCE
        ):
            return None
        if (previous, token) in (
            ("with", "("),
            (")", "with"),
        ) or token == operator_stack[-1] == "with":
            return None
        if expects_operand:
            (operator_stack if token == "(" else output).append(token)
        else:
            while operator_stack[-1] != "(" and PRECEDENCE[
                operator_stack[-1]
            ] >= PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
            if token == ")":
                operator_stack.pop()
            else:
                operator_stack.append(token)
        previous = token
    return None if operator_stack else output


def evaluate_expression(
    tokens: list[str], restrictions: Mapping[str, float]
) -> LicenseExpression:
    """Evaluate an expression: ``or`` takes the lower restriction, ``and`` the higher, and ``with`` can weaken copyleft.

    A malformed expression gets the highest restriction among its licences, and at least that of an unknown licence.
    """
    families = {
        token: get_license_family(token, restrictions)
        for token in set(tokens) - {*PRECEDENCE, "(", ")"}
    }
    levels = {
        token: restrictions.get(family, restrictions[UNKNOWN])
        for token, family in families.items()
    }
    labels = sorted(set(families.values()))
    postfix = to_postfix(tokens)
    if postfix is None:
        return LicenseExpression(
            None, labels, max([restrictions[UNKNOWN], *levels.values()])
        )
    stack = []
    for previous, token in zip([None, *postfix], postfix):
        if token == "with":
            stack.pop()
            if families[previous] in LINKING_EXCEPTIONS and stack[-1] == COPYLEFT:
                stack[-1] = WEAK_COPYLEFT
        elif token in PRECEDENCE:
            stack.append((min if token == "or" else max)(stack.pop(), stack.pop()))
        else:
            stack.append(levels[token])
    return LicenseExpression(postfix, labels, stack.pop())
