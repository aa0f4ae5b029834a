"""Slow fallback parser for the rare JSON input that exceeds Spark's parser limits.

Spark's parser limits nesting depth and the length of numbers, keys and strings. Rejected input is
validated here without those limits and rewritten into tokens that Spark can parse.
"""

import json
import math
import re

MARK = " "
# An oversized key is encoded as two members. Their keys have no marker, so they cannot collide with
# real keys.
LONG_NAME, ITS_VALUE = "name", "value"

_LONGEST_NAME = 1000
_SYMBOL = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<sign>.))""",
    re.VERBOSE | re.DOTALL,
)


def parse_tokens(text: str) -> list[str | None] | None:
    """Return one token per array element, one token for a non-array, or None for malformed JSON."""
    try:
        value = _load_shallow(text)
    except ValueError:
        return None
    return list(map(_to_token, value if isinstance(value, list) else [value]))


def _load_shallow(text: str) -> object:
    """Parse JSON with objects as tuples of members, emptying containers below the second level.

    Each such container is validated separately when it closes, which bounds the recursion depth.
    """
    stack = [[]]
    for match in _SYMBOL.finditer(text.rstrip(" \t\n\r")):
        symbol = match[match.lastgroup]
        if match["sign"] and symbol not in "[]{},:":
            raise ValueError(f"Unexpected {symbol!r}")
        if symbol in ("[", "{"):
            stack.append([])
        stack[-1].append(symbol)
        if symbol in ("]", "}") and len(stack) > 1:
            container = " ".join(stack.pop())
            if len(stack) > 2:
                json.loads(container, parse_int=float)
                container = container[0] + container[-1]
            stack[-1].append(container)
    if len(stack) > 1:
        raise ValueError("A container is not closed")
    return json.loads(" ".join(stack[0]), parse_int=float, object_pairs_hook=tuple)


def _to_token(value: object) -> str | None:
    if isinstance(value, str):
        return MARK + value.encode(errors="replace").decode()
    return None if value is None else _serialize(value)


def _serialize(value: object) -> str:
    if isinstance(value, tuple):
        members = (
            (
                f'"{LONG_NAME}":{_serialize(name)},"{ITS_VALUE}":{_serialize(member_value)}'
                if len(name) > _LONGEST_NAME
                else f"{_serialize(name)}:{_serialize(member_value)}"
            )
            for name, member_value in value
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[]"
    if isinstance(value, float) and math.isinf(value):
        return "1e999"
    return json.dumps(MARK + value if isinstance(value, str) else value)
