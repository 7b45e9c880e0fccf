"""Parse and serialize valid JSON that exceeds the standard library's nesting depth or integer size limits.

Nesting is handled with an explicit stack. Strings, numbers and constants are delegated to ``json``.
"""

import json
import re
import sys
from decimal import Decimal
from typing import Any

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}


def refuse_constant(name: str) -> None:
    """Reject NaN, Infinity and -Infinity, which are not valid JSON. Used as the ``parse_constant`` hook."""
    raise json.JSONDecodeError("Not a JSON value", name, 0)


def _parse_integer(digits: str) -> int | Decimal:
    return (
        int(digits)
        if len(digits) <= sys.int_info.str_digits_check_threshold
        else Decimal(digits)
    )


def loads(text: str) -> Any:
    """Parse strict JSON, returning very large integers as decimals. Raise ValueError on invalid input."""
    scalar_decoder = json.JSONDecoder(
        parse_int=_parse_integer, parse_constant=refuse_constant
    )
    stack, position = [[]], 0

    def consume(token: str) -> bool:
        nonlocal position
        position = _WHITESPACE.match(text, position).end()
        matched = text.startswith(token, position)
        position += len(token) * matched
        return matched

    def parse_value() -> Any:
        nonlocal position
        if consume("{") or consume("["):
            return {} if text[position - 1] == "{" else []
        scalar, position = scalar_decoder.raw_decode(text, position)
        return scalar

    while True:
        parent, node = stack[-1], parse_value()
        if type(parent) is list:
            parent.append(node)
        elif type(node) is str and consume(":"):
            parent[node] = node = parse_value()
        else:
            raise ValueError(f"Expected a key before {position}")
        if type(node) in _CLOSING_BRACKETS and not consume(
            _CLOSING_BRACKETS[type(node)]
        ):
            stack.append(node)
            continue
        while len(stack) > 1 and consume(_CLOSING_BRACKETS[type(stack[-1])]):
            stack.pop()
        if len(stack) == 1 and _WHITESPACE.fullmatch(text, position):
            return stack[0][0]
        if len(stack) == 1 or not consume(","):
            raise ValueError(f"Unexpected text at {position}")


def dumps(value: Any) -> str:
    """Serialize a value returned by ``loads`` in the same format as ``json.dumps``."""
    parts, stack = [], [("", value)]
    while stack:
        prefix, *nodes = stack.pop()
        parts.append(prefix)
        for node in nodes:
            if type(node) not in _CLOSING_BRACKETS:
                parts.append(str(node) if type(node) is Decimal else json.dumps(node))
                continue
            is_object = type(node) is dict
            members = (
                [(f"{json.dumps(k)}: ", v) for k, v in node.items()]
                if is_object
                else [("", v) for v in node]
            )
            parts.append("{" if is_object else "[")
            stack.append((_CLOSING_BRACKETS[type(node)],))
            stack += reversed(
                [
                    (", " * bool(index) + key, v)
                    for index, (key, v) in enumerate(members)
                ]
            )
    return "".join(parts)
