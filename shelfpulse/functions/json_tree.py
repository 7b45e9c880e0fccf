"""Parse and traverse a JSON document with an unknown schema.

Spark's JSON functions require a schema, accept malformed input or sort the keys, whereas storefront
responses must be validated strictly and traversed in document order to any depth.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import Any

from shelfpulse.functions import deep_json
from shelfpulse.functions.numbers import DECIMAL_NUMBER

CONTAINER_TYPES = {dict, list}

# Keys under which a price object may nest its amount, in priority order.
WRAPPED_AMOUNT_KEYS = (
    "offerPrice",
    "value",
    "price",
    "mrp",
    "sellingPrice",
    "originalPrice",
)

_NUMERIC_TEXT = re.compile(DECIMAL_NUMBER)


def _loads(text: str) -> Any:
    try:
        return json.loads(text, parse_constant=deep_json.refuse_constant)
    except json.JSONDecodeError:
        raise
    except (ValueError, RecursionError):
        return deep_json.loads(text)


def parse(text: str | None) -> dict | list | None:
    """Parse the entire text as a strict JSON object or array. Return None for any other input."""
    try:
        document = _loads(text or "")
    except ValueError:
        return None
    return document if type(document) in CONTAINER_TYPES else None


def iter_objects(document: dict | list | None) -> Iterator[tuple[str, int, dict]]:
    """Yield ``(path, depth, object)`` for every object in a document, with paths such as ``$.tabs[0]``."""
    stack = [("$", 0, document or [])]
    while stack:
        path, depth, node = stack.pop()
        if isinstance(node, dict):
            yield as_text(path), depth, node
            template, members = "{}.{}", node.items()
        else:
            template, members = "{}[{}]", enumerate(node)
        stack += [
            (template.format(path, key), depth + 1, v)
            for key, v in members
            if type(v) in CONTAINER_TYPES
        ]


def get_nested(node: Any, *path: str | int) -> Any:
    """Return the value at a path of keys and list indices, or None if the path does not exist."""
    for key in path:
        if isinstance(node, dict):
            node = node.get(key)
        elif isinstance(node, list) and isinstance(key, int) and key < len(node):
            node = node[key]
        else:
            return None
    return node


def as_text(value: Any) -> str | None:
    """Return strings and None as is, other values as JSON. Unpaired surrogates, invalid in UTF-8, become '?'."""
    value_type = type(value)
    if value_type is str:
        return value if value.isascii() else value.encode("utf-8", "replace").decode()
    if value is None:
        return None
    return str(value) if value_type is int else deep_json.dumps(value)


def first_truthy(node: dict, keys: Iterable[str]) -> Any:
    """Return the first value under ``keys`` that is not null, false, 0 or empty."""
    for key in keys:
        if value := node.get(key):
            return value
    return None


def first_label(values: Iterable[Any]) -> str | None:
    """Return the first non-empty string or non-zero number as a string."""
    for value in filter(None, values):
        if type(value) in (str, int, float, Decimal):
            return as_text(value)
    return None


def number(value: Any) -> float | None:
    """Convert a number or decimal string to a finite float, or return None if that is not possible."""
    if type(value) is str and _NUMERIC_TEXT.fullmatch(text := value.strip()):
        value = float(text)
    return (
        float(value)
        if type(value) in (int, float) and abs(value) <= sys.float_info.max
        else None
    )


def first_amount(values: Iterable[Any]) -> float | None:
    """Return the first amount found in numbers, numeric strings, ``{units, nanos}`` objects or their wrappers."""
    stack = [value for value in values if value is not None][::-1]
    while stack:
        value = stack.pop()
        if not isinstance(value, dict):
            if (amount := number(value)) is not None:
                return amount
        elif (units := number(value.get("units"))) is not None:
            return units + (number(value.get("nanos")) or 0) / 1e9
        else:
            stack += [
                value[key] for key in reversed(WRAPPED_AMOUNT_KEYS) if key in value
            ]
    return None
