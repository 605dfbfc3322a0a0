"""Request body validation that runs on the executors.

Spark's JSON reader limits key length, number length and nesting depth, and cannot represent objects with duplicate
keys. None of these makes a request invalid, so bodies are parsed with Python's JSON parser, which is also faster.
"""

import json
import math
import re
from collections.abc import Sequence

from callyield.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MALFORMED = "body:malformed"

# A feature's name, data type and accepted JSON keys in order of precedence.
Field = tuple[str, str, Sequence[str]]

_PLAIN_DECIMAL = re.compile(r"-?[0-9]++(?:\.[0-9]++)?")
_TOKEN = re.compile(r""""(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.""", re.DOTALL)


def validate_body(body: str | None, fields: Sequence[Field]) -> tuple:
    """Return each field's value (None if missing or invalid), followed by the list of validation errors."""
    payload = _try_parse_json(body or "")
    if type(payload) is not dict:
        return *[None] * len(fields), [MALFORMED]
    values, errors = [], []
    for name, data_type, keys in fields:
        key = keys[0] if keys[0] in payload else keys[-1]
        values.append(value := _coerce_value(payload.get(key), data_type))
        if value is None:
            errors.append(f"{name}:type" if key in payload else f"{name}:missing")
    return *values, errors


def _coerce_value(value: object, data_type: str) -> str | float | int | None:
    if type(value) is str:
        if data_type == "string":
            return value if value.isascii() else value.encode(errors="replace").decode()
        value = float(value) if _PLAIN_DECIMAL.fullmatch(value) else None
    if type(value) is not float or data_type == "string" or not math.isfinite(value):
        return None
    if data_type == "double":
        return value
    return int(value) if value.is_integer() and -(2**31) <= value < 2**31 else None


def _try_parse_json(text: str) -> object:
    try:
        try:
            return _loads(text)
        except RecursionError:
            return _loads(_collapse_nested_json(text))
    except ValueError:
        return None


def _loads(text: str) -> object:
    return json.loads(text, parse_int=float, parse_constant=_reject_constant)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _collapse_nested_json(text: str) -> str:
    """Validate each nested object or array separately and replace it with an empty array, without recursion."""
    stack = [[]]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            _loads("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) > 2:
        raise ValueError("a bracket is not closed")
    return "".join(token for level in stack for token in level)
