"""Strict Python parsing of JSON of any size and depth, with the same type rules as `json_fields`."""

import json
import re
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

_JSON_TOKEN_PATTERN = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]|[^][{}"]+', re.DOTALL
)
_MAX_PARSE_DEPTH = 100
_MAX_INTEGER_LENGTH = len(str(-(2**63)))


def parse_object(text: str | None) -> dict | None:
    """Parse exactly one complete JSON object, or return None. Duplicate keys resolve to the last value."""
    try:
        try:
            value = _decode(text or "")
        except RecursionError:
            value = _decode(_prune_deep_nesting(text))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def make_converter(data_type: DataType) -> Callable[[Any], Any]:
    """Build a converter from JSON values to `data_type`. Mismatched values become None or are dropped from arrays."""
    if isinstance(data_type, StructType):
        fields = [(field.name, make_converter(field.dataType)) for field in data_type]
        return lambda value: (
            tuple([fn(value.get(name)) for name, fn in fields])
            if type(value) is dict
            else None
        )
    if isinstance(data_type, ArrayType):
        convert = make_converter(data_type.elementType)
        return lambda value: (
            [x for x in map(convert, value) if x is not None]
            if type(value) is list
            else None
        )
    if isinstance(data_type, StringType):
        return lambda value: (
            value.encode(errors="replace").decode() if type(value) is str else None
        )
    if isinstance(data_type, IntegerType | LongType):
        limit = 2**31 if isinstance(data_type, IntegerType) else 2**63
        return lambda value: (
            value if type(value) is int and -limit <= value < limit else None
        )
    if isinstance(data_type, TimestampType):
        return _parse_timestamp
    raise TypeError(f"JSON fields of type {data_type.simpleString()} are not supported")


def _parse_timestamp(value: Any) -> datetime | None:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    if type(value) is not str:
        return None
    try:
        timestamp = datetime.fromisoformat(value.replace("Z", "+00:00"))
        return (
            timestamp.astimezone(timezone.utc)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=timezone.utc)
        )
    except (ValueError, OverflowError):
        return None


def _decode(text: str) -> Any:
    return json.loads(text, parse_constant=_reject_constant, parse_int=_parse_integer)


def _reject_constant(word: str) -> None:
    """Reject NaN and Infinity, which Python accepts but are not valid JSON."""
    raise ValueError(word)


def _parse_integer(digits: str) -> int | None:
    """Parse an integer, or return None if it is too long for a bigint. Python would raise on thousands of digits."""
    return int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else None


def _prune_deep_nesting(text: str) -> str:
    """Validate deeply nested values in chunks of bounded depth and replace them with empty arrays."""
    stack, depth = [[]], 0
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            depth += 1
            if depth % _MAX_PARSE_DEPTH == 0:
                stack.append([])
        stack[-1].append(token)
        if token in ("]", "}"):
            if depth % _MAX_PARSE_DEPTH == 0 and len(stack) > 1:
                _decode("".join(stack.pop()))
                stack[-1].append("[]")
            depth -= 1
    return "".join(stack[0])
