"""JSON serialisation and strict parsing for HTTP requests and responses."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomised per process so that input text cannot spoof the sentinel.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def to_compact_json(value: Column) -> Column:
    """Serialise to JSON without whitespace. Null fields are included so that they clear the receiver's values."""
    return to_json(value, {"ignoreNullFields": "false"})


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse a string containing exactly one JSON object into `struct<fields>`; return null otherwise.

    `from_json` stops after the first value and would accept a response with trailing content, such as
    an error page. To detect this, the text is wrapped in an array that ends with a sentinel, and is
    valid only if the sentinel is parsed as the second element.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = from_json(
        wrapped,
        f"array<struct<{fields}, {_END_SENTINEL}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = transform(
        array(parsed),
        lambda values: when(get(values, 1)[_END_SENTINEL], get(values, 0)),
    )
    return get(validated, 0)
