"""Strict, typed parsing of JSON metrics documents.

Spark's built-in parsers are unsuitable: ``from_json`` ignores content after the first value and
coerces numbers to strings, while the variant type has a size limit and rejects duplicate keys.
"""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type


def parse_metric_records(text: Column | str, metric_names: Sequence[str]) -> Column:
    """Parse a document into records, or null unless it is exactly one JSON object or array.

    Records come from the top-level array, the object's ``results`` array, or the object itself.
    Each has a string ``model`` and a numeric field for each of ``metric_names``. Missing or
    mistyped values are null. For duplicate keys, the last value is used.
    """
    metric_fields = [(name, pa.float64()) for name in metric_names]
    arrow_type = pa.list_(pa.struct([("model", pa.string()), *metric_fields]))

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_records(document, metric_names) for document in texts.to_pylist()],
            arrow_type,
        )

    return arrow_udf(parse, from_arrow_type(arrow_type))(make_valid_utf8(text))


def _parse_records(text: str | None, metric_names: Sequence[str]) -> list[tuple] | None:
    try:
        value = json.loads(
            text or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None
    if isinstance(value, dict):
        value = value["results"] if isinstance(value.get("results"), list) else [value]
    if not isinstance(value, list):
        return None
    return [
        (
            _string_or_none(item.get("model")),
            *(_number_or_none(item.get(name)) for name in metric_names),
        )
        for item in value
        if isinstance(item, dict)
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _string_or_none(value: object) -> str | None:
    """Return a UTF-8-safe string, or None for other types. JSON allows unpaired surrogates."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _number_or_none(value: object) -> float | None:
    return value if isinstance(value, float) else None
