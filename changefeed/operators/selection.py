"""Selecting change messages by their JSON shape, keys or values."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.json import json_arrays, json_objects
from changefeed.sources.tables import distinct_records


def _records(rows: DataFrame) -> DataFrame:
    return distinct_records(rows.select("topic", "kafka_partition", "kafka_offset", "value"))


def json_array_messages(records: DataFrame) -> DataFrame:
    """Records whose text is exactly one JSON array, white space around it allowed."""
    return _records(json_arrays(records))


def messages_with_key(records: DataFrame, key: str) -> DataFrame:
    """JSON-object records whose top level has ``key``, whatever its value (JSON null included)."""
    return _records(json_objects(records).where(F.array_contains(F.map_keys("fields"), F.lit(key))))


def _may_be_json(text: str) -> bool:
    """True if the text is also that of a number, a literal, an object or an array."""
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def messages_with_string_value(records: DataFrame, text: str) -> DataFrame:
    """JSON-object records with a top-level field holding exactly the JSON string ``text``.

    Numbers, booleans, null and strings nested deeper never match.  The last
    value of a repeated key is the field's.
    """
    marked = _may_be_json(text)
    found = json_objects(records, mark_strings=marked).withColumns(
        {"names": F.map_keys("fields"), "texts": F.map_values("fields"), "wanted": F.lit(f'"{text}' if marked else text)}
    )
    last = "get(texts, i) = wanted and not array_contains(slice(names, i + 2, size(names)), get(names, i))"
    return _records(found.where(f"array_contains(texts, wanted) and exists(sequence(0, size(texts) - 1), i -> {last})"))
