"""News message encoding: a JSON object of six text fields in UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_FIELDS = ("stock_symbol", "headline", "source", "published_at", "summary", "url")

MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in MESSAGE_FIELDS])


def encode_message(*fields: Column | str) -> Column:
    """The six fields as a JSON object; nulls are written as ``null``."""
    cols = fields or MESSAGE_FIELDS
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def _as_text(value: Column | str) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def is_json_object(value: Column | str) -> Column:
    """True when the payload is one JSON object and nothing else; null payloads are false.

    ``json_object_keys`` is null for empty, malformed or truncated text and
    for any JSON value other than an object (arrays, strings, numbers), but
    it ignores what follows an object. Such text no longer parses once it
    stands inside an array or as another object's only value.
    """
    text = _as_text(value)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & whole, F.lit(False))


def decode_message(value: Column | str) -> Column:
    """The payload as a struct of the six fields, all null unless an object.

    Unknown keys are ignored, missing keys and JSON null give null, and a
    number becomes its text.
    """
    text = _as_text(value)
    parsed = F.from_json(text, MESSAGE_SCHEMA, {"allowSingleQuotes": "false"})
    empty = F.lit(None).cast(MESSAGE_SCHEMA)
    return F.when(is_json_object(text), parsed).otherwise(empty)
