"""Column-level helpers shared by batch and streaming jobs."""

from newsflow.functions.messages import decode_message, encode_message, is_json_object
from newsflow.functions.text import clean_comment, fold_case, letters_only, normalise_symbol, strip_urls
from newsflow.functions.times import (
    epoch_to_iso,
    event_time,
    floor_hour,
    parse_ingestion,
    parse_utc,
)

__all__ = [
    "clean_comment",
    "decode_message",
    "encode_message",
    "epoch_to_iso",
    "event_time",
    "floor_hour",
    "fold_case",
    "is_json_object",
    "letters_only",
    "normalise_symbol",
    "parse_ingestion",
    "parse_utc",
    "strip_urls",
]
