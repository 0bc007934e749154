"""Column helpers shared by the batch and streaming jobs.

Each returns a ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation and works the same in batch and in streams.
"""

from feedlake.functions.codec import computed_once, decode_json, encode_json, is_json_object, json_document, json_field, message_key, typed_field
from feedlake.functions.keys import row_fingerprint, surrogate_key
from feedlake.functions.numbers import exact_mean, is_decimal_text, safe_cast
from feedlake.functions.text import article_text
from feedlake.functions.timefmt import (
    epoch_micros_to_millis,
    epoch_seconds,
    epoch_to_timestamp,
    load_time,
    parse_iso_timestamp,
    seconds_to_millis,
)

__all__ = [
    "article_text",
    "computed_once",
    "decode_json",
    "encode_json",
    "epoch_micros_to_millis",
    "epoch_seconds",
    "epoch_to_timestamp",
    "exact_mean",
    "is_decimal_text",
    "is_json_object",
    "json_document",
    "json_field",
    "load_time",
    "message_key",
    "parse_iso_timestamp",
    "row_fingerprint",
    "safe_cast",
    "seconds_to_millis",
    "surrogate_key",
    "typed_field",
]
