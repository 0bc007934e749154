"""Deterministic row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null key part, and the separator between parts.
NULL_PLACEHOLDER = "_null_"
SEPARATOR = "-"


def surrogate_key(*cols: Column | str) -> Column:
    """md5 (32 lower-case hex digits) of the key parts as text, nulls replaced.

    Longs render as plain decimal digits and strings as stored.  A null and
    the placeholder text share a key, and parts containing the separator can
    collide; staging keys accept both.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PLACEHOLDER))
        for c in cols
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def row_fingerprint(*cols: Column | str) -> Column:
    """md5 of the whole record as JSON (null fields kept): equal rows, equal digests.

    Stands in for wide columns (article text) where only row identity
    matters, so a shuffle or a state store carries 32 characters instead of
    the text; two different rows would have to collide in 128 bits.
    """
    record = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.md5(F.to_json(record, {"ignoreNullFields": "false"}))
