"""JSON and message-key codecs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, LongType, StringType, StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def json_document(value: Column | str) -> Column:
    """UTF-8 JSON bytes (or text) to a variant; null unless the whole value is one JSON document.

    The text is parsed as the first element of an array with a closing mark
    behind it, since the parser alone stops after the first document and
    would pass text that follows it.  The mark is the text's own digest, which
    no text can hold.  Of repeated keys the last one counts (a session
    setting, see ``config.prepare_session``).
    """

    def checked(text: Column) -> Column:
        mark = F.md5(text)
        parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
        return computed_once(parsed, lambda doc: F.when(F.try_variant_get(doc, "$[1]", "string") == mark, F.try_variant_get(doc, "$[0]", "variant")))

    return computed_once(F.try_validate_utf8(_col(value).cast("string")), checked)


def is_json_object(doc: Column) -> Column:
    """Whether a variant is a JSON object; false for null."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def typed_field(doc: Column, name: str, dtype: DataType) -> Column:
    """A field of a JSON object, null when missing or of another JSON type: no text is read as a number or the reverse."""
    path = f"$.{name}"
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    value = F.try_variant_get(doc, path, dtype.simpleString())
    if isinstance(dtype, StringType):
        return F.when(kind == "STRING", value)
    if isinstance(dtype, (IntegerType, LongType)):
        return F.when(kind == "BIGINT", value)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"), value)
    return value


def decode_json(value: Column | str, schema: StructType | str) -> Column:
    """UTF-8 JSON bytes (or text) to a struct, permissively.

    Fields are matched by exact name; a missing or wrongly typed field is
    null and the other fields are kept; a value that is not one whole JSON
    object gives a struct of nulls.  Nothing raises.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return computed_once(json_document(value), lambda doc: F.struct(*[typed_field(doc, f.name, f.dataType).alias(f.name) for f in fields]))


# ISO-8601 with microseconds and offset, so encoded timestamps keep their exact instant.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_json(*cols: Column | str) -> Column:
    """A record to UTF-8 JSON bytes, keeping null fields as ``null``.

    Spark's default leaves null fields out, which would make a message and
    its decoded row differ in shape; timestamps are written with microseconds.
    """
    record = F.struct(*[_col(c) for c in cols])
    options = {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    return F.encode(F.to_json(record, options), "UTF-8")


def json_field(col: Column | str, path: str) -> Column:
    """A nested field or array element of a parsed document; null when absent.

    ``path`` is dotted, with ``[n]`` for a zero-based array element, e.g.
    ``values[0].close``.
    """
    out = _col(col)
    for part in path.split("."):
        name, _, rest = part.partition("[")
        if name:
            out = out.getField(name)
        while rest:
            index, _, rest = rest.partition("]")
            out = F.get(out, int(index))
            rest = rest.lstrip("[")
    return out


def message_key(col: Column | str, default: str | None = None) -> Column:
    """UTF-8 message key from a column; with a ``default``, null or empty text falls back to it."""
    text = _col(col)
    if default is not None:
        text = F.coalesce(F.nullif(text, F.lit("")), F.lit(default))
    return F.encode(text, "UTF-8")
