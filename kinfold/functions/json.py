"""JSON encoding helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact JSON with null members omitted, instants written in UTC with
# milliseconds and a literal Z, dates as ISO calendar dates.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "true",
}

UTC_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_compact_json(col: Column) -> Column:
    """Serialize a struct or array column as compact JSON, nulls omitted."""
    return F.to_json(col, JSON_OPTIONS)


def value_json(col: Column) -> Column:
    """Any value, a plain string or instant too, as compact JSON; null stays null."""
    listed = to_compact_json(F.array(col))
    return F.when(col.isNotNull(), listed.substr(F.lit(2), F.length(listed) - 2))


def utc_text(ts: Column) -> Column:
    """An instant as UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ``, independent of the session zone."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")),
                         UTC_MILLIS_FORMAT)


def add_member(obj_json: Column, name: str, value_json: Column) -> Column:
    """Append member ``name`` holding already-encoded JSON to an encoded object.

    A null ``value_json`` leaves the object unchanged, as a null field would be
    omitted.  Splicing text avoids re-encoding large child arrays.
    """
    member = F.concat(F.lit(f'"{name}":'), value_json)
    body = obj_json.substr(F.lit(1), F.length(obj_json) - 1)
    spliced = F.when(obj_json == F.lit("{}"), F.concat(F.lit("{"), member, F.lit("}"))).otherwise(
        F.concat(body, F.lit(","), member, F.lit("}"))
    )
    return F.when(value_json.isNull(), obj_json).otherwise(spliced)


def parse_one(text: Column) -> Column:
    """The value of a text that is exactly one JSON value, else null; the parser alone ignores what follows a value."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def canonical_json(text: Column) -> Column:
    """Canonical text of a JSON value: object members sorted by name, arrays kept in order.

    Two texts denote equal JSON values exactly when their canonical forms are
    equal.  Invalid JSON gives null.
    """
    return F.to_json(F.try_parse_json(text))


# Instants in a canonical event payload stand behind this text; inside a string its quotes would be escaped.
_INSTANT_MARK = 'DateTime":{"newValue":"'
_UTC_MILLIS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"


def with_utc_instants(canonical: Column) -> Column:
    """Canonical payload text whose instants are all written in UTC with milliseconds.

    Texts that are written so already, as this library does, are left as they are.
    """
    def in_utc(piece: Column) -> Column:
        text = F.substring_index(piece, '"', 1)
        return F.concat(F.coalesce(utc_text(F.try_to_timestamp(text)), text), piece.substr(F.length(text) + 1, F.length(piece)))

    pieces = F.split(canonical, _INSTANT_MARK.replace("{", r"\{"), -1)
    rewritten = F.array_join(F.transform(pieces, lambda piece, i: F.when(i == 0, piece).otherwise(in_utc(piece))), _INSTANT_MARK)
    return F.when(canonical.rlike(_INSTANT_MARK.replace("{", r"\{") + f'(?!{_UTC_MILLIS}")'), rewritten).otherwise(canonical)


def payload_digest(canonical: Column) -> Column:
    """SHA-256 of a canonical event payload; equal instants count as equal however they are written."""
    return F.sha2(with_utc_instants(canonical), 256)


def json_member(text: Column, path: str) -> Column:
    """Canonical JSON text of the member at ``path`` (e.g. ``$.payload``), null when absent."""
    return F.to_json(F.try_variant_get(F.try_parse_json(text), path, "variant"))


def utf8_length(text: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(text).cast("long")
