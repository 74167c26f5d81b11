"""Lenient JSON decoding and lossless JSON encoding of records.

Decoding follows the ingest rules: fields are taken by exact, case-sensitive
name; a missing field, JSON null or a value of the wrong kind becomes NULL
without touching the other fields; a payload that is not one JSON object
gives an all-NULL row.  Integers in a timestamp field are epoch seconds; text
needs a full date and time, in UTC unless it names an offset.  Anything else,
and any instant that a timestamp cannot hold, is NULL.  `recovered_fields` reads
what producers that keep to none of this may have meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

# Reader options: timestamps without an offset are UTC; a raw control
# character inside a string (such as a tab in free text) is accepted.
JSON_READ_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE", "allowUnquotedControlChars": "true"}

# Writer options: keep NULL fields as null and timestamps to the microsecond.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Follows a text in an array, to see whether the text is one value; no data holds it.
_END = "\\u0001end of value\\u0001"
_STRICT = JSON_READ_OPTIONS | {"allowSingleQuotes": "false"}
_STRICTER = _STRICT | {"allowUnquotedControlChars": "false"}

# White space that may surround a payload.
_SPACE = " \t\n\x0b\x0c\r"
_DATE_AND_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
_ZONE = r"(Z|:\d{2}[+-]\d{2}:?\d{2}|\.\d+[+-]\d{2}:?\d{2})$"
_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"
# Texts that count as numbers, as `encode_record` writes them.
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")
# A timestamp holds 64 bits of microseconds.
_MOST_MICROS = 2**63 - 1
_MOST_SECONDS = _MOST_MICROS // 1_000_000
# From here on, a number for a time is in milliseconds.
_LEAST_MILLIS = 100_000_000_000

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
_VALUE_MAP = T.MapType(T.StringType(), T.VariantType())
_TIMES = (T.TimestampType, T.TimestampNTZType)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is costly to compute and used many times; without the generator, each use would compute it again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def is_one_value(text: Column, raw_controls: bool = True) -> Column:
    """True when the text is exactly one JSON value, with nothing after it and no single-quoted strings.

    ``raw_controls`` says whether strings may hold control characters as they are, without an escape.
    """
    options = _STRICT if raw_controls else _STRICTER
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), T.ArrayType(T.StringType()), options)
    end = F.lit(_END.encode().decode("unicode_escape"))
    return F.coalesce((F.size(wrapped) == 2) & (F.element_at(wrapped, -1) == end), F.lit(False))


def parse_payload(text: Column | str, schema: T.StructType, raw_controls: bool = True) -> Column:
    """Read a payload in one pass, as an array that has a second element only if the text is one JSON object.

    Times are read as values that know their own type, to tell 2024 from "2024".  See `payload_fields`.
    """
    t = F.btrim(_col(text), F.lit(_SPACE))
    fields = [T.StructField(f.name, T.VariantType() if isinstance(f.dataType, _TIMES) else f.dataType) for f in schema.fields]
    kind = T.ArrayType(T.StructType([*fields, T.StructField("_end", T.StringType())]))
    wrapped = F.concat(F.lit("["), t, F.lit(f',{{"_end":"{_END}"}}]'))
    return F.when(t.startswith("{"), F.from_json(wrapped, kind, _STRICT if raw_controls else _STRICTER))


def _whole(parsed: Column) -> Column:
    end = F.get(parsed, F.lit(1)).getField("_end") == _END.encode().decode("unicode_escape")
    return F.coalesce((F.size(parsed) == 2) & end, F.lit(False))


def is_json_object(text: Column | str, raw_controls: bool = True) -> Column:
    """True when the text, without surrounding white space, is one JSON object.

    NULL text is not an object.  NaN and Infinity tokens count as numbers.  A
    leading byte-order mark, an array, a scalar, JSON null or a cut-off object
    are rejected, and so is anything beside the object.
    """
    t = F.btrim(_col(text), F.lit(_SPACE))
    return F.coalesce(t.startswith("{") & is_one_value(t, raw_controls), F.lit(False))


def _time(kind: T.DataType, micros: Column, text: Column) -> Column:
    """A time from epoch microseconds or, without these, from a text with a full date and time.

    Timestamps are in UTC unless the text names an offset.  Zone-free ones keep the date and time as written.
    """
    if isinstance(kind, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast(kind)
        number, written = F.timestamp_add("MICROSECOND", micros, epoch), text.try_cast(kind)
    else:
        zoned = F.when(text.rlike(_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
        number, written = F.timestamp_micros(micros), zoned.try_cast(kind)
    return F.when(micros.isNotNull(), number).when(text.rlike(_DATE_AND_TIME), written)


def payload_fields(parsed: Column, schema: T.StructType) -> Column:
    """Typed struct of what `parse_payload` has read."""
    record, fields = F.get(parsed, F.lit(0)), []
    for f in schema.fields:
        value = record.getField(f.name)
        if isinstance(f.dataType, _TIMES):
            kind = F.schema_of_variant(value)
            seconds = F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
            words = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
            value = _time(f.dataType, F.when(F.abs(seconds) <= _MOST_SECONDS, seconds * 1_000_000), words)
        fields.append(value.alias(f.name))
    return F.when(_whole(parsed), F.struct(*fields)).otherwise(F.lit(None).cast(schema))


def decode_payload(text: Column | str, schema: T.StructType, raw_controls: bool = True) -> Column:
    """Typed struct of a payload; all fields NULL unless it is one JSON object."""
    return payload_fields(parse_payload(text, schema, raw_controls), schema)


def _nearest_name(entries: Column, name: str) -> Column:
    """The value of the field of exactly this name (the last one, as in strict decoding), else of the first in any case."""
    exact = F.filter(entries, lambda entry: entry["key"] == name)
    alike = F.filter(entries, lambda entry: F.lower(entry["key"]) == name.lower())
    return F.coalesce(F.get(exact, F.size(exact) - 1), F.get(alike, F.lit(0)))


def parse_leniently(text: Column | str) -> Column:
    """The fields of a payload in their order, as (key, kind, text); NULL unless it is one JSON object.

    A leading byte-order mark and raw control characters don't matter.
    """
    t = F.btrim(F.regexp_replace(_col(text), "^\ufeff", ""), F.lit(_SPACE))
    entries = F.map_entries(F.from_json(t, _VALUE_MAP, JSON_READ_OPTIONS))

    def told(entry: Column) -> Column:
        kind, words = F.schema_of_variant(entry["value"]), F.try_variant_get(entry["value"], "$", "string")
        return F.struct(entry["key"].alias("key"), kind.alias("kind"), words.alias("text"))

    return F.when(is_json_object(t), F.transform(entries, told))


def lenient_values(entries: Column, schema: T.StructType) -> Column:
    """The value for each field, with its type as sent: that of its exact name, or else the first one of its name in any case."""
    return F.when(entries.isNotNull(), F.struct(*(_nearest_name(entries, name).alias(name) for name in schema.fieldNames())))


def recovered_fields(values: Column, schema: T.StructType) -> Column:
    """Typed struct of `lenient_values`.

    Text that is exactly a number counts as that number, and any number for a time is in epoch seconds or, if it is
    large, milliseconds.
    """
    fields = []
    for f in schema.fields:
        value = values.getField(f.name)
        kind, words = value.getField("kind"), value.getField("text")
        number = kind.isin("BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
        digits = F.when(number | ((kind == "STRING") & words.rlike(_NUMBER)), words)
        if isinstance(f.dataType, _TIMES):
            exactly = digits.try_cast("decimal(38,9)")
            scaled = exactly * F.when(F.abs(exactly) >= _LEAST_MILLIS, 1_000).otherwise(1_000_000)
            micros = F.when(F.abs(scaled) <= _MOST_MICROS, scaled.try_cast("bigint"))
            value = _time(f.dataType, micros, F.when(digits.isNull() & (kind == "STRING"), words))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            value = F.when(digits.rlike(r"^-?\d+$"), digits.try_cast(f.dataType))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            value = F.coalesce(digits, F.when(words.isin(*_NOT_FINITE), words)).try_cast("double").cast(f.dataType)
        else:
            value = words.try_cast(f.dataType)
        fields.append(value.alias(f.name))
    return F.when(values.isNotNull(), F.struct(*fields)).otherwise(F.lit(None).cast(schema))


def escaped_controls(text: Column | str) -> Column:
    """One JSON value with the raw control characters in its strings escaped; other text stays as it is."""
    t = _col(text)
    again = F.from_json(F.concat(F.lit("["), t, F.lit("]")), T.ArrayType(T.StringType()), JSON_READ_OPTIONS)
    return F.when(t.rlike(r"[\x00-\x1f]"), F.get(again, F.lit(0))).otherwise(t)


def json_field_text(text: Column | str, field: str) -> Column:
    """The JSON value of one top-level field as text ('7' for 7, NULL for null or missing)."""
    return F.from_json(_col(text), _TEXT_MAP, JSON_READ_OPTIONS).getItem(field)


def encode_record(*cols: Column | str) -> Column:
    """UTF-8 JSON text of a record, JSON nulls kept and timestamps to the microsecond."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), JSON_WRITE_OPTIONS)
