"""Encoding and decoding of the chat records carried on the topic.

A record's value is a UTF-8 JSON object with the keys ``channel`` and
``message``. Decoding is lenient in the way Spark's JSON reader is: single
quotes are accepted, text after the first complete object is ignored and a
repeated key keeps its last value. Anything that is not one JSON object gives
nulls in both fields; the row is never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = f"channel STRING, message STRING, {CORRUPT} STRING"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Payload classes, in the order they are tested.
NULL_VALUE = "null_value"
BAD_ENCODING = "bad_encoding"
BAD_SYNTAX = "bad_syntax"
NO_CHANNEL = "no_channel"
NO_MESSAGE = "no_message"
EMPTY_MESSAGE = "empty_message"
OK = "ok"
PAYLOAD_CLASSES = [NULL_VALUE, BAD_ENCODING, BAD_SYNTAX, NO_CHANNEL, NO_MESSAGE, EMPTY_MESSAGE, OK]


def decode_value(value: Column) -> Column:
    """Payload bytes as text. A cast never fails: invalid UTF-8 passes through."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """Struct of ``channel``, ``message`` and the raw text of a payload that is
    not a JSON object (``_corrupt_record``)."""
    return F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_json_object(parsed: Column) -> Column:
    """True when the parsed payload was one JSON object (``{}`` included)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def payload_class(value: Column, parsed: Column) -> Column:
    """First matching class of a record: see :data:`PAYLOAD_CLASSES`."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(decode_value(value)), F.lit(BAD_ENCODING))
        .when(~is_json_object(parsed), F.lit(BAD_SYNTAX))
        .when(parsed["channel"].isNull(), F.lit(NO_CHANNEL))
        .when(parsed["message"].isNull(), F.lit(NO_MESSAGE))
        .when(parsed["message"] == F.lit(""), F.lit(EMPTY_MESSAGE))
        .otherwise(F.lit(OK))
    )


def encode_record(channel: Column, message: Column) -> Column:
    """UTF-8 JSON bytes of ``{"channel": ..., "message": ...}``; nulls are
    written as JSON null, never omitted."""
    obj = F.struct(channel.alias("channel"), message.alias("message"))
    return F.to_json(obj, {"ignoreNullFields": "false"}).cast("binary")


def encode_json(struct_col: Column, utc_timestamps: bool = True) -> Column:
    """UTF-8 JSON bytes of any struct, nulls kept, times as ISO 8601 in UTC."""
    options = {"ignoreNullFields": "false"}
    if utc_timestamps:
        options.update(
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
        )
    return F.to_json(struct_col, options).cast("binary")
