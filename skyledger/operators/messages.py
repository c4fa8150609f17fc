"""Serialise and deserialise observation records as JSON messages, in batch or streaming mode."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.functions import json_values
from skyledger.functions.logic import all_of, any_of, let
from skyledger.functions.measures import is_finite
from skyledger.functions.text import decode_json_bytes
from skyledger.operators.frames import built_once, with_fields
from skyledger.schemas import LOCATED_RECORD_SCHEMA, RECORD_SCHEMA

# The partition and offset that identify a message within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")


def encode(records: DataFrame) -> DataFrame:
    """Serialise each row to a UTF-8 JSON ``msg_value``, preserving column order and nulls."""
    json_text = F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"})
    double_columns = [name for name, dtype in records.dtypes if dtype == "double"]
    if double_columns:
        # Spark quotes NaN and infinities. Unquote them so they are not read back as strings.
        name_pattern = "|".join(map(re.escape, double_columns))
        quoted_pattern = rf'([{{,]"(?:{name_pattern})":)"(NaN|-?Infinity)"'
        has_non_finite = any_of(~is_finite(F.col(name)) for name in double_columns)
        json_text = F.when(
            has_non_finite, F.regexp_replace(json_text, quoted_pattern, "$1$2")
        ).otherwise(json_text)
    return records.select(json_text.cast("binary").alias("msg_value"))


def decode(
    messages: DataFrame,
    fields: Sequence[str] = LOCATED_RECORD_SCHEMA.names,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each message into exactly one row: the ``keep`` columns, then the record ``fields``.

    Missing or wrongly typed fields are null, as are all fields of an unparseable message. Nothing
    is range-checked, trimmed or dropped.
    """
    parsed, record = _record_parse_steps(*fields)
    return with_fields(messages, record, _parsed=parsed).select(*keep, *fields)


def decode_leniently(
    messages: DataFrame,
    fields: Sequence[str] = LOCATED_RECORD_SCHEMA.names,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`decode`, but recover what Spark's JSON parser can from malformed messages.

    Invalid bytes become U+FFFD, and single quotes are allowed. NaN and infinities may be quoted
    or spelled ``+INF`` and ``-INF``. If a numeric field's key is duplicated, a wrongly typed value
    does not overwrite an earlier one.
    """
    schema = StructType([LOCATED_RECORD_SCHEMA[name] for name in fields])
    json_text = F.make_valid_utf8(F.col("msg_value").cast("string"))
    record = json_values.null_if_malformed(F.col("_parsed"), json_text)
    decoded = with_fields(
        messages, record, _parsed=json_values.parse_leniently(json_text, schema)
    )
    return decoded.select(*keep, *fields)


def decode_observations(messages: DataFrame) -> DataFrame:
    """Decode messages using the column names of the ``observations`` table."""
    return decode(messages).withColumnRenamed("timestamp", "ingest_ts")


def decode_with_keys(messages: DataFrame) -> DataFrame:
    """Decode each message and add ``json_keys``, its comma-separated keys in original order."""
    # The built-in function is faster, but returns null for messages that contain NaN.
    keys = F.coalesce(
        F.json_object_keys(_text()),
        json_values.get_member_names(json_values.parse_leading_object(_text())),
    )
    decoded = decode(messages, keep=["msg_value"])
    return decoded.select(
        *LOCATED_RECORD_SCHEMA.names, F.array_join(keys, ",").alias("json_keys")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded record, plus a ``reason`` and offending ``field_name`` if it is invalid.

    The reasons, in order of precedence, are ``empty``, ``unreadable``, ``missing_field`` and
    ``wrong_type``. An explicit null is a valid field value.
    """
    return with_fields(
        decode(messages, RECORD_SCHEMA.names, keep=messages.columns),
        _validation_error(),
    )


def value_bytes() -> Column:
    """Return the size of ``msg_value`` in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long")


@built_once
def _text() -> Column:
    return decode_json_bytes(F.col("msg_value"))


@built_once
def _record_parse_steps(*fields: str) -> tuple[Column, Column]:
    """Return the typed parse and a record expression that falls back to per-field parsing."""
    schema = StructType([LOCATED_RECORD_SCHEMA[name] for name in fields])
    fallback = let(
        json_values.parse_leading_object(_text()),
        lambda members: json_values.read_fields(members, schema),
    )
    record = F.coalesce(json_values.null_if_invalid(F.col("_parsed"), schema), fallback)
    return json_values.parse_typed(_text(), schema), record


@built_once
def _validation_error() -> Column:
    def build_error(reason: str, field_name: str | None = None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), F.lit(field_name).alias("field_name")
        )

    def find_first_error(members: Column) -> Column:
        error = F.when(value_bytes() == 0, build_error("empty"))
        error = error.when(members.isNull(), build_error("unreadable"))
        for name in RECORD_SCHEMA.names:
            error = error.when(
                ~json_values.has_member(members, name),
                build_error("missing_field", name),
            )
        for field in RECORD_SCHEMA:
            error = error.when(
                _has_type_mismatch(members, field),
                build_error("wrong_type", field.name),
            )
        return error

    # Skip reparsing a complete record if its time cannot have been coerced from a non-string value.
    is_complete = all_of(F.col(name).isNotNull() for name in RECORD_SCHEMA.names)
    is_known_valid = is_complete & F.col("raw_time").rlike("^[0-9]{4}-")
    return F.when(
        ~is_known_valid,
        let(json_values.parse_leading_object(_text()), find_first_error),
    )


def _has_type_mismatch(members: Column, field: StructField) -> Column:
    token = json_values.get_member(members, field.name)
    if isinstance(field.dataType, StringType):
        return ~json_values.is_string(token)
    return token.isNotNull() & F.col(field.name).isNull()
