"""Strict, typed JSON parsing, built on ``from_json``.

Parsing directly into a typed struct is fast, and correct for clean input. Some edge cases are
ambiguous, though: a missing key looks like a null, ``"NaN"`` like ``NaN``, and a syntax error in
one field still leaves the others populated. This module therefore provides two paths:

* ``parse_typed*`` does the typed parse. :func:`null_if_invalid` and
  :func:`null_unless_valid_single_object` keep the result only if it is valid and unambiguous.
* :func:`parse_leading_object`, :func:`parse_single_object` and :func:`parse_nested_object` return
  an object's *members* as a map, for the few rows that need further validation. A map parse is
  strict and keeps every key, but cannot distinguish ``"3"`` from ``3``. Strings are therefore
  tagged first by inserting a space after every quote: it is ignored outside a string, so only
  strings begin with a space. The map's values are *tokens*, read with :func:`json_type` and
  :func:`cast_token`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.logic import all_of, is_not_true, let
from skyledger.functions.measures import is_finite
from skyledger.functions.text import json_escape

_MEMBERS_SCHEMA = "map<string,string>"
_MAX_TOKEN_LENGTH = str(2**31 - 1)
_LENIENT_OPTIONS = {"maxNumLen": _MAX_TOKEN_LENGTH, "maxStringLen": _MAX_TOKEN_LENGTH}
_STRICT_OPTIONS = {**_LENIENT_OPTIONS, "allowSingleQuotes": "false"}
_CORRUPT_RECORD_COLUMN = "_stumbled"
_STRING_TAG = " "
_EMPTY_TOKENS = ("false", "0", "-0", "0.0", "-0.0", _STRING_TAG, "[]", "{}")


def parse_typed(text: Column, schema: StructType) -> Column:
    """Parse the leading object in ``text`` with the schema, for :func:`null_if_invalid`."""
    return _parse_with_corrupt_record(
        _escape_nonstandard_infinities(text), schema, _STRICT_OPTIONS
    )


def parse_leniently(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with the schema and Spark's lenient rules, for :func:`null_if_malformed`."""
    return _parse_with_corrupt_record(text, schema, _LENIENT_OPTIONS)


def null_if_malformed(parsed: Column, text: Column) -> Column:
    """Return the leniently parsed fields as a struct, or null if the object has a syntax error."""
    is_well_formed = (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        | F.from_json(text, _MEMBERS_SCHEMA, _LENIENT_OPTIONS).isNotNull()
    )
    return F.when(is_well_formed, parsed.dropFields(_CORRUPT_RECORD_COLUMN))


def null_if_invalid(parsed: Column, schema: StructType) -> Column:
    """Return the parsed fields as a struct, or null if the record is corrupt or ambiguous."""
    return F.when(
        parsed[_CORRUPT_RECORD_COLUMN].isNull(), _null_if_ambiguous(parsed, schema)
    )


def parse_typed_single_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as one object with the schema, for :func:`null_unless_valid_single_object`."""
    items_type = ArrayType(StructType([*schema, StructField("seal", LongType())]))
    wrapped = F.concat(
        F.lit('{"items":'),
        _wrap_with_sentinels(text, _compute_sentinel(text)),
        F.lit("}"),
    )
    return parse_typed(wrapped, StructType([StructField("items", items_type)]))


def null_unless_valid_single_object(
    parsed: Column, text: Column, schema: StructType
) -> Column:
    """Return the parsed struct, or null if it is corrupt, ambiguous or has trailing content."""
    is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & _has_valid_sentinels(
        parsed["items"], _compute_sentinel(text)
    )
    return F.when(is_valid, _null_if_ambiguous(F.get(parsed["items"], 1), schema))


def parse_leading_object(text: Column) -> Column:
    """Return the leading object's members, ignoring trailing content; null if there is no object."""
    return F.from_json(_tag_strings(text), _MEMBERS_SCHEMA, _STRICT_OPTIONS)


def parse_single_object(text: Column) -> Column:
    """Return the members of ``text`` if it is exactly one JSON object, otherwise null."""
    sentinel = _compute_sentinel(text).cast("string")
    parsed = F.from_json(
        _wrap_with_sentinels(_tag_strings(text), sentinel),
        f"array<{_MEMBERS_SCHEMA}>",
        _STRICT_OPTIONS,
    )
    return let(
        parsed, lambda items: F.when(_has_valid_sentinels(items, sentinel), items[1])
    )


def is_single_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type."""
    wrapped = _wrap_with_sentinels(
        _escape_nonstandard_infinities(text), _compute_sentinel(text)
    )
    items = F.from_json(wrapped, "array<string>", _STRICT_OPTIONS)
    return F.slice(items, 3, 2).eqNullSafe(
        F.array(F.format_string('{"seal":%s}', _compute_sentinel(text)))
    )


def parse_nested_object(token: Column) -> Column:
    """Return the members of an object token, or null for any other token."""
    return F.from_json(
        F.when(token.startswith("{"), token), _MEMBERS_SCHEMA, _STRICT_OPTIONS
    )


def has_member(members: Column, key: str) -> Column:
    """Return whether the key is present, even if its value is null."""
    return F.map_contains_key(members, _STRING_TAG + key)


def get_member(members: Column, key: str) -> Column:
    """Return the token for a key. Takes the last duplicate, whereas a map lookup takes the first."""
    position_from_end = F.array_position(
        F.reverse(F.map_keys(members)), _STRING_TAG + key
    )
    return F.get(
        F.map_values(members), (F.size(members) - position_from_end).cast("int")
    )


def get_member_names(members: Column) -> Column:
    """Return the keys in source order, including duplicates."""
    return F.transform(
        F.map_keys(members), lambda key: _untag_strings(F.substr(key, F.lit(2)))
    )


def read_fields(members: Column, schema: StructType) -> Column:
    """Extract the schema's fields into a struct, with null for missing or mistyped members."""
    return F.struct(
        *[
            cast_token(get_member(members, f.name), f.dataType).alias(f.name)
            for f in schema
        ]
    )


def json_type(token: Column) -> Column:
    """Classify a token as null, string, object, array, boolean, integer (digits only) or float."""
    return (
        F.when(token.isNull(), "null")
        .when(is_string(token), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike("^-?[0-9]+$"), "integer")
        .otherwise("float")
    )


def is_string(token: Column) -> Column:
    """Return whether the token was a quoted string in the source JSON."""
    return token.startswith(_STRING_TAG)


def is_empty(token: Column) -> Column:
    """Return whether the token is missing, null, false, zero, or an empty string, array or object."""
    return token.isNull() | token.isin(*_EMPTY_TOKENS)


def cast_token(token: Column, data_type: DataType) -> Column:
    """Cast the token to ``data_type``, returning null on a type mismatch.

    Any number casts to a double, including NaN. ``3.0`` and numbers that overflow are not valid
    integers. Any value casts to a string, using its compact JSON text if necessary.
    """
    if isinstance(data_type, StructType):
        return let(
            parse_nested_object(token), lambda members: read_fields(members, data_type)
        )
    # Spark returns NaN and the infinities in quotes.
    non_string_value = F.when(~is_string(token), F.btrim(token, F.lit('"')))
    if isinstance(data_type, StringType):
        return _untag_strings(F.coalesce(non_string_value, F.substr(token, F.lit(2))))
    return non_string_value.try_cast(data_type.simpleString())


def _parse_with_corrupt_record(
    text: Column, schema: StructType, options: dict[str, str]
) -> Column:
    extended_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return F.from_json(
        text,
        extended_schema,
        {**options, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def _escape_nonstandard_infinities(text: Column) -> Column:
    """Prevent Spark from parsing ``INF``, ``+INF``, ``-INF`` and ``+Infinity`` as numbers.

    Unicode-escaping one of their letters preserves string values and is a syntax error elsewhere.
    """
    escaped = _replace_literal(text, "INF", "I" + json_escape("N") + "F")
    return _replace_literal(escaped, "+Inf", "+" + json_escape("I") + "nf")


def _null_if_ambiguous(value: Column, schema: StructType) -> Column:
    fields = [value[name].alias(name) for name in schema.names]
    return F.when(_is_unambiguous(value, schema), F.struct(*fields))


def _is_unambiguous(value: Column, data_type: DataType) -> Column:
    """Rule out NaN and the infinities, whose quoted and unquoted forms a typed parse conflates."""
    if isinstance(data_type, StructType):
        return all_of(
            _is_unambiguous(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType):
        return is_not_true(value.startswith('"'))
    return (
        value.isNull() | is_finite(value)
        if isinstance(data_type, DoubleType)
        else F.lit(True)
    )


def _compute_sentinel(text: Column) -> Column:
    return F.xxhash64(text)


def _wrap_with_sentinels(text: Column, sentinel: Column) -> Column:
    """Build ``[sentinel, text, sentinel]``, which parses as such only if the text is one value.

    ``from_json`` alone ignores trailing content. The sentinel contains a hash of the text, so the
    text cannot forge one to close the array early or open another.
    """
    item = F.concat(F.lit('{"seal":'), sentinel.cast("string"), F.lit("}"))
    return F.concat(F.lit("["), item, F.lit(","), text, F.lit(","), item, F.lit("]"))


def _has_valid_sentinels(items: Column, sentinel: Column) -> Column:
    first = F.get(items, 0)["seal"]
    last = F.get(items, 2)["seal"]
    return (F.size(items) == 3) & (first == sentinel) & (last == first)


def _tag_strings(text: Column) -> Column:
    # Unicode-escaped quotes must be tagged too, or untagging would remove a real space.
    text = _escape_nonstandard_infinities(text)
    escaped_quote = json_escape('"')
    normalized = _replace_literal(
        _replace_literal(text, "\\" * 2, json_escape("\\")), escaped_quote, '\\"'
    )
    return _replace_literal(
        F.when(text.contains(escaped_quote), normalized).otherwise(text),
        '"',
        '"' + _STRING_TAG,
    )


def _untag_strings(text: Column) -> Column:
    return _replace_literal(text, '"' + _STRING_TAG, '"')


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
