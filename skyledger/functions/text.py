"""Text encoding and decoding for URL query strings and message payloads."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def form_encode(value: Column) -> Column:
    """URL-encode a query value, preserving letters, digits and ``_.-~``. Spaces become ``+``."""
    # Java's encoder follows an older standard, which keeps "*" and escapes "~".
    encoded = F.replace(F.url_encode(value), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def build_query_string(parameters: Mapping[str, Column]) -> Column:
    """Join ``name=value`` pairs with ``&`` in the given order, omitting null values."""
    pairs = [
        F.concat(F.lit(f"{name}="), form_encode(value))
        for name, value in parameters.items()
    ]
    return F.concat_ws("&", *pairs)


def json_escape(character: str) -> str:
    """Return the JSON Unicode escape sequence for a character."""
    return f"\\u{ord(character):04x}"


def decode_json_bytes(value: Column) -> Column:
    """Decode bytes as UTF-8 for JSON parsing.

    Invalid bytes are replaced with a control character that is illegal in JSON. The value containing
    them then fails to parse instead of passing with U+FFFD, while invalid bytes in trailing content
    have no effect.
    """
    text = value.cast("string")
    replacement = F.lit(_REPLACEMENT_CHARACTER)
    repaired = F.make_valid_utf8(
        F.replace(text, replacement, F.lit(json_escape(_REPLACEMENT_CHARACTER)))
    )
    marked_invalid = F.replace(repaired, replacement, F.lit("\x01"))
    return F.when(F.is_valid_utf8(text), text).otherwise(marked_invalid)
