"""Reference JSON parsing based on Python's ``json`` module, and input generators for fuzzing."""

import json
import random

_JSON_LITERALS = [
    *[
        "0",
        "-0",
        "3",
        "3.0",
        "-1.5",
        "1e2",
        "2147483647",
        "2147483648",
        "9223372036854775808",
    ],
    *[
        "NaN",
        "-Infinity",
        "true",
        "false",
        "null",
        '""',
        '" "',
        '"3"',
        '"NaN"',
        '"null"',
        '"{}"',
    ],
    *["+INF", "Infinity", '"+INF -INF +Infinity"'],
    *[
        "[]",
        "{ }",
        '[1, "a\\" b"]',
        '{"b": " é", "a": [null]}',
        '"a\\\\"',
        '"\\u0022 x\\\\u0022 "',
    ],
]


def random_json_object(
    rng: random.Random, keys: list[str], values: list[str] = _JSON_LITERALS
) -> str:
    """Generate a JSON object with most of ``keys``, some duplicated, and mixed-type values."""
    sampled_keys = [key for key in keys if rng.random() < 0.93] + rng.choices(
        keys + ["other"], k=2
    )
    rng.shuffle(sampled_keys)
    whitespace = rng.choice(["", " ", "\n\t"])
    return (
        "{"
        + ",".join(
            f'{whitespace}"{key}"{whitespace}:{rng.choice(values)}'
            for key in sampled_keys
        )
        + "}"
    )


def maybe_corrupt(rng: random.Random, text: str) -> str:
    """Return ``text`` unchanged, truncated, extended, or with a character replaced or inserted."""
    position = rng.randrange(len(text))
    junk_char = rng.choice("{}[]\",:'\\ x\t")
    mutations = [
        text[:position],
        text[:position] + junk_char + text[position + 1 :],
        text[:position] + junk_char + text[position:],
        text + rng.choice([junk_char, "] x", ",{}", ',{"seal":1}]', " \r\n", text]),
    ]
    return rng.choice([text] * 4 + mutations)


def as_double(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def as_integer(value, bits: int = 32) -> int | None:
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def to_json_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_leading_object(text: str) -> dict | None:
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
