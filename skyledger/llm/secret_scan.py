"""Detect credentials in text, using regexes for known formats and entropy for unknown ones.

The scan is a single column expression, so it needs no shuffle and supports streaming DataFrames.
A null or empty text has no secrets.

Each row is scanned in full and independently, regardless of ids or duplicates. Empty input produces
empty output. Other columns pass through, unless an output column of the same name overwrites them.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import let
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.expressions import prefix_sums
from skyledger.operators.frames import require_columns


class SecretPattern(NamedTuple):
    """A regex rule that flags matches whose capture ``group`` is at least ``least_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule that flags runs of ``alphabet`` where a ``window`` reaches ``least_bits``."""

    kind: str
    alphabet: str
    window: int
    least_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass("entropy_base36", string.ascii_lowercase + string.digits, 24, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# High-entropy false positives: numbers, plain words and paths, UUIDs, integrity hashes, alphabet
# sequences and placeholders.
ALLOW_LIST = (
    "^[0-9]+$",
    "^[A-Z]?[a-z/_-]+$",
    "^[A-Z/_-]+$",
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^sha(1|256|384|512)-",
    "(?i:abcdefghij|0123456789)",
    "(?i:example|placeholder|changeme|redacted)",
    # URLs and code identifiers: these contain a word, but no digits between letters and no run of
    # one or two lowercase letters between uppercase ones. This also suppresses about 1 in 1,000
    # base64 keys of 24 characters, and 1 in 10,000 of 32 characters.
    "^(?=.*[a-z]{4})(?!.*(?:[A-Za-z][0-9]++[A-Za-z]|[A-Z][a-z]{1,2}[A-Z]))",
)

# Sums of logarithms use fixed-point integers to avoid accumulating floating-point error.
_FIXED_POINT_SCALE = 2**40


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: structs of ``kind``, ``start``, ``end`` and the peak entropy in ``bits``.

    Positions are zero-based code point offsets, end exclusive. Spans are sorted by start and then
    by detector order, with the regex rules in ``shapes`` first. Within a kind, matches are leftmost
    and non-overlapping. The allow list suppresses entropy findings that contain a match of any of
    its patterns; regex findings are always reported.
    """
    require_columns(docs, "text")
    kinds = F.lit([detector.kind for detector in (*shapes, *classes)])

    def scan(text: Column) -> Column:
        span_arrays = [
            _find_pattern_spans(text, rule, order) for order, rule in enumerate(shapes)
        ]
        span_arrays += [
            _find_high_entropy_spans(text, character_class, allow_list, order)
            for order, character_class in enumerate(classes, len(shapes))
        ]
        return F.transform(
            F.sort_array(F.concat(*span_arrays)),
            lambda span: F.struct(
                kinds[span["order"]].alias("kind"),
                *[span[name].alias(name) for name in ("start", "end", "bits")],
            ),
        )

    return docs.withColumn("secrets", let(text_or_empty(), scan))


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, of any ``window`` consecutive characters.

    The entropy of a window is ``log2(window) - sum(c * log2(c)) / window`` over its character
    counts ``c``. Each sliding step updates two counts, and therefore two terms of the sum. The
    window is initialized with a padding code and is scored only once it contains no padding.
    """
    terms = [
        round(c * math.log2(c or 1) * _FIXED_POINT_SCALE) for c in range(window + 1)
    ]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def build_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, i - window), F.lit(0)).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    def equals_as_int(left: Column, right: Column) -> Column:
        return (left == right).cast("int")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        retained_count = counts[incoming] - equals_as_int(incoming, outgoing)
        total = (
            acc["total"]
            - term_deltas[counts[outgoing] - 1]
            + term_deltas[retained_count]
        )
        return make_state(
            F.transform(
                counts,
                lambda n, code: n
                + equals_as_int(code, incoming)
                - equals_as_int(code, outgoing),
            ),
            total,
            F.least(acc["least"], F.when(step["is_full"], total)),
        )

    codes = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(alphabet))
    )
    init_counts = F.concat(
        F.array(F.lit(window)), F.array_repeat(F.lit(0), len(alphabet))
    )
    init_total = F.lit(terms[-1]).cast("long")
    min_total = F.aggregate(
        let(codes, build_steps),
        make_state(init_counts, init_total, init_total),
        slide_window,
    )["least"]
    return F.round(
        math.log2(window) - min_total / float(window * _FIXED_POINT_SCALE), 9
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, order: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(value) >= rule.least_length

    matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return F.transform(
        matches, lambda match: _match_to_span(match, order, F.lit(None).cast("double"))
    )


def _find_high_entropy_spans(
    text: Column, rule: CharacterClass, allow_list: Sequence[str], order: int
) -> Column:
    escaped_chars = "".join(rf"\x{{{ord(char):x}}}" for char in rule.alphabet)
    candidates = _find_matches(text, f"[{escaped_chars}]{{{rule.window},}}")
    if allow_list:
        allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_regex)
        )
    scored_spans = F.transform(
        candidates,
        lambda match: _match_to_span(
            match, order, max_window_entropy(match["value"], rule.alphabet, rule.window)
        ),
    )
    return F.filter(scored_spans, lambda span: span["bits"] >= rule.least_bits)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end`` offset, a prefix sum of gap and match lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(values) > 0, prefix_sums(lengths)).otherwise(F.array())
        return F.zip_with(
            values, ends, lambda v, end: F.struct(v.alias("value"), end.alias("end"))
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _match_to_span(match: Column, order: int, bits: Column) -> Column:
    return F.struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        F.lit(order).alias("order"),
        match["end"].alias("end"),
        bits.alias("bits"),
    )
