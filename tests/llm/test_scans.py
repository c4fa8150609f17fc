"""Tests for secret and licence scans against pure-Python references. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise, product

import pytest

from skyledger.llm import plans
from skyledger.llm.licence_scan import scan_licences
from skyledger.llm.licence_templates import TEMPLATES
from skyledger.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LINE_ENDINGS = ["\n", "\r\n"]


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def reference_secret_scan(text: str) -> tuple:
    matches = {
        "assign": [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }

    def format_spans() -> str:
        spans = [
            (m.start(), f"{k}:{m.start()}:{m.end()}")
            for k in matches
            for m in matches[k]
        ]
        return ",".join(span for _, span in sorted(spans, key=lambda pair: pair[0]))

    regex_summary = (
        *map(len, matches.values()),
        hashlib.sha256(format_spans().encode()).hexdigest(),
    )
    for kind, alphabet, window_size, min_entropy in CHARACTER_CLASSES:
        matches[kind] = [
            match
            for match in re.finditer(f"[{re.escape(alphabet)}]{{{window_size},}}", text)
            if not any(re.search(pattern, match[0]) for pattern in ALLOW_LIST)
            if max(map(entropy, re.findall(f"(?=(.{{{window_size}}}))", match[0])))
            > min_entropy - 1e-9
        ]
    return *regex_summary, format_spans()


def test_secret_spans_match_regex_and_entropy_reference(spark, tmp_path):
    rng = random.Random(1)
    alphabets = [
        "0123456789abcdef",
        "ABCDEFGH234567",
        string.ascii_letters + "0123456789+/",
        "ab1",
    ]
    literals = [
        "AKIA",
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        ' : "',
        "example",
        *"=' 😀\n",
    ]

    def generate_fragment() -> str:
        random_text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(9, 45)))
        return rng.choice(
            [
                random_text,
                f" {random_text} ",
                rng.choice(literals),
                rng.choice(literals) + "=",
            ]
        )

    texts = EDGE_CASE_TEXTS + [
        "".join(generate_fragment() for _ in range(rng.randint(1, 25)))
        for _ in range(400)
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = plans.secret_spans(spark, str(tmp_path))
    assert_rows_equal(
        result_df,
        [
            (doc_id, *reference_secret_scan(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_detects_padded_high_entropy_substring_unless_allow_listed(spark):
    padded = "z" * 200 + "Zq8+Lm3/Xv7Rt1Kp9Wd4Hs6B" + "z" * 200
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    texts = [padded, f"{padded}EXAMPLE", uuid, "token=example12345"]
    result_df = scan_secrets(create_documents_df(spark, texts)).select(
        "doc_id", "secrets.kind"
    )
    assert_rows_equal(result_df, enumerate([["entropy_base64"], [], [], ["assign"]]))


def test_allow_list_matches_urls_and_class_names_but_few_random_keys(spark):
    non_secrets = [
        "code.test/Weather/quick-maps/pull/1853",
        "BucketedRandomProjectionLSHModel",
    ]
    docs = create_documents_df(spark, [*non_secrets, "quickBrownFoxesJump/" * 50_000])
    assert all(
        row.secrets for row in scan_secrets(docs.limit(2), allow_list=()).collect()
    )
    assert not any(row.secrets for row in scan_secrets(docs).collect())

    rng = random.Random(3)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=24)) for _ in range(50_000)]
    assert sum(bool(re.search("|".join(ALLOW_LIST), key)) for key in keys) < 50


def test_detects_lowercase_alphanumeric_keys_without_keyword(spark):
    # The keys are synthetic test data.
    rng = random.Random(4)
    alphabet = string.ascii_lowercase + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for size in (24, 32, 40)
        for _ in range(500)
    ]
    rows = scan_secrets(
        create_documents_df(spark, [f"use {key} here" for key in keys])
    ).collect()
    spans_by_id = {
        row.doc_id: {(span.start, span.end) for span in row.secrets} for row in rows
    }
    misses_by_length = Counter(
        len(key)
        for n, key in enumerate(keys)
        if (4, 4 + len(key)) not in spans_by_id[n]
    )
    assert (
        misses_by_length[24] <= 10
        and misses_by_length[32] <= 2
        and misses_by_length[40] <= 1
    )


def test_handles_document_with_many_secrets(spark):
    spans = (
        scan_secrets(create_documents_df(spark, ["é 0000000000000000" * 50_000]))
        .first()
        .secrets
    )
    assert [span.end for span in spans] == list(range(18, 900_001, 18))


def bigrams(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def reference_licence_scan(text: str, percent: int) -> tuple:
    template_bigrams = [(licence, bigrams(template)) for licence, template in TEMPLATES]
    blank_line = r"\n(?:[^\w\n]|_)*\n"
    no_list_marker = r"(?! *(?:[*-]|\(?\w[.)]) )"
    separators = (
        blank_line + no_list_marker,
        blank_line,
        "\n",
        rf"{blank_line}|[.!?]\s",
        r"\n|[.!?]\s",
    )
    matches = []
    for segment in map(
        bigrams, {text}.union(*(re.split(separator, text) for separator in separators))
    ):
        candidates = [
            (len(segment & template), len(segment) + len(template), licence)
            for licence, template in template_bigrams
        ]
        candidates = [
            (-2 * n / total, -n, name)
            for n, total, name in candidates
            if 200 * n >= percent * total
        ]
        matches += [
            (neg_overlap, neg_dice, name)
            for neg_dice, neg_overlap, name in sorted(candidates)[:1]
        ]
    if not matches:
        return None, None, []
    return min(matches)[2], -min(matches)[1], sorted({name for _, _, name in matches})


@pytest.mark.parametrize("percent", [80, 50])
def test_pruning_preserves_all_template_matches(spark, percent):
    rng = random.Random(2)
    texts = list(EDGE_CASE_TEXTS)
    for seed, (_, template) in enumerate(
        rng.sample(TEMPLATES, 60) + [*TEMPLATES[-12:]] * 5
    ):
        notice = replace_random_words(template, seed, rng.randint(0, 2))
        notice += " " + generate_text(seed, rng.randint(0, 3))
        separator = rng.choice(["\n", "\n\n", ". ", " "])
        texts.append(separator.join([generate_text(0, 9), notice, generate_text(1, 4)]))
    result_df = scan_licences(create_documents_df(spark, texts), percent=percent)
    expected = [
        (doc_id, *reference_licence_scan(text or "", percent))
        for doc_id, text in enumerate(texts)
    ]
    assert sum(row[1] is not None for row in expected) > 40
    assert_rows_equal(
        result_df.select("doc_id", "licence", "dice", "licences"), expected
    )


def test_ignores_comment_markers_and_distinguishes_licences(spark):
    licence_text = max(
        (text for licence, text in TEMPLATES if licence == "MIT"), key=len
    )
    texts = [
        "/* Copyright Somebody\n *\n * "
        + licence_text.replace(", ", ",\n * ")
        + "\n */\nint main();",
        "Some prose.\nLICENCED UNDER CC BY-NC 4.0\nAll rights reserved. More prose follows here.",
        "She was licensed under the old rules to drive a bus.",
    ]
    result_df = scan_licences(create_documents_df(spark, texts)).select(
        "doc_id", "licences"
    )
    assert_rows_equal(
        result_df,
        enumerate([["MIT"], ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"], []]),
    )


def test_multi_clause_licence_matches_and_takes_precedence_over_copyright_line(spark):
    texts, expected = [], []
    for licence in ("BSD-2-Clause", "BSD-3-Clause"):
        licence_text = max(
            (text for name, text in TEMPLATES if name == licence), key=len
        )
        for bullet, comment_prefix, line_ending in product(
            [r"\1.", " *", r"(\1)"], ["", "# ", " * "], LINE_ENDINGS
        ):
            clauses = re.sub(r" (\d)\. ", rf"\n\n{bullet} ", licence_text).replace(
                "holder", "owner"
            )
            document = f"Copyright Somebody\nAll rights reserved.\n\n{clauses}\n\n{generate_text(0, 120)}"
            expected.append(
                (len(texts), licence, [licence, "LicenseRef-All-Rights-Reserved"])
            )
            texts.append(
                line_ending.join(comment_prefix + line for line in document.split("\n"))
            )
    result_df = scan_licences(create_documents_df(spark, texts))
    assert_rows_equal(result_df.select("doc_id", "licence", "licences"), expected)


def test_identifies_long_licence_by_heading(spark):
    heading = (
        "   GNU {}GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n"
        + generate_text(0, 900)
    )
    result_df = scan_licences(
        create_documents_df(spark, [heading.format(""), heading.format("LESSER ")])
    )
    assert_rows_equal(
        result_df.select("doc_id", "licences"), enumerate([["GPL-3.0"], ["LGPL-3.0"]])
    )


def test_breaks_template_ties_by_licence_name(spark):
    templates = [
        ("b", "free to use"),
        ("a", "Free to use!"),
        ("c", "free"),
        ("d", None),
    ]
    result_df = scan_licences(
        create_documents_df(spark, ["free to use", "free"]), templates
    )
    assert_rows_equal(result_df.select("doc_id", "licence"), [(0, "a"), (1, None)])
