"""Tests for message encoding, decoding and validation. The malformed messages are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.operators.messages import (
    decode,
    decode_leniently,
    encode,
    validate_messages,
)
from skyledger.plans.archiving import decode_messages
from skyledger.schemas import LOCATED_RECORD_SCHEMA, RECORD_SCHEMA
from skyledger.sources.tables import read_table
from tests import json_model
from tests.support import assert_rows_equal, create_df, make_message, get_physical_plan

NAN = float("nan")
NULL_RECORD = (None,) * 5

DECODE_CASES = [
    (
        '{"timestamp":1753272000.25,"temperature":12.3,"weathercode":3,"is_day":1,"raw_time":"t"}',
        (1753272000.25, 12.3, 3, 1, "t"),
    ),
    ('{"temperature":12,"windspeed":9.1}', (None, 12.0, None, None, None)),
    ('{"temperature":NaN,"timestamp":"NaN"}', (None, NAN, None, None, None)),
    ('{"temperature":"12.3","is_day":1}', (None, None, None, 1, None)),
    ('{"weathercode":3.0,"is_day":true,"raw_time":""}', (None, None, None, None, "")),
    ('{"weathercode":2147483648,"is_day":7}', (None, None, None, 7, None)),
    ('{"raw_time":1753272000}', (None, None, None, None, "1753272000")),
    ('{"raw_time":{ "b": 1, "a": "x" }}', (None, None, None, None, '{"b":1,"a":"x"}')),
    ('{"raw_time":" padded \\" "}', (None, None, None, None, ' padded " ')),
    ('{"Temperature":12.3," temperature":1}', NULL_RECORD),
    (
        '{"is_day":0,"is_day":1,"weathercode":1,"weathercode":"x"}',
        (None, None, None, 1, None),
    ),
    ('{"is_day":0}{"is_day":1}', (None, None, None, 0, None)),
    (b'{"is_day":0}\xff', (None, None, None, 0, None)),
    (
        b'{"raw_time":"\xef\xbf\xbd"}\xff',
        (None, None, None, None, "\N{REPLACEMENT CHARACTER}"),
    ),
    (b'{"is_day":0,"raw_time":"\xff"}', NULL_RECORD),
    ('{"is_day":0,"raw_time":{"a":tru}}', NULL_RECORD),
    ("{'is_day':0}", NULL_RECORD),
    ('{"timestamp":1.5,"temperature":', NULL_RECORD),
    ('[{"is_day":1}]', NULL_RECORD),
    ("not json", NULL_RECORD),
    (b"", NULL_RECORD),
    (None, NULL_RECORD),
]


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        "messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def test_decode_returns_one_row_per_message(spark):
    decoded_df = decode(
        create_messages_df(spark, [payload for payload, _ in DECODE_CASES]),
        RECORD_SCHEMA.names,
        ["msg_offset"],
    )
    assert_rows_equal(
        decoded_df, [(offset, *row) for offset, (_, row) in enumerate(DECODE_CASES)]
    )


def test_decode_matches_python_json_parser(spark):
    rng = random.Random(1)
    payloads = [
        json_model.maybe_corrupt(
            rng, json_model.random_json_object(rng, LOCATED_RECORD_SCHEMA.names)
        )
        for _ in range(20_000)
    ]
    records = [json_model.parse_leading_object(payload) or {} for payload in payloads]
    expected = [
        (
            offset,
            json_model.as_double(record.get("timestamp")),
            json_model.as_double(record.get("temperature")),
            json_model.as_integer(record.get("weathercode")),
            json_model.as_integer(record.get("is_day")),
            json_model.to_json_text(record.get("raw_time")),
            json_model.as_integer(record.get("location_id"), 64),
        )
        for offset, record in enumerate(records)
    ]
    assert_rows_equal(
        decode(create_messages_df(spark, payloads), keep=["msg_offset"]), expected
    )


def test_long_message_is_not_truncated(spark):
    long_text = "x" * 300_000
    messages_df = create_messages_df(
        spark, [{"note": long_text, "raw_time": long_text, "is_day": 1}]
    )
    assert_rows_equal(decode(messages_df, ["raw_time", "is_day"]), [(long_text, 1)])


def _optional_integers(bits: int):
    return st.none() | st.integers(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


RECORD_STRATEGY = st.tuples(
    st.none() | st.floats(),
    st.none() | st.floats(),
    _optional_integers(32),
    _optional_integers(32),
    st.none() | st.text() | st.sampled_from(["NaN", ',"temperature":"NaN"']),
    _optional_integers(64),
)


@settings(max_examples=8, deadline=None, database=None)
@given(records=st.lists(RECORD_STRATEGY, min_size=30, max_size=60))
def test_encode_decode_round_trip(spark, records):
    messages_df = encode(spark.createDataFrame(records, LOCATED_RECORD_SCHEMA))
    assert_rows_equal(decode(messages_df), records, tolerance=0)


def test_encode_keeps_null_fields_and_writes_nan_as_number(spark):
    records_df = spark.createDataFrame([(None, NAN, 3, None, "NaN")], RECORD_SCHEMA)
    payload = bytes(encode(records_df).first().msg_value).decode()
    assert list(json.loads(payload)) == RECORD_SCHEMA.names
    assert '"temperature":NaN' in payload and '"raw_time":"NaN"' in payload


def test_validation_reports_first_error(spark):
    valid_record = dict(
        timestamp=1, temperature=NAN, weathercode=None, is_day=0, raw_time="", other=[]
    )
    cases = [
        (valid_record, None, None),
        (None, "empty", None),
        (" ", "unreadable", None),
        ("[]", "unreadable", None),
        ({}, "missing_field", "timestamp"),
        ({"timestamp": "x", "temperature": 1}, "missing_field", "weathercode"),
        (valid_record | {"is_day": 1.0, "raw_time": 5}, "wrong_type", "is_day"),
        (valid_record | {"raw_time": 5}, "wrong_type", "raw_time"),
    ]
    result_df = validate_messages(
        create_messages_df(spark, [payload for payload, *_ in cases])
    )
    expected = [(offset, *case[1:]) for offset, case in enumerate(cases)]
    assert_rows_equal(result_df.select("msg_offset", "reason", "field_name"), expected)


def test_filtered_decode_has_no_extra_parsing_shuffle_or_python_udf(spark, odd_data):
    decoded_df = decode(read_table(spark, str(odd_data), "messages"))
    plan = get_physical_plan(
        decoded_df.filter("temperature > 0 and is_day = 1 and raw_time is not null")
    )
    assert plan.count("from_json(") == get_physical_plan(decoded_df).count("from_json(")
    assert plan.count("from_json(StructField") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_single_large_file_is_decoded_without_shuffle(spark, sample_data):
    assert (sample_data / "sf0.1" / "messages.parquet").stat().st_size > 512 << 10
    assert "Exchange" not in get_physical_plan(
        decode_messages(spark, f"{sample_data}/sf0.1")
    )


@pytest.mark.parametrize("token", ["+INF", "-INF", "INF", "+Infinity"])
def test_nonstandard_infinity_invalidates_message_unless_inside_string(spark, token):
    templates = [
        '"temperature":%s',
        '"other":[%s]',
        '"raw_time":"a %s"',
        '"raw_time":"\\%s"',
    ]
    messages_df = create_messages_df(
        spark, [f'{{"is_day":1,{template % token}}}' for template in templates]
    )
    decoded_df = decode(messages_df, keep=["msg_offset"]).select(
        "msg_offset", "is_day", "raw_time"
    )
    assert_rows_equal(
        decoded_df,
        [(0, None, None), (1, None, None), (2, 1, f"a {token}"), (3, None, None)],
    )


def test_lenient_decode_accepts_nonstandard_json_but_not_corrupt_messages(spark):
    infinity = float("inf")
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    cases = dict(DECODE_CASES) | {
        '{"temperature":NaN,"timestamp":"NaN"}': (NAN, NAN, None, None, None),
        '{"timestamp":+INF,"temperature":"-INF"}': (
            infinity,
            -infinity,
            None,
            None,
            None,
        ),
        '{"timestamp":"+Infinity","temperature":+Infinity}': (
            infinity,
            infinity,
            None,
            None,
            None,
        ),
        '{"is_day":0,"is_day":1,"weathercode":1,"weathercode":"x"}': (
            None,
            None,
            1,
            1,
            None,
        ),
        '{"is_day":0,"is_day":null,"timestamp":[{}],"weathercode":2}': (
            None,
            None,
            2,
            None,
            None,
        ),
        b'{"is_day":0,"raw_time":"\xff"}': (None, None, None, 0, replacement_char),
        "{'is_day':0}": (None, None, None, 0, None),
        "{'is_day':'x','raw_time':'t'}": (None, None, None, None, "t"),
    }
    decoded_df = decode_leniently(
        create_messages_df(spark, cases), RECORD_SCHEMA.names, ["msg_offset"]
    )
    assert_rows_equal(
        decoded_df, [(offset, *row) for offset, row in enumerate(cases.values())]
    )


def test_lenient_decode_uses_last_correctly_typed_value_for_duplicate_keys(spark):
    rng = random.Random(3)
    payloads = [
        json_model.maybe_corrupt(
            rng, json_model.random_json_object(rng, RECORD_SCHEMA.names[:4])
        )
        for _ in range(10_000)
    ]
    payloads = [
        payload for payload in payloads if "'" not in payload and "INF" not in payload
    ]

    def get_last_valid_value(payload: str, field_name: str, convert) -> float | None:
        if json_model.parse_leading_object(payload) is None:
            return None
        pairs, _ = json.JSONDecoder(object_pairs_hook=list).raw_decode(payload.lstrip())
        values = [
            NAN if value == "NaN" else value
            for key, value in pairs
            if key == field_name
        ]
        return [
            None,
            *(convert(v) for v in values if v is None or convert(v) is not None),
        ][-1]

    converters = {"temperature": json_model.as_double, "is_day": json_model.as_integer}
    expected = [
        (offset, *(get_last_valid_value(payload, *item) for item in converters.items()))
        for offset, payload in enumerate(payloads)
    ]
    decoded_df = decode_leniently(
        create_messages_df(spark, payloads), keep=["msg_offset"]
    )
    assert_rows_equal(decoded_df.select("msg_offset", *converters), expected)
