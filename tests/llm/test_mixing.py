"""Tests for source mixing: per-prefix error bounds and agreement with a slot-by-slot simulation."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import mixing
from skyledger.llm.mixing import (
    OTHER_SOURCES,
    compute_damped_weights,
    mix_sources,
    schedule_sources,
)
from tests.llm.support import create_documents_df


def simulate_mixing_order(shares: list[int], n_slots: int) -> list[int]:
    weights = [Fraction(s, sum(shares)) for s in shares]
    emitted = Counter()
    order = []
    for slot in range(n_slots):
        released = [
            k for k, w in enumerate(weights) if math.floor(emitted[k] / w) <= slot
        ]
        order.append(
            min(released, key=lambda k: math.ceil((emitted[k] + 1) / weights[k]))
        )
        emitted[order[-1]] += 1
        assert all(abs(emitted[k] - w * (slot + 1)) < 1 for k, w in enumerate(weights))
    return order


def create_documents_from_sources(spark, counts: dict):
    sources = Counter(counts).elements()
    return create_documents_df(
        spark, [(doc_id, "text", "en", source) for doc_id, source in enumerate(sources)]
    )


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.integers(1, 3) | st.integers(1, 40), min_size=1, max_size=8))
def test_periodic_schedule_matches_earliest_deadline_first(spark, shares):
    order = [
        row.lane
        for row in sorted(mixing.build_period_schedule(spark, shares).collect())
    ]
    assert order * 2 == simulate_mixing_order(shares, 2 * sum(shares))


@pytest.mark.parametrize("block_size", [1, 3])
def test_mix_follows_schedule_until_a_source_is_exhausted(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(mixing, "_LEAST_DOCS_PER_FILE", 30)
    docs = create_documents_from_sources(
        spark, {"a": 300, "b": 31, "barred": 5, "c": 40, "d": 10, None: 10}
    )
    weights = {"a": 70, "b": 15, "c": 10, OTHER_SOURCES: 5, "barred": 0}
    rows = schedule_sources(docs, weights, block_size).collect()
    mixed_rows = sorted(
        (r for r in rows if r.mix_position is not None), key=lambda r: r.mix_position
    )
    order = simulate_mixing_order([70, 15, 10, 5], 400)
    end_slot = [slot for slot, lane in enumerate(order) if lane == 1][31 // block_size]

    assert len(rows) == 396 and [r.mix_position for r in mixed_rows] == list(
        range(end_slot * block_size)
    )
    lanes = {"a": 0, "b": 1, "c": 2, "d": 3, None: 3}
    assert all(
        lanes[r.source] == order[r.mix_position // block_size] for r in mixed_rows
    )
    assert all(
        r.release <= r.mix_position // block_size < r.deadline for r in mixed_rows
    )
    assert {r.block for r in rows if r.source == "barred"} == {None}
    output_rows = mix_sources(docs.repartition(5), weights, block_size).collect()
    assert [r.doc_id for r in output_rows] == [r.doc_id for r in mixed_rows]


def test_large_sources_are_downsampled(spark):
    small_counts = {"a": 221, "b": 221, "c": 221, "x": 4, "y": 4, None: 4}
    docs = create_documents_from_sources(spark, {"hot": 900} | small_counts)
    quotas = {"hot": 450} | small_counts
    assert dict(compute_damped_weights(docs).collect()) == quotas
    mixed_counts = Counter(row.source for row in mix_sources(docs, quotas).collect())
    assert all(0 <= mixed_counts[source] - quotas[source] <= 2 for source in quotas)


def test_long_mix_fully_includes_sources_up_to_mean_size(spark):
    small_counts = {"a": 3_001, "b": 2_999, "c": 1_777, "rare": 1}
    docs = create_documents_from_sources(spark, small_counts | {"vast": 12_000})
    quotas = small_counts | {"vast": math.ceil(math.sqrt(12_000 * 19_778 / 5))}
    mixed_sources = [
        row.source for row in mix_sources(docs, compute_damped_weights(docs)).collect()
    ]
    assert {
        source: mixed_sources.count(source) for source in small_counts
    } == small_counts
    assert mixed_sources == [
        list(quotas)[lane]
        for lane in simulate_mixing_order(list(quotas.values()), len(mixed_sources))
    ]


def test_long_tail_sources_are_scheduled_by_individual_quota(spark):
    counts = {"hot": 3_000} | {f"mid{n:02}": 9 + n % 3 for n in range(40)}
    counts |= {f"rare{n:04}": 1 + n % 2 for n in range(1_100)} | {None: 1}
    docs = create_documents_from_sources(spark, counts)
    mean = sum(counts.values()) / len(counts)
    quotas = {
        name: min(n, math.ceil(math.sqrt(n * mean))) for name, n in counts.items()
    }
    total = sum(quotas.values())
    emitted = dict.fromkeys(quotas, 0)
    scheduled_df = schedule_sources(docs, compute_damped_weights(docs)).filter(
        "mix_position IS NOT NULL"
    )
    for slot, row in enumerate(
        sorted(scheduled_df.collect(), key=lambda r: r.mix_position)
    ):
        released = [
            name
            for name, quota in quotas.items()
            if emitted[name] * total // quota <= slot
        ]
        source = min(
            released,
            key=lambda name: math.ceil((emitted[name] + 1) * total / quotas[name]),
        )
        assert (row.mix_position, row.source, row.block) == (
            slot,
            source,
            emitted[source],
        )
        assert (
            row.weight == quotas[source] / total and row.release <= slot < row.deadline
        )
        emitted[source] += 1
    assert all(emitted[name] >= quota for name, quota in quotas.items())


@pytest.mark.parametrize(
    "rows", [[("a", 0.5)], [("a", -1.0)], [("a", None)], [(None, 1.0)] * 2]
)
def test_rejects_invalid_weights_dataframe(spark, rows):
    weights = spark.createDataFrame(rows, "source string, weight double")
    with pytest.raises(ValueError):
        schedule_sources(create_documents_df(spark, []), weights)


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}, {"a": 1, "b": 10**9}])
def test_rejects_invalid_weights_dict(spark, weights):
    with pytest.raises(ValueError):
        schedule_sources(create_documents_df(spark, []), weights)
