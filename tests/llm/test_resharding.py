"""Tests for resharding: min-cost flow against brute force, and round trips of the written shards."""

import itertools
import json
import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import plans
from skyledger.llm.flows import Arc, find_min_cost_flow_paths
from skyledger.llm.resharding import (
    MANIFEST_FILE,
    ShardTransfer,
    plan_transfers,
    reshard,
)
from tests.support import assert_rows_equal, read_table_rows


def test_min_cost_flow_finds_optimal_assignment():
    rng = random.Random(1)
    for _ in range(50):
        costs = [[rng.randint(0, 9) for _ in range(5)] for _ in range(5)]
        arcs = [Arc(i, f"to{j}", 1, costs[i][j]) for i in range(5) for j in range(5)]
        arcs += [
            arc
            for i in range(5)
            for arc in (Arc("s", i, 1, 0), Arc(f"to{i}", "t", 1, 0))
        ]
        paths = list(find_min_cost_flow_paths(arcs, "s", "t"))
        min_cost = min(
            sum(map(list.__getitem__, costs, p))
            for p in itertools.permutations(range(5))
        )
        assert (
            len(paths) == 5
            and sum(costs[p[1]][int(p[2][2:])] for p, _ in paths) == min_cost
        )


def test_transfer_plan_minimises_cross_shard_and_cross_site_bytes():
    rng = random.Random(2)
    for _ in range(200):
        old_sizes = [rng.randint(0, 50) for _ in range(rng.randint(1, 8))]
        new_sizes = Counter(rng.choices(range(rng.randint(1, 8)), k=sum(old_sizes)))
        sites = {shard: rng.choice("ab") for shard in range(8)}
        transfers = plan_transfers(
            old_sizes, [new_sizes[shard] for shard in range(8)], sites
        )
        assert [
            sum(t.size for t in transfers if t.old == k) for k in range(len(old_sizes))
        ] == old_sizes
        assert all(
            sum(t.size for t in transfers if t.new == k) == new_sizes[k]
            for k in range(8)
        )
        surplus = [
            size - new_sizes[shard]
            for shard, size in enumerate(old_sizes + [0] * (8 - len(old_sizes)))
        ]
        assert sum(t.size for t in transfers if t.old != t.new) == sum(
            n for n in surplus if n > 0
        )
        cross_site_bytes = abs(
            sum(n for shard, n in enumerate(surplus) if sites[shard] == "a")
        )
        assert (
            sum(t.size for t in transfers if sites[t.old] != sites[t.new])
            == cross_site_bytes
        )
    with pytest.raises(ValueError, match="too small"):
        plan_transfers([5], [2, 2])


def test_writes_only_changed_shards_and_preserves_row_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skyledger.llm.resharding._ROWS_PER_PAGE", 4)
    input_dir = tmp_path / "old shards"
    input_dir.mkdir()
    for shard, ids in enumerate([range(10), range(10, 36), range(36, 40)]):
        table = pa.table({"doc_id": ids, "text": ["ééééx"] * len(ids)})
        pq.write_table(table, input_dir / f"{shard}.parquet")
    result = reshard(spark.read.parquet(str(input_dir)), [1] * 4, f"{tmp_path}/new")

    moves = [transfer for transfer in result.transfers if transfer.old != transfer.new]
    assert moves == [ShardTransfer(1, 2, 60), ShardTransfer(1, 3, 100)]
    manifest = json.loads((tmp_path / "new" / MANIFEST_FILE).read_text())
    assert manifest["untouched"] == {"0": result.untouched[0]}
    assert list(result.untouched) == [0] and len(list(input_dir.iterdir())) == 3
    assert {path.name for path in tmp_path.glob("new/shard*")} == {
        "shard=1",
        "shard=2",
        "shard=3",
    }
    expected_order = [*range(20), *range(36, 40), *range(20, 36)]
    expected = [
        (doc_id, *divmod(position, 10))
        for position, doc_id in enumerate(expected_order)
    ]
    assert_rows_equal(result.docs.select("doc_id", "shard", "slot"), expected)


def test_resharded_sample_is_complete_and_balanced_with_contiguous_slots(
    spark, sample_data
):
    data_dir = sample_data / "sf0.01"
    sharded_df = plans.balanced_shards(spark, str(data_dir))
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    rows = sharded_df.collect()
    mean_shard_size = sum(row.size for row in rows) / 16
    max_doc_size = max(row.size for row in rows)
    for shard in range(16):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_doc_size
        )
