"""Test that resharding preserves rows, balances sizes and minimizes data movement and rewrites."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishlake.errors import ConfigurationError
from dishlake.llm import queries
from dishlake.llm.sharding import ShardedCorpus, reshard_evenly, write_shards
from dishlake.llm.transfers import allocate_capacities, min_cost_flow, plan_transfers
from tests.llm.corpus import (
    index_by_id,
    documents,
    random_text,
    read_parquet_records,
    collect_sorted_tuples,
)


def assert_contiguous_positions(positions):
    slots_by_shard = defaultdict(list)
    for shard, slot in positions:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 99), max_size=7),
    st.lists(st.integers(1, 5), min_size=1, max_size=7),
)
def test_transfers_move_only_data_over_capacity(old_sizes, weights):
    capacities = allocate_capacities(sum(old_sizes), weights)
    transfers = plan_transfers(
        dict(enumerate(old_sizes)), capacities, {0: "a", 2: "a", 3: "b"}
    )
    for shard, size in enumerate(old_sizes):
        assert sum(n for (source, _), n in transfers.items() if source == shard) == size
    for shard, capacity in enumerate(capacities):
        assert (
            sum(n for (_, target), n in transfers.items() if target == shard)
            == capacity
        )
    unmoved_size = sum(
        n for (source, target), n in transfers.items() if source == target
    )
    assert unmoved_size == sum(map(min, old_sizes, capacities))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), min_size=16, max_size=16))
def test_min_cost_flow_finds_optimal_assignment(costs):
    arcs = {(n // 4, 4 + n % 4): (1, cost) for n, cost in enumerate(costs)}
    arcs |= {arc: (1, 0) for n in range(4) for arc in (("in", n), (4 + n, "out"))}
    min_cost = min(
        sum(costs[4 * n + m] for n, m in enumerate(p)) for p in permutations(range(4))
    )
    assert (
        sum(arcs[arc][1] * n for arc, n in min_cost_flow(arcs, "in", "out").items())
        == min_cost
    )


def test_transfers_prefer_same_zone_and_require_sufficient_capacity():
    zones = {0: "east", 1: "west", 2: "west", 3: "east"}
    assert set(plan_transfers({0: 8, 1: 8}, [4] * 4, zones)) == {
        (0, 0),
        (0, 3),
        (1, 1),
        (1, 2),
    }
    with pytest.raises(ValueError, match="don't fit"):
        plan_transfers({0: 9}, [4, 4])


def test_sample_documents_are_balanced_across_eight_shards(spark, data_dir):
    docs = read_parquet_records(data_dir, "documents")
    assignments = index_by_id(queries.balanced_shards(spark, data_dir))
    sizes, shard_by_text = Counter(), {}
    for doc in docs:
        row, text_bytes = assignments[doc["doc_id"]], (doc["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert shard_by_text.setdefault(text_bytes, row["shard"]) == row["shard"]
        sizes[row["shard"]] += row["size"]
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )
    assert_contiguous_positions(
        (row["shard"], row["slot"]) for row in assignments.values()
    )


def test_adding_shard_moves_proportional_share_and_reuses_other_files(spark, tmp_path):
    rng = random.Random(2)
    docs = documents(
        spark, [(n, random_text(rng, rng.randint(5, 30))) for n in range(3000)]
    )
    old_corpus = write_shards(docs, str(tmp_path), 3)
    # Simulate the directory left behind by an interrupted run.
    (tmp_path / "layouts" / "000001-unfinished").mkdir()
    new_corpus = reshard_evenly(ShardedCorpus(spark, str(tmp_path)), 4)
    before = index_by_id(old_corpus.read())
    after = index_by_id(new_corpus.read())
    moved = [
        row for doc_id, row in after.items() if row["shard"] != before[doc_id]["shard"]
    ]
    assert {row["shard"] for row in moved} == {3}
    assert new_corpus.sizes[3] == pytest.approx(
        sum(old_corpus.sizes.values()) / 4, rel=0.01
    )
    files = [
        set(collect_sorted_tuples(corpus.manifest.select("batch", "shard", "part")))
        for corpus in (old_corpus, new_corpus)
    ]
    assert len(files[0] & files[1]) >= len(files[0]) / 2
    with pytest.raises(ConfigurationError):
        write_shards(docs, str(tmp_path), 3)


def test_reducing_shard_count_preserves_edge_case_rows_and_splits_skewed_group(
    spark, tmp_path
):
    rng = random.Random(3)
    rows = [(n, "the same made-up text " * 5) for n in range(1500)]
    rows += [(n, random_text(rng, 20)) for n in range(1500, 2000)]
    rows += [
        (None, None),
        (1, ""),
        (7, "twice"),
        (7, "twice"),
        (2000, random_text(rng, 3000)),
    ]
    docs = documents(spark, rows)
    docs_with_stale_columns = docs.selectExpr(
        "*", "'stale' AS shard", "'stale' AS Slot"
    )
    corpus = reshard_evenly(
        write_shards(docs_with_stale_columns, str(tmp_path / "a [b]"), 5), 3
    )
    assert collect_sorted_tuples(
        corpus.read().drop("shard", "slot")
    ) == collect_sorted_tuples(docs)
    assert_contiguous_positions(
        collect_sorted_tuples(corpus.read().select("shard", "slot"))
    )
    assert max(corpus.sizes.values()) < 1.15 * min(corpus.sizes.values())


def test_empty_corpus(spark, tmp_path):
    corpus = reshard_evenly(write_shards(documents(spark, []), str(tmp_path), 2), 3)
    assert corpus.read().isEmpty() and corpus.sizes == {}
