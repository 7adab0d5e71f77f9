"""Test shard assignment against a greedy min-heap reference that assigns one group at a time."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edge_case_documents, sample, table
from tests.support import assert_rows_equal, sample_dir
from tickbook.llm.sharding import (
    assign_shards,
    allocate_groups,
    sharding_query,
    write_shards,
)


def reference_greedy_loads(loads, weights):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    for weight in sorted(weights, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + weight, heap[0][1]))
    return [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


def assert_valid_shard_assignment(result, rows, n_shards):
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    assignments = result.select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    ).collect()
    assert_rows_equal(
        [row[:3] for row in assignments],
        [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in contents],
    )
    weights = [
        (len(data) + 8) * count
        for data, count in Counter(data for _, data in contents).items()
    ]
    loads = [0] * n_shards
    slots_by_shard = defaultdict(list)
    for row in assignments:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert loads == reference_greedy_loads([0] * n_shards, weights)
    assert len({(row.size, row.text_crc32, row.shard) for row in assignments}) == len(
        weights
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=6),
    st.integers(1, 20),
    st.integers(0, 100),
)
def test_bulk_group_allocation_matches_greedy_reference(loads, weight, n_groups):
    updated_loads = [
        load + weight * n_assigned
        for load, n_assigned in zip(loads, allocate_groups(loads, weight, n_groups))
    ]
    assert updated_loads == reference_greedy_loads(loads, [weight] * n_groups)


def test_assignment_handles_edge_cases_ties_and_skew(spark):
    rng = random.Random(0)
    rows = edge_case_documents() + [
        (doc_id, "hot" if doc_id % 3 else f"{doc_id:0{rng.randint(4, 6)}}")
        for doc_id in range(100, 3100)
    ]
    result = assign_shards(table(spark, rows), 5)
    assert_valid_shard_assignment(result, rows, 5)
    assert_rows_equal(assign_shards(table(spark, rows[::-1]).repartition(7), 5), result)


def test_sample_corpus_matches_reference(spark):
    result = sharding_query(spark, sample_dir("sf0.01"))
    assert_valid_shard_assignment(result, sample("documents"), 24)
    assert_rows_equal(result.select("law", "grown_shard").distinct(), [("bytes", None)])


def test_write_shards_colocates_sources_and_sorts_by_slot(spark, tmp_path):
    rows = [
        (index // 2, f"text {index // 4}", None, f"source {index // 10}")
        for index in range(40)
    ] + [(None, None)]
    write_shards(table(spark, rows), f"{tmp_path}/shards", shards=4, together="source")
    shards = [
        pq.read_table(shard_dir).to_pylist()
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for shard in shards for row in shard],
        [row[:2] for row in rows],
    )
    for shard in shards:
        assert [row["slot"] for row in shard] == list(range(len(shard)))
        assert len({row["doc_id"] // 5 for row in shard if row["text"]}) == 1
