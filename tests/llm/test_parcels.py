"""Tests for routing values to shards through single-stage and multi-stage shuffles."""

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import assert_rows_equal
from tickbook.llm import parcels
from tickbook.llm.blocks import map_blocks


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_routes_each_value_exactly_once_with_bounded_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    batch_by_shard = parcels.parcels

    def route_block(block):
        values = block["doc_id"].to_numpy()
        return batch_by_shard(values % 20, 20, value=values)

    def aggregate_shard(value):
        return {"remainders": [np.unique(value % 20)], "total": [value.sum()]}

    docs = table(spark, [(doc_id, "") for doc_id in range(500)])
    routed = map_blocks(
        docs, route_block, f"{parcels.ROUTING_SCHEMA}, value array<bigint>"
    )
    shard_totals = parcels.map_shards(
        routed, 20, aggregate_shard, "remainders array<bigint>, total bigint"
    )
    assert_rows_equal(
        shard_totals,
        [([remainder], sum(range(remainder, 500, 20))) for remainder in range(20)],
    )
    assert routed.count() <= 3 * fan_out
