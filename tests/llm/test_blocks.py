"""Tests that block boundaries depend only on the rows, not on how Spark batches them."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickbook.llm.blocks import ROW_BYTES, iter_blocks


def reference_blocks(texts, block_bytes):
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len((text or "").encode()) + ROW_BYTES
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.text("aé🙂", max_size=80), max_size=6), max_size=6
    ),
    st.integers(0, 400),
)
def test_blocks_are_independent_of_batch_boundaries(batches, block_bytes):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    actual = [
        block["text"].to_pylist() for block in iter_blocks(record_batches, block_bytes)
    ]
    assert actual == list(
        reference_blocks([text for texts in batches for text in texts], block_bytes)
    )
