"""Test the array helpers against NumPy reference results."""

import numpy as np
import pytest

from tickbook.llm import arrays


@pytest.mark.parametrize("lowest", [0, 2**40, 2**62])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_distinct_matches_numpy_for_values_differing_only_in_low_bits(lowest, size):
    values = lowest + np.random.default_rng(0).integers(0, 900, size)
    for actual, expected in zip(
        arrays.distinct(values), np.unique(values, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("kind", [np.int16, np.int32, np.uint32])
def test_sequence_compression_round_trip(kind):
    sequences = [
        [0, np.iinfo(kind).max, np.iinfo(kind).min, 256],
        [],
        [0],
        list(range(3000)),
    ]
    values = np.array([value for sequence in sequences for value in sequence], kind)
    compressed = arrays.compress_sequences(
        values, arrays.lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    assert [
        arrays.decompress_sequence(data, kind).tolist() for data in compressed
    ] == sequences
