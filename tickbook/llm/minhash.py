"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2021)."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickbook.llm import arrays
from tickbook.llm.words import split_words, hash_windows

# Shingles are hashed into this many dimensions before they are permuted.
DIMENSIONS = 2**20
_ROW_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and per-text offsets.

    A-Z are lowercased. A text with fewer than ``width`` words has one shingle, or none if it is null or has no words.
    """
    words = split_words(texts, lower=True)
    padded_offsets = arrays.lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    starts, offsets = arrays.sliding_windows(padded_offsets, width)
    shingles = hash_windows(padded, width)[starts]
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_mask = arrays.run_start_mask(shingles, arrays.parent_indices(offsets))
    return shingles[distinct_mask], arrays.lengths_to_offsets(
        arrays.sums(distinct_mask, offsets)
    )


def two_permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation, which removes structure from the sets, and the one shifted per coordinate."""
    generator = np.random.default_rng(seed)
    return generator.permutation(DIMENSIONS).astype(np.int32), generator.permutation(
        DIMENSIONS
    ).astype(np.int32)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: tuple, length: int
) -> np.ndarray:
    """Return one signature per set. Value k is the set's minimum under the second permutation circularly shifted by k."""
    initial, circulant = permutations
    shifts = sliding_window_view(
        np.concatenate([circulant, circulant[: length - 1]]), length
    )
    permuted_indices = initial[arrays.hash_to_range(shingles, DIMENSIONS)]
    signatures = np.full((len(offsets) - 1, length), DIMENSIONS, np.int32)
    for signature, set_indices in zip(
        signatures, np.split(permuted_indices, offsets[1:-1])
    ):
        for start in range(0, len(set_indices), _ROW_BATCH_SIZE):
            np.minimum(
                signature,
                shifts[set_indices[start : start + _ROW_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
    return signatures


def compute_min_hashes(
    shingles: np.ndarray, offsets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's minimum under each of ``count`` hash functions, and per-set offsets. Empty sets have none.

    Unlike signature values, these keep all 64 bits, so a single match means that two sets share a shingle.
    """
    non_empty = np.diff(offsets) > 0
    multipliers = arrays.splitmix64(np.arange(count)) | np.uint64(1)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, offsets[:-1][non_empty])
            for multiplier in multipliers
        ]
    )
    return min_hashes.ravel().view(np.int64), arrays.lengths_to_offsets(
        non_empty * count
    )


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each signature, together with the band index, into an LSH bucket key."""
    keys = arrays.splitmix64(np.arange(bands))
    for coordinate in signatures.reshape(len(signatures), -1, bands).swapaxes(0, 1):
        keys = arrays.splitmix64(keys + coordinate.astype(np.uint64))
    return keys.view(np.int64)
