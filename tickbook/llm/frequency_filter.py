"""Log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once for every level up to that one.
A lookup probes successive levels until one is absent. It never underestimates, and rarely overestimates by a level.
All bits of an entry are stored in one 64-bit word, so each probe needs only one memory access.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickbook.llm.arrays import hash_to_range, splitmix64

_NUM_BIT_PATTERNS = 2**12
# Keys are inserted and probed in batches so that intermediate arrays fit in the CPU cache.
_KEY_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class FrequencyFilter:
    """Quantization and storage scheme for counts. The defaults give a false positive rate of 1 in 300."""

    min_count: int = 1
    base: float = 1.5
    bits_per_entry: int = 17
    bits_set: int = 6

    @cached_property
    def _thresholds(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1."""
        exponents = np.arange(math.log(2**62 / self.min_count, self.base))
        return np.unique(np.ceil(self.min_count * self.base**exponents))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize counts to levels. Counts below ``min_count`` map to level 0."""
        return np.searchsorted(self._thresholds, counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its bounds."""
        lower_bounds = self._thresholds
        return np.append(0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))).take(
            levels, mode="clip"
        )

    @cached_property
    def _patterns(self) -> np.ndarray:
        """Precomputed bitmasks with half an entry's bits. Each entry combines two, selected by the low hash bits."""
        bits = [
            splitmix64(np.arange(_NUM_BIT_PATTERNS), seed) >> np.uint64(58)
            for seed in range(self.bits_set // 2)
        ]
        return np.bitwise_or.reduce(np.uint64(1) << np.array(bits))

    def _entries(
        self, keys: np.ndarray, level: int, num_words: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bitmask of each key at ``level`` in a filter of ``num_words`` words."""
        hashes = splitmix64(keys, level)
        signed = hashes.view(np.int64)
        return (
            hash_to_range(hashes, num_words),
            self._patterns[signed & _NUM_BIT_PATTERNS - 1]
            | self._patterns[signed >> 16 & _NUM_BIT_PATTERNS - 1],
        )

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter's word array from distinct 32-bit keys, sized to keep the false positive rate constant."""
        levels = self.levels(counts)
        words = np.zeros(self.bits_per_entry * levels.sum() // 64 + 1, np.uint64)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            batch_keys = keys[start : start + _KEY_BATCH_SIZE]
            batch_levels = levels[start : start + _KEY_BATCH_SIZE]
            for level in range(batch_levels.max()):
                active = np.flatnonzero(batch_levels > level)
                batch_keys = batch_keys[active]
                batch_levels = batch_levels[active]
                np.bitwise_or.at(words, *self._entries(batch_keys, level, len(words)))
        return words

    def read(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        filter_ids: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's level in its corresponding filter. ``offsets`` delimits the filters in ``words``."""
        levels = np.zeros(len(keys), np.int16)
        sizes = np.diff(offsets).astype(np.uint64)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            active = np.arange(start, min(start + _KEY_BATCH_SIZE, len(keys)))
            for level in range(len(self._thresholds)):
                active_filters = filter_ids[active]
                word_indices, masks = self._entries(
                    keys[active], level, sizes[active_filters]
                )
                active = active[
                    np.flatnonzero(
                        words[offsets[active_filters] + word_indices] & masks == masks
                    )
                ]
                if not len(active):
                    break
                levels[active] = level + 1
        return levels
