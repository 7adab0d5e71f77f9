"""Vectorized tokenization and hashing of text batches, avoiding per-word Python overhead."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tickbook.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    splitmix64,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for bytes that match a regex character class and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


def match_byte_class(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.translate(table), bool)


# Word delimiters are all ASCII, so texts can be split as UTF-8 bytes.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")

_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """A batch of tokenized texts, stored as offsets into one contiguous buffer."""

    data: bytes  # concatenated texts
    bounds: np.ndarray  # start offset of each text in ``data``
    starts: np.ndarray  # start offset of each word in ``data``
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in the flattened word sequence."""
        return np.searchsorted(self.starts, self.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.BinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word, stable across tasks. Short words are hashed in vectorized 8-byte steps."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(lengths, seed)
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ (uint64_view[self.starts[pending] + offset] & byte_masks)
            )
            pending = np.flatnonzero(lengths > offset + 8)
        spans = map(slice, self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(self.data[span], seed) for span in spans],
            np.uint64,
        )
        return hashes


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    word_bytes: bytes = NOT_SPACE,
    lower: bool = False,
) -> Words:
    """Tokenize texts into maximal runs of ``word_bytes``, first lowercasing A-Z if ``lower``. Nulls yield no words."""
    data, bounds = from_binary_array(texts)
    data = data.tobytes().lower() if lower else data.tobytes()
    in_word = match_byte_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    return Words(
        data,
        bounds,
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` word hashes starting at each position, zero-padding past the end."""
    combined = np.zeros(len(hashes), np.uint64)
    for shift, factor in enumerate(
        splitmix64(np.arange(min(width, len(hashes)))) | np.uint64(1)
    ):
        combined[: len(hashes) - shift] += hashes[shift:] * factor
    return splitmix64(combined, width)


def hash_byte_ngrams(
    data: np.ndarray, bounds: np.ndarray, width: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``bits``-bit hash of every ``width``-byte n-gram within each text, and the per-text n-gram offsets."""
    hashes = np.full(len(data), width << 8, np.uint32)
    is_complete = np.ones(len(data), bool)
    for shift in range(min(width, len(data) + 1)):
        hashes[: len(data) - shift] += data[shift:]
        hashes *= np.uint32(0x9E3779B1)
        if shift:
            is_complete[bounds[1:][np.diff(bounds) >= shift] - shift] = False
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return (hashes[is_complete] >> np.uint32(32 - bits)).view(
        np.int32
    ), lengths_to_offsets(counts)
