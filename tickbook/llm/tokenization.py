"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

import json
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickbook.llm import arrays
from tickbook.llm.words import Words, byte_class, match_byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 32 * 1024**2

_SPACE_OR_LINE_FEED = byte_class(rb"[ \n]")
_LAST_BYTES_OF_WHITE_SPACE = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_NON_WHITESPACE_BYTES = bytes(
    value not in _LAST_BYTES_OF_WHITE_SPACE for value in range(256)
)
# Pairs of byte classes between which a byte-level tokenizer always splits.
_SAFE_SPLIT_RULES = (
    (_NON_WHITESPACE_BYTES, _SPACE_OR_LINE_FEED),
    (byte_class(rb"[A-Za-z]"), byte_class(rb"[.,]")),
)
_SPACE_PREFIXED_WORD_PATTERN = r"^ [^\pZ\pC]+$"
# Represents a space in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"
_WORDS_PER_CALL = 200


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, defaulting to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def supports_word_splitting(definition: str) -> bool:
    """Return whether the tokenizer produces the same ids when a text is first split at the end of each word."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_word_tokens = any(
        set(token["content"]) & set(" \n.,") or token["rstrip"]
        for token in config["added_tokens"]
    )
    return bool(
        is_byte_level and not has_cross_word_tokens and not config["normalizer"]
    )


class BlockTokenizer:
    """Caching tokenizer equivalent to encoding whole texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, by_word: bool, cache_bytes: int = CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spaced_ids = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token.startswith(_SPACE_MARKER)
        ]
        self._by_word = by_word
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _cut(self, texts: pa.Array) -> Words:
        """Split texts into pieces that can be tokenized independently, typically a word with its leading space."""
        data, bounds = arrays.from_binary_array(texts)
        data, split_mask = data.tobytes(), np.zeros(len(data) + 1, bool)
        for left_class, right_class in _SAFE_SPLIT_RULES if self._by_word else ():
            split_mask[1:-1] |= (
                match_byte_class(data, left_class)[:-1]
                & match_byte_class(data, right_class)[1:]
            )
        split_mask[bounds] = True
        split_offsets = np.flatnonzero(split_mask)
        return Words(data, bounds, split_offsets[:-1], split_offsets[1:])

    def _tokenize(self, words: pa.Array, batch_size: int) -> pa.ListArray:
        """Return the token ids for each batch of ``batch_size`` concatenated words."""
        texts = map(
            "".join,
            batched(words.view(pa.string()).to_numpy(zero_copy_only=False), batch_size),
        )
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [encode([text], add_special_tokens=False)[0].ids for text in texts],
            self._ids.type,
        )

    def _remember(self, space_prefixed_words: pa.Array, other_words: pa.Array) -> None:
        # Call overhead matches the cost of one word, so batch space-prefixed words and split the ids at space markers.
        token_ids = (
            self._tokenize(space_prefixed_words, _WORDS_PER_CALL).flatten().to_numpy()
        )
        ids_per_word = arrays.to_list_array(
            np.append(
                np.flatnonzero(np.isin(token_ids, self._spaced_ids)), len(token_ids)
            ),
            token_ids,
        )
        self._words = pa.concat_arrays([self._words, space_prefixed_words, other_words])
        self._ids = pa.concat_arrays(
            [self._ids, ids_per_word, self._tokenize(other_words, 1)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        # Frequent words tend to be cached first, so evict the newest half when the cache is full.
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._cache_bytes
        ):
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        words = self._cut(texts)
        codes = pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.vocabulary), -1)
        cache_idx[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        is_space_prefixed = np.array(
            pc.match_substring_regex(
                words.vocabulary.take(cache_misses).view(pa.string()),
                _SPACE_PREFIXED_WORD_PATTERN,
            )
        )
        miss_groups = (
            cache_misses[is_space_prefixed & self._by_word],
            cache_misses[~(is_space_prefixed & self._by_word)],
        )
        cache_idx[np.concatenate(miss_groups)] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._remember(*map(words.vocabulary.take, miss_groups))
        token_ids, offsets = arrays.from_list_array(
            self._ids.take(cache_idx).take(words.codes)
        )
        return token_ids, offsets[words.offsets]
