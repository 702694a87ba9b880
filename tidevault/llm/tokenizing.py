"""Batch tokenization with the tokenizers library, encoding each distinct word only once.

Byte-level BPE never merges across word boundaries, so a text's token ids are the concatenation of
its words' ids. Tokenizers without this guarantee fall back to encoding whole texts.
"""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidevault.llm.arrays import sizes_to_offsets, from_utf8_buffers, to_utf8_buffers

_MAX_REMEMBERED_BYTES = 24 << 20
_PIECES_PER_BATCH = 8192
_IS_LETTER = np.array([code < 128 and chr(code).isalpha() for code in range(256)])
_SPACES, _PUNCTUATION = b" \n", b".,!?"
_MAY_END_WORD = np.array([code in _SPACES + _PUNCTUATION for code in range(256)])
# The character that represents a space in a byte-level vocabulary.
_SPACE_MARK = "Ġ"


class Encoder:
    """A tokenizer loaded from its JSON definition, with a size-bounded cache of encoded pieces."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _encodes_words_independently(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.max_id = max(vocabulary.values())
        self._opens_word = np.zeros(self.max_id + 1, bool)
        self._opens_word[
            [idx for token, idx in vocabulary.items() if token[:1] == _SPACE_MARK]
        ] = True
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_words:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_utf8_buffers(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        positions = pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        batch_starts = range(0, len(cache_misses), _PIECES_PER_BATCH)
        encoded = (
            self._tokenize(cache_misses.slice(start, _PIECES_PER_BATCH))
            for start in batch_starts
        )
        ids = pa.concat_arrays([self._ids, *encoded])
        # Frequent words are seen early, so a full cache stops growing instead of evicting entries.
        if self._pieces.nbytes + self._ids.nbytes < _MAX_REMEMBERED_BYTES:
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces, encoding alphabetic words as one string and splitting its ids per word."""
        is_alpha_word = pc.match_substring_regex(pieces, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        should_concat = is_alpha_word & self._by_words
        order = np.argsort(~should_concat, kind="stable")
        texts = pieces.take(order).to_pylist()
        concat_count = should_concat.sum()
        texts[:concat_count] = ["".join(texts[:concat_count])]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain(*id_lists), np.uint32)
        end_offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))[1:]
        offsets = np.append(
            np.flatnonzero(self._opens_word[ids[: end_offsets[0]]]), end_offsets
        )
        return pa.LargeListArray.from_arrays(offsets, ids).take(np.argsort(order))


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    may_cross_boundary = (
        added_token["lstrip"]
        or added_token["rstrip"]
        or added_token["single_word"]
        or _SPACE_MARK in added_token["content"]
        or set(added_token["content"].encode()) & set(_SPACES + _PUNCTUATION)
        for added_token in definition["added_tokens"]
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["model"].get("type") == "BPE"
        and _SPACE_MARK in definition["model"]["vocab"]
        and not any(may_cross_boundary)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets no token can cross: punctuation after a letter, spaces after a non-space."""
    offsets = np.flatnonzero(_MAY_END_WORD[data])
    offsets = offsets[offsets >= 3]
    prev_bytes = data[offsets - 1]
    # In UTF-8, all non-ASCII whitespace has a leading byte of C2 or E1 to E3.
    follows_word = (
        (prev_bytes > 0x20)
        & (data[offsets - 2] != 0xC2)
        & (data[offsets - 3] - np.uint8(0xE1) > 2)
    )
    return offsets[
        np.where(data[offsets] <= 0x20, follows_word, _IS_LETTER[prev_bytes])
    ]
