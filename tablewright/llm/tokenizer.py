"""Byte-level BPE tokenization, applied per word instead of per text.

The pre-tokenizer splits text at boundaries that no token can span. It always splits before
whitespace that follows non-whitespace, and between an ASCII letter and one of ``.,;:!?``. The
*words* between these boundaries can therefore be encoded independently and cached without
changing the result.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import Tokenizer

from tablewright.llm.arrays import list_array, lengths_to_offsets
from tablewright.llm.text import TextBuffer

# Characters with the Unicode White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PUNCTUATION = ".,;:!?"
# The first alternative handles the common case without a Unicode property lookup.
_WORD_PATTERN = (
    rf"[\t\n\r ]*+[^\t\n\r {_PUNCTUATION}]++(?<=[A-Za-z])"
    r"|\p{IsWhite_Space}*+\P{IsWhite_Space}++|\p{IsWhite_Space}++"
)

_LETTERS = bytes(code for code in range(128) if chr(code).isalpha())
_WORDS_PER_CALL = 64
_WORD_CACHE_SIZE = 1_000_000


def split_words(text: Column) -> Column:
    """Split text into words that concatenate back to the original text."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


class ByteBpe:
    """A tokenizer definition that is loaded on the driver and serialized to the executors."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        if (
            config["normalizer"]
            or config["model"].get("dropout")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["rstrip"] or token["lstrip"] for token in config["added_tokens"]
            )
            or any(
                re.search(f"[{_WHITESPACE}{_PUNCTUATION}]", content)
                for content in added_tokens.values()
            )
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer that keeps words apart"
            )

        # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
        )
        pieces = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in added_tokens
        } | {token_id: content.encode() for token_id, content in added_tokens.items()}
        self.pieces = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)]
        )
        """The bytes of each token, indexed by token id."""
        self.id_type = "<u2" if len(self.pieces) < 1 << 16 else "<u4"
        """The narrowest NumPy dtype that fits every token id plus one extra value."""


class WordEncoder:
    """A per-task encoder with a bounded cache of previously encoded words."""

    def __init__(self, tokenizer: ByteBpe):
        self._library = Tokenizer.from_str(tokenizer.definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._piece_bytes = pc.binary_length(tokenizer.pieces).to_numpy()
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(self, column: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        texts = TextBuffer(column)
        split_points = _find_split_points(texts)
        ids = self.encode_words(_between(texts, split_points))
        return list_array(
            ids.offsets.to_numpy()[np.searchsorted(split_points, texts.offsets)],
            ids.values,
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must not be null or empty."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        encoded = words.cast(pa.large_string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary) + 1, -1)
        cache_indices[dict_indices] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self.encode_new(new_words)])
        return self._ids.take(cache_indices[encoded.indices.to_numpy()])

    def encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode words with the ``tokenizers`` library, bypassing the cache.

        Per-call overhead exceeds the cost of encoding a word, so adjacent words are concatenated
        wherever the pre-tokenizer will split them again. Token byte lengths are then used to map
        the ids back to their words.
        """
        texts = TextBuffer(words)
        is_space = texts.characters_that(_WHITESPACE.__contains__)
        boundaries = texts.offsets[1:-1]
        keep_split = np.ones(len(texts.offsets), bool)
        keep_split[1:-1] = ~is_space[boundaries] | is_space[boundaries - 1]
        keep_split[::_WORDS_PER_CALL] = True
        ids: list[int] = []
        for chunk in _between(texts, texts.offsets[keep_split]).to_pylist():
            ids += self._library.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        flat_ids = np.array(ids, np.int32)
        return list_array(
            np.searchsorted(
                lengths_to_offsets(self._piece_bytes[flat_ids]), texts.offsets
            ),
            flat_ids,
        )


def _find_split_points(texts: TextBuffer) -> np.ndarray:
    is_space = texts.characters_that(_WHITESPACE.__contains__)
    is_split = np.zeros(len(texts.data) + 1, bool)
    is_split[1:-1] = is_space[1:] & ~is_space[:-1]
    is_split[1:-1] |= (
        texts.bytes_in(_PUNCTUATION.encode())[1:] & texts.bytes_in(_LETTERS)[:-1]
    )
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


def _between(texts: TextBuffer, split_points: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(split_points), pa.py_buffer(texts.data)
    return pa.LargeStringArray.from_buffers(len(split_points) - 1, *buffers)
