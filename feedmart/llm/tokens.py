"""Fast tokenization that encodes each distinct word only once.

Token ids are packed as little-endian uint32 bytes. Training code memory-maps this format, and
Spark can measure, join and hash it without unpacking it.
"""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from feedmart.llm import arrays
from feedmart.llm.memo import WordCache
from feedmart.llm.tasks import make_text_udf

TOKEN_ID_DTYPE = np.dtype("<u4")

# Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_ASCII_LETTERS = tuple(ascii_letters.encode())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array. Null yields an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = arrays.to_bytes(packed)
        return pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize,
            data.view(TOKEN_ID_DTYPE).astype(np.int64),
        )

    return make_text_udf(unpack, "array<long>")(ids)


class TextEncoder:
    """Encodes full texts using a function that encodes a list of words.

    Texts are split where whitespace follows non-whitespace, or a comma or period follows a letter.
    This is safe for the standard byte-level pre-tokenization pattern, which never matches or looks
    across these boundaries. Encoded words are kept in a bounded cache, so a broadcast encoder
    speeds up as a worker reuses it.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[bytes]], cache_size: int = 2**21
    ):
        self._encode_words = encode_words
        self._remembered = cache_size

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = arrays.to_bytes(texts)
        split_points = _find_split_points(data, offsets)
        words = arrays.from_bytes(data, split_points).dictionary_encode()
        ids = self._memo.lookup(words.dictionary, self._encode_new).take(words.indices)
        packed, word_offsets = arrays.to_bytes(ids)
        return arrays.from_bytes(
            packed, word_offsets[np.searchsorted(split_points, offsets)]
        )

    @cached_property
    def _memo(self) -> WordCache:
        # Created lazily to keep the cache out of the broadcast.
        return WordCache(self._remembered)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        word_strings = arrays.as_list(words.cast(pa.large_string()))
        return pa.array(self._encode_words(word_strings), pa.large_binary())


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    space_positions = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    prev_bytes = data[space_positions - 1]
    may_follow_space = (prev_bytes >= 0x80) & np.isin(
        data[space_positions - 2], _MULTIBYTE_SPACE_BYTES
    )
    punct_positions = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[space_positions[(prev_bytes > ord(" ")) & ~may_follow_space]] = True
    is_split[punct_positions[np.isin(data[punct_positions - 1], _ASCII_LETTERS)]] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)
