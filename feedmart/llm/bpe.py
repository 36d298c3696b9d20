"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens in typical text match a vocabulary entry exactly and are resolved in batches with a
minimal perfect hash. Only the rest go through byte-pair merging.
"""

import base64
import struct
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from feedmart.llm import arrays
from feedmart.llm.tasks import sanitize_utf8, share, make_text_udf
from feedmart.llm.tokens import TOKEN_ID_DTYPE, TextEncoder

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class PerfectHash:
    """Minimal perfect hash of ``n`` distinct 64-bit keys onto ``[0, n)`` (Limasset et al., 2017).

    Keys with no collision on a level are placed there. Colliding keys move to the next level.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        self._levels: list[np.ndarray] = []
        num_placed = 0
        while len(keys):
            position = self._position(keys, len(self._levels), 2 * len(keys))
            occupied = np.bincount(position, minlength=2 * len(keys)) == 1
            self._levels.append(
                np.where(occupied, num_placed + np.cumsum(occupied) - 1, -1).astype(
                    np.int32
                )
            )
            num_placed += occupied.sum()
            keys = keys[~occupied[position]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to an arbitrary slot."""
        slots = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        for level, slot_table in enumerate(self._levels):
            level_slots = slot_table[
                self._position(keys[pending], level, len(slot_table))
            ]
            slots[pending] = np.maximum(level_slots, 0)
            pending = pending[level_slots < 0]
        return slots

    @staticmethod
    def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (arrays.splitmix64(keys + np.uint64(level)) % np.uint64(size)).view(
            np.int64
        )


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        keys = arrays.hash_strings(pa.array(list(ranks), pa.binary()))[0]
        self._hash = PerfectHash(keys)
        self._id_in_slot = np.empty(len(ranks), np.int64)
        self._id_in_slot[self._hash.slots(keys)] = list(ranks.values())

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token IDs."""
        pretokenized = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        distinct_pieces = list(set(chain.from_iterable(pretokenized)))
        exact_ids = self._whole_ids(pa.array(distinct_pieces, pa.large_binary()))
        packed = {}
        for piece, token_id in zip(distinct_pieces, exact_ids.tolist()):
            ids = [token_id] if token_id >= 0 else self._merge(piece.encode())
            packed[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return [
            b"".join([packed[piece] for piece in pieces]) for pieces in pretokenized
        ]

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to bytes."""
        data, offsets = arrays.to_bytes(packed)
        tokens = self._tokens.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        token_bytes, token_offsets = arrays.to_bytes(tokens)
        return arrays.from_bytes(
            token_bytes, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    def _whole_ids(self, pieces: pa.Array) -> np.ndarray:
        """Return the token ID of each piece, or -1 if it has no exact match in the vocabulary."""
        ids = self._id_in_slot[self._hash.slots(arrays.hash_strings(pieces)[0])]
        is_token = pc.equal(self._tokens.take(ids), pieces).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_token, ids, -1)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the adjacent pair with the lowest rank, leftmost first, until no pair has a rank.

        Parts form a linked list indexed by start offset. A heap entry is skipped as stale once
        either of its parts has been merged, so a piece of ``n`` bytes takes ``O(n log n)`` time.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if next_start[start] != middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], start, end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, end, next_start[end]))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(next_start) if end
        ]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``ids`` with the packed token IDs of ``text``, without a shuffle.

    Each row is encoded independently, regardless of its other columns. Null or empty text produces
    no IDs, and long text is never truncated. Special token strings are treated as ordinary text.
    """
    encoder = share(documents.sparkSession, TextEncoder(vocabulary.encode))
    encode_udf = make_text_udf(lambda texts: encoder.value.encode(texts), "binary")
    return documents.withColumn("ids", encode_udf(sanitize_utf8("text")))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from the packed ``ids``.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary ID raises an error.
    """
    shared_vocabulary = share(encoded.sparkSession, vocabulary)
    decode_udf = make_text_udf(
        lambda ids: shared_vocabulary.value.decode(ids), "binary"
    )
    return encoded.withColumn("decoded", decode_udf("ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF.

    Chaining :func:`encode` and :func:`decode` would make Spark encode each text twice.
    """
    shared_codec = share(
        documents.sparkSession, (TextEncoder(vocabulary.encode), vocabulary)
    )

    def encode_and_decode(texts):
        encoder, decoder = shared_codec.value
        ids = encoder.encode(texts)
        fields = [field.cast(pa.binary()) for field in (ids, decoder.decode(ids))]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    result = make_text_udf(encode_and_decode, "ids binary, decoded binary")(
        sanitize_utf8("text")
    )
    return documents.withColumns({name: result[name] for name in ("ids", "decoded")})
