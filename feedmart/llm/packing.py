"""Bin packing of tokenised documents into sequences, splitting only those over the capacity.

Pieces of equal length are interchangeable, so the packing is planned for the whole corpus from a
histogram of lengths. The size of the plan depends only on the capacity. Each piece then looks up
its placement by its row number among pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedmart.llm import arrays
from feedmart.llm.numbering import number_rows_within_group
from feedmart.llm.tasks import map_texts, sanitize_utf8, share, workspace
from feedmart.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from feedmart.operators.frames import alias_columns
from feedmart.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 512


class Placement(NamedTuple):
    """Sequence assignment for the pieces of one length numbered ``[first_number, end_number)``.

    They fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    piece_length: int
    first_number: int
    end_number: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class PackingPlan:
    """A plan that packs ``counts[length]`` pieces of each length into ``sequences`` sequences.

    A sequence holds at most two pieces longer than a third of the capacity, so these are paired
    greedily: the longest with the longest that still fits. The smaller pieces are then placed by
    best-fit decreasing, opening a new sequence when no gap is large enough.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        if any(length is None or not 0 < length <= capacity for length in counts):
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._counts = counts
        self._left = dict(counts)
        # Ranges of sequences with equal free space, as (free_space, start, stop), sorted ascending.
        self._gaps: list[tuple[int, int, int]] = []
        self._match(sorted(length for length in counts if 3 * length > capacity))
        for length in sorted(counts, reverse=True):
            while self._left[length]:
                self._fit(length)

    def _match(self, large_lengths: list[int]) -> None:
        while large_lengths:
            longest = large_lengths[-1]
            num_candidates = len(large_lengths) - (self._left[longest] == 1)
            num_fitting = bisect_right(
                large_lengths, self._capacity - longest, hi=num_candidates
            )
            pair = (
                [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            sequences = self._open(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            for length, offset in zip(pair, (0, longest)):
                self._place(length, sequences, 1, offset)
                if not self._left[length]:
                    del large_lengths[bisect_left(large_lengths, length)]
            self._offer(self._capacity - sum(pair), sequences)

    def _fit(self, length: int) -> None:
        # Placing a piece only shrinks the best-fit gap, so equal-length pieces go in the same gap.
        best_fit = bisect_left(self._gaps, (length,))
        free_space, *span = (
            self._gaps.pop(best_fit)
            if best_fit < len(self._gaps)
            else (self._capacity,)
        )
        per_sequence = min(free_space // length, self._left[length])
        num_sequences = self._left[length] // per_sequence
        sequences = range(*span) if span else self._open(num_sequences)
        self._place(
            length, sequences[:num_sequences], per_sequence, self._capacity - free_space
        )
        self._offer(free_space - per_sequence * length, sequences[:num_sequences])
        self._offer(free_space, sequences[num_sequences:])

    def _open(self, count: int) -> range:
        self.sequences += count
        return range(self.sequences - count, self.sequences)

    def _place(
        self, length: int, sequences: range, per_sequence: int, offset: int
    ) -> None:
        start = self._counts[length] - self._left[length]
        num_pieces = per_sequence * len(sequences)
        self._left[length] -= num_pieces
        self.placements.append(
            Placement(
                length, start, start + num_pieces, sequences.start, per_sequence, offset
            )
        )

    def _offer(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            insort(self._gaps, (free_space, sequences.start, sequences.stop))


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, ``start`` within the document, ``length`` and the
    packed ``ids``. Only a document's first piece can be shorter than the capacity. The tokenizer
    must be byte-level and in the format of the ``tokenizers`` library.

    A null or empty text yields only the EOS id, and special token strings are encoded as plain
    text. Every row yields its own pieces, including duplicate rows and rows with a null id.
    """
    encoder = share(documents.sparkSession, _load_text_encoder(tokenizer_path))

    def tokenize_and_split_batch(batch):
        data, offsets = arrays.to_bytes(encoder.value.encode(batch["text"]))
        ids = np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:] // TOKEN_ID_DTYPE.itemsize, eos_id
        )
        token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
        doc_index, piece = arrays.expand_ranges(0, -(-token_counts // capacity))
        end = (token_counts[doc_index] - 1) % capacity + 1 + piece * capacity
        length = np.minimum(end, capacity)
        packed = arrays.from_bytes(
            ids, arrays.sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
        )
        return batch["doc_id"].take(doc_index), piece, end - length, length, packed

    texts = documents.select("doc_id", sanitize_utf8("text").alias("text"))
    return map_texts(texts, tokenize_and_split_batch, _PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, packing contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are preserved. Ties on
    length are broken by a hash of ``doc_id`` and ``piece``. Full-length pieces skip the shuffle and
    get an id based on their position in the input, so sequence ids are not consecutive.
    """
    fields = alias_columns(serial=monotonically_increasing_id(), row=struct("*"))
    with workspace(pieces.sparkSession, "packing"):
        materialized = materialize(pieces.select("doc_id", "piece", "length", *fields))
    is_full = col("length").eqNullSafe(capacity)
    partial = materialized.filter(~is_full)
    # There are fewer than ``capacity`` valid lengths, so this limit only truncates invalid input.
    plan = PackingPlan(dict(partial.groupBy("length").count().take(capacity)), capacity)

    table = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields))
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(table.T), Placement._fields)
    )
    length = col("length")
    index = col("number") - col("first_number")
    placed = number_rows_within_group(
        partial, "length", ["doc_id", "piece"], "number"
    ).join(
        broadcast(placements),
        (length == col("piece_length"))
        & (index >= 0)
        & (col("number") < col("end_number")),
    )

    def with_position(df: DataFrame, sequence_id, offset) -> DataFrame:
        row = (
            col("row").withField("sequence_id", sequence_id).withField("offset", offset)
        )
        return df.select(row.alias("row")).select("row.*")

    packed_partial = with_position(
        placed,
        col("first_sequence") + call_function("div", index, col("per_sequence")),
        col("first_offset") + index % col("per_sequence") * length,
    )
    packed_full = with_position(
        materialized.filter(is_full),
        col("serial") + plan.sequences,
        lit(0).cast("long"),
    )
    return packed_partial.union(packed_full)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and ``doc_ids``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", *alias_columns(ids=ids, doc_ids="pieces.doc_id")
    )


def _load_text_encoder(path: str | Path) -> TextEncoder:
    tokenizer = Tokenizer.from_file(str(path))
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if not is_supported or tokenizer.normalizer is not None:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.no_padding()
    tokenizer.no_truncation()
    # A byte-level token string has one character per byte.
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = np.array([len(token) for token in tokens], np.int32)

    def encode_batch(words: list[str]) -> list[bytes]:
        tokenizer.encode_special_tokens = True
        (encoding,) = tokenizer.encode_batch_fast(
            [words], True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        word_offsets = arrays.to_bytes(pa.array(words))[1]
        offsets = np.searchsorted(
            arrays.sizes_to_offsets(token_bytes[ids]), word_offsets
        )
        return arrays.as_list(arrays.from_bytes(ids, offsets * TOKEN_ID_DTYPE.itemsize))

    def encode_words(words: list[str]) -> list[bytes]:
        starts = range(0, len(words), _WORDS_PER_CALL)
        return [
            ids for i in starts for ids in encode_batch(words[i : i + _WORDS_PER_CALL])
        ]

    return TextEncoder(encode_words)
