"""Test sequence packing: each token placed once, no gaps, same sequence count as the reference."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmart.llm import queries
from feedmart.llm.packing import (
    PackingPlan,
    assemble_sequences,
    pack,
    tokenize_and_split,
)
from feedmart.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.helpers import sort_rows, rows
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def pieces_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True

    def split_into_pieces(text, capacity):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield piece_index, start, end - start, ids[start:end].tobytes()

    return split_into_pieces


def sequence_fill_levels(placements: list[tuple]) -> dict:
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    return fill_levels


def reference_packing(lengths: list[int], capacity: int) -> list[int]:
    large = sorted(length for length in lengths if 3 * length > capacity)
    fill_levels = []
    while large:
        longest = large.pop()
        paired_length = max(
            (length for length in large if longest + length <= capacity), default=0
        )
        fill_levels.append(longest + paired_length)
        if paired_length:
            large.remove(paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (fill for fill in fill_levels if fill + length <= capacity), default=0
        )
        fill_levels.append(best_fit + length)
        if best_fit:
            fill_levels.remove(best_fit)
    return sorted(fill_levels)


def test_plan_matches_sequential_packing():
    rng = random.Random(7)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        length_choices = [rng.randint(1, capacity) for _ in range(rng.randint(1, 20))]
        lengths = rng.choices(length_choices, k=rng.randint(0, 80))
        placements = [
            (
                run.first_sequence + i // run.per_sequence,
                run.first_offset + i % run.per_sequence * run.piece_length,
                run.piece_length,
            )
            for run in PackingPlan(Counter(lengths), capacity).placements
            for i in range(run.end_number - run.first_number)
        ]
        assert sorted(length for _, _, length in placements) == sorted(lengths)
        assert sorted(sequence_fill_levels(placements).values()) == reference_packing(
            lengths, capacity
        )


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(8)
    counts = {length: rng.randint(1, 10**10) for length in range(1, 1024)}
    assert len(PackingPlan(counts, 1024).placements) < 10_000


def test_packs_sample_corpus(
    spark, sample_dir, sample_documents, pieces_of, as_if_large
):
    result = queries.best_fit_packing(spark, sample_dir).collect()
    assert sort_rows(row[:5] for row in result) == [
        (row["doc_id"], *piece_metadata, crc32(ids))
        for row in sample_documents
        for *piece_metadata, ids in pieces_of(row["text"], 1024)
    ]
    placements = [(row.sequence_id, row.offset, row.length) for row in result]
    fill_levels = sequence_fill_levels(placements).values()
    assert max(fill_levels) == 1024 and sum(fill_levels) > 0.99 * 1024 * len(
        fill_levels
    )


def test_handles_edge_case_rows(spark, pieces_of):
    records = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> 語\xa0 \n"),
        (4, "so on  " * 9000),
    ]
    records += [(5, "twice"), (5, "twice"), (6, " a" * 15), (7, " a" * 16)]
    path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    packed_df = pack(tokenize_and_split(documents(spark, records), path, 16), 16)
    actual = packed_df.orderBy("sequence_id", "offset").collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (doc_id, *piece) for doc_id, text in records for piece in pieces_of(text, 16)
    )
    sequences = [
        ids for _, ids in rows(assemble_sequences(packed_df), "sequence_id", "ids")
    ]
    assert b"".join(sequences) == b"".join(row.ids for row in actual)
    assert max(map(len, sequences)) == 16 * TOKEN_ID_DTYPE.itemsize
    assert rows(pack(tokenize_and_split(documents(spark, []), path))) == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
