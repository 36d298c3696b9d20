"""Test the byte-level helpers for the line similarity join. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from feedmart.llm import arrays, line_sets
from tests.llm.corpus import documents


def test_word_bounds_and_hashes_are_context_independent():
    rng = random.Random(5)
    parts = [
        "a",
        "é",
        "\0",
        "\x08",
        "\x0e",
        "\xa0",
        "abcdefg",
        " ",
        "\t",
        "\n",
        "\x0b",
        "\r",
    ]
    texts = [None, "", *("".join(rng.choices(parts, k=n % 12)) for n in range(2000))]
    data, offsets = arrays.to_bytes(pa.array(texts))
    starts, ends = arrays.word_bounds(data, offsets)
    tokens = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    assert tokens == [word for text in texts[1:] for word in text.encode().split()]
    assert len(set(zip(tokens, arrays.fast_word_hashes(data, starts, ends)))) == len(
        set(tokens)
    )


def test_word_hashes_depend_on_every_byte_and_seed():
    originals = [letter * size for letter in "a\0" for size in range(1, 40)]
    variants = [
        f"{word[:i]}b{word[i + 1 :]}" for word in originals for i in range(len(word))
    ]
    distinct_words = sorted({*originals, *variants})
    data, offsets = arrays.to_bytes(
        pa.array([" ".join(distinct_words), "\t".join(distinct_words)])
    )
    bounds = arrays.word_bounds(data, offsets)
    hashes = [
        arrays.word_hashes(data, *bounds, seed).reshape(2, -1).tolist()
        for seed in (0, 1)
    ]
    assert all(
        space_delimited == tab_delimited for space_delimited, tab_delimited in hashes
    )
    assert len({*hashes[0][0], *hashes[1][0]}) == 2 * len(distinct_words)


@pytest.mark.parametrize("counters", [1000, 2**16])
def test_counts_tokens_across_partitions(spark, counters):
    texts = [None, "", "rare", *["common usual\ncommon"] * 20]
    counts = line_sets.token_counts(documents(spark, enumerate(texts)), counters)
    assert Counter(counts.tolist()) == {0: counters - 3, 1: 1, 20: 1, 40: 1}
