"""Test that WordCache returns correct results regardless of evictions. All words are synthetic."""

import random

import pyarrow as pa
import pytest

from feedmart.llm.memo import WordCache


def lookup(cache: WordCache, words: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Reverse each word through the cache and return the results and the cache misses."""
    misses = []

    def reverse_words(uncached: pa.Array) -> pa.Array:
        misses.extend(uncached.to_pylist())
        return pa.array([word[::-1] for word in misses], pa.large_binary())

    return (
        cache.lookup(pa.array(words, pa.large_binary()), reverse_words).to_pylist(),
        misses,
    )


@pytest.mark.parametrize("capacity", [1, 40, 10_000])
def test_handles_hash_collisions_and_evictions(capacity):
    rng, cache = random.Random(3), WordCache(capacity)
    colliding = [b"12345678%d87654321" % digit for digit in range(10)]
    vocabulary = [
        b"",
        b"\0",
        b"\0\0",
        b"long" * 999,
        *colliding,
        *(b"w%d" % n for n in range(80)),
    ]
    for _ in range(200):
        words = rng.sample(vocabulary, rng.randrange(30))
        assert lookup(cache, words)[0] == [word[::-1] for word in words]


def test_only_new_and_long_words_miss_cache():
    cache, long_word = WordCache(10_000), b"x" * 100
    lookup(cache, [b"one", b"two", long_word])
    assert lookup(cache, [b"two", b"three", long_word, b"one"])[1] == [
        b"three",
        long_word,
    ]
