"""Test MinHash estimates against exact similarity and clusters against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm import near_dedup
from feedmart.llm.bag_minhash import shingle_bags, minhash_signatures
from feedmart.llm.near_dedup import LshConfig, cluster_near_duplicates
from tests.helpers import rows
from tests.llm.corpus import reference_components, documents, edited, words


def count_shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def compute_signatures(texts: list[str], num_hashes: int) -> np.ndarray:
    return minhash_signatures(shingle_bags(pa.array(texts), 1), num_hashes)


@pytest.mark.parametrize(
    "one, other",
    [
        (Counter(a=1), Counter(a=2)),
        (Counter(a=5), Counter(a=7)),
        (Counter(a=3, b=20), Counter(a=30, b=7)),
        (Counter(a=9000, b=1), Counter(a=11000, c=500)),
        (Counter(map(str, range(9000))), Counter(map(str, range(1000, 10000)))),
        (Counter(a=4), Counter(b=4)),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    num_hashes = 20_000
    expected = jaccard_similarity(one, other)
    first, second = compute_signatures(
        [" ".join(counts.elements()) for counts in (one, other)], num_hashes
    )
    std_error = np.sqrt(expected * (1 - expected) / num_hashes)
    assert abs(np.mean(first == second) - expected) <= 4 * std_error + 2e-4


def test_signatures_are_independent_of_batching():
    texts = ["a a a b c", "", "d " * 999, "e"]
    unbatched = [compute_signatures([text], 125)[0] for text in texts]
    assert np.array_equal(compute_signatures(texts, 125), unbatched)


@pytest.mark.parametrize(
    "banding", [LshConfig(), LshConfig(tile_documents=4, tile_shingles=300)]
)
def test_clusters_match_brute_force(spark, banding):
    rng = random.Random(3)
    shared_prefix = words(rng, 70)
    original = words(rng, 120)
    texts = [shared_prefix + words(rng, rng.randint(5, 60)) for _ in range(40)]
    texts += [edited(rng, original, rng.randint(0, 4)) for _ in range(90)]
    for _ in range(15):
        texts.append(words(rng, 200))
        for _ in range(5):
            texts.append(edited(rng, texts[-1], rng.randint(2, 6)))
    texts += [["same"] * count for count in (50, 55, 100, 400)]
    rng.shuffle(texts)
    records = list(enumerate(map(" ".join, texts)))

    bags = [count_shingles(text) for _, text in records]
    ids = range(len(bags))
    edges = [
        (x, y)
        for x, y in combinations(ids, 2)
        if jaccard_similarity(bags[x], bags[y]) >= 0.8
    ]
    expected = [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in reference_components(ids, edges).items()
    ]
    assert rows(cluster_near_duplicates(documents(spark, records), banding)) == expected


def test_documents_sharing_a_signature_are_not_replicated_to_every_tile(
    spark, monkeypatch
):
    original = " ".join(f"n{i}" for i in range(20_000))
    near_duplicates = [(doc_id, f"{original} x{doc_id}") for doc_id in range(60)]
    original_map_groups = near_dedup.map_groups
    shuffled_counts = []

    def spy_map_groups(tiled_df, *args):
        shuffled_counts.append(tiled_df.count() if "text" in tiled_df.columns else 0)
        return original_map_groups(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    result = cluster_near_duplicates(
        documents(spark, near_duplicates), LshConfig(tile_documents=10)
    )
    assert rows(result, "class_id") == [(0,)] * len(near_duplicates)
    assert sum(shuffled_counts) <= 3 * len(near_duplicates)


def test_handles_edge_case_rows(spark, as_if_large):
    long_text = " ".join(f"n{i}" for i in range(400_000))
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        *[(6, "two other words")] * 2,
        (7, "a b c d e f g h"),
        (8, "a b c d e f g h i"),
        (9, "z a b c d e f g"),
        (None, "nameless"),
        (10, long_text),
        (11, f"start {long_text}"),
        (12, long_text[: len(long_text) // 2]),
    ]
    result = cluster_near_duplicates(documents(spark, records))
    expected_cluster_ids = [1, 1, 1, 4, 4, 6, 7, 7, 9, 10, 10, 12]
    assert rows(result, "doc_id", "class_id") == list(
        enumerate(expected_cluster_ids, 1)
    )


def test_handles_empty_input(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []
