"""Test that sharding co-locates duplicates, assigns contiguous slots and balances shard sizes."""

import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.errors import AnalysisException

from feedmart.llm import queries
from feedmart.llm.sharding import largest_differencing, shard_documents, write_shards
from tests.helpers import sort_rows, rows
from tests.llm.corpus import documents


def totals(assignments: list[int], weights: list[int], num_shards: int) -> list[int]:
    return sorted(
        sum(w for s, w in zip(assignments, weights) if s == shard)
        for shard in range(num_shards)
    )


def validated_shard_sizes(assignments: list, num_shards: int) -> list[int]:
    counts = Counter(row.shard for row in assignments)
    slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == slots
    assert len({(r.text_crc32, r.shard) for r in assignments}) == len(
        {r.text_crc32 for r in assignments}
    )
    return totals(
        [row.shard for row in assignments],
        [row.size for row in assignments],
        num_shards,
    )


def test_largest_differencing_matches_worked_example():
    weights = [8, 7, 6, 5, 4]
    assert totals(largest_differencing(weights, 2), weights, 2) == [14, 16]
    assert totals(largest_differencing(weights, 3), weights, 3) == [8, 11, 11]
    assert totals(largest_differencing(weights, 7), weights, 7) == [0, 0, 4, 5, 6, 7, 8]
    assert largest_differencing(weights, 1) == [0] * 5


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    assignments = queries.sharding(spark, sample_dir).collect()
    sizes = validated_shard_sizes(assignments, 16)
    assert len(assignments) == 1000 and sizes[-1] - sizes[0] < 0.001 * sizes[0]
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}


def test_tiered_sharding_stays_balanced_with_skewed_group(spark, as_if_large):
    rng = random.Random(9)
    texts = [f"{i}" + "x" * rng.randint(0, 300) for i in range(3000)]
    records = list(enumerate(texts + ["copy " * 15] * 1500))
    assignments = shard_documents(
        documents(spark, records), shards=4, block_items=64
    ).collect()
    sizes = validated_shard_sizes(assignments, 4)
    assert len(assignments) == 4500 and sizes[-1] - sizes[0] < 0.002 * sizes[0]


def test_handles_edge_case_rows(spark):
    records = [(1, None), (2, ""), (None, "é"), (4, "tie"), (4, "tie"), (5, "too")]
    records.append((6, "x" * 10**7))
    assignments = shard_documents(documents(spark, records)).collect()
    validated_shard_sizes(assignments, 16)
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (doc_id, len(data := (text or "").encode()) + 1, crc32(data))
        for doc_id, text in records
    )
    assert rows(shard_documents(documents(spark, []))) == []


def test_write_shards_preserves_input_rows_and_columns(spark, as_if_large, tmp_path):
    texts = [
        None,
        "",
        "é" * 10**5,
        *["copy"] * 1200,
        *("x" * size for size in range(1, 900)),
    ]
    df = documents(spark, [*enumerate(texts), (3, "copy"), (None, "nameless")])
    df = df.selectExpr("*", "map('id', doc_id) AS meta")
    output_path = str(tmp_path / "shards")
    report_df = write_shards(df, output_path, shards=3)

    written_df = spark.read.parquet(output_path)
    expected = shard_documents(df, shards=3).collect()
    assert rows(written_df, "doc_id", "shard") == sort_rows(
        (r.doc_id, r.shard) for r in expected
    )
    assert rows(written_df, "meta.id", "text", "size") == rows(
        df, "doc_id", "text", "size"
    )
    assert sorted(row.size for row in report_df.collect()) == validated_shard_sizes(
        expected, 3
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(documents(spark, []), output_path)
    assert rows(write_shards(documents(spark, []), str(tmp_path / "none"))) == []
