"""Test M-tree top-k search against brute-force inner product search."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from feedmart.definitions import definition
from feedmart.llm import mtree, queries
from feedmart.llm.search import build_index, quantise, search_top_k
from feedmart.llm.tasks import ddl_to_arrow_schema
from tests.helpers import rows
from tests.llm.corpus import table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    result = []
    for query_id in sorted(query_ids):
        scores = {
            i: sum(x * y for x, y in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_k = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        result += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return result


def test_sample_embeddings_search_matches_brute_force(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in records
    }
    expected = brute_force_top_k(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert rows(queries.top_k_search(spark, sample_dir)) == expected
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        assert sorted(conn.sql(definition("top_k_search")).fetchall()) == expected


def test_deep_sharded_index_handles_ties_and_duplicates(spark, as_if_large):
    points = np.random.default_rng(12).integers(-6, 7, (1500, 3))
    points[::3] = (6, 6, 5)
    vectors = dict(enumerate(points.tolist(), -100))
    vectors_df = table(spark, "vec_id long, vector array<long>", vectors.items())
    index = build_index(vectors_df, shard_vectors=400, page_size=4)
    result = search_top_k(index, vectors_df.filter("vec_id % 10 = 0"), k=7, block=60)
    assert rows(result) == brute_force_top_k(vectors, range(-100, 1400, 10), 7)


def test_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(13)
    centres = rng.integers(-500, 500, (40, 16))
    points = centres.repeat(100, 0) + rng.integers(-5, 5, (4000, 16))
    ids = np.arange(len(points))
    entries = pa.table(
        mtree.bulk_load(ids, points, 64), schema=ddl_to_arrow_schema(mtree.ENTRY_SCHEMA)
    )
    search = mtree.BestFirstSearch(
        entries, ids[::200], pa.array(points[::200].tolist()), 5
    )
    expected = brute_force_top_k(dict(enumerate(points.tolist())), ids[::200], 5)
    assert list(zip(*search.run())) == [
        (query_id, *hit) for query_id, _, *hit in expected
    ]
    assert search.products < 0.2 * len(points) * 20


def test_handles_edge_case_rows(spark):
    large_value = 2**24 + 1 / 64
    valid = {
        1: [1.0, -0.01],
        2: [],
        3: [0.5],
        4: [large_value, 0.0, 1.0],
        5: [large_value, 1 / 64],
    }
    valid[6] = [0.0] * 9999
    invalid = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e30]),
    ]
    records = [*valid.items(), *invalid, (None, [1.0]), (3, [0.5]), (3, [0.75])]
    vectors_df = quantise(table(spark, EMBEDDING_SCHEMA, records))
    quantised = {i: [math.floor(64 * x) for x in vector] for i, vector in valid.items()}
    expected = brute_force_top_k(quantised, quantised, 20)
    assert rows(search_top_k(build_index(vectors_df), vectors_df, 20)) == expected

    empty_df = quantise(table(spark, EMBEDDING_SCHEMA, []))
    assert rows(search_top_k(build_index(empty_df), vectors_df, 20)) == []
    assert rows(search_top_k(build_index(vectors_df), empty_df, 20)) == []
