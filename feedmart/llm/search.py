"""Exact top-k search by inner product, over a forest of M-trees.

Vectors are dealt into shards of bounded size by their id, so copies of one vector spread evenly.
Each block of queries meets each shard's tree once, and only its ``k`` best per query move on.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from feedmart.llm import mtree
from feedmart.llm.arrays import starts_run
from feedmart.llm.tasks import ddl_to_arrow_schema
from feedmart.operators.ordering import top_rows_per_group

_INDEX_SCHEMA = f"shard long, {mtree.ENTRY_SCHEMA}"
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and, as ``vector``, the floor of ``scale`` times each part of ``embedding``.

    A row takes no part if its id or vector is null, if a component is null or not finite, or if
    the vector is so long that its products might not fit into 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # This sum is null, NaN or infinite in just the cases above, and NaN is greater than any number.
    square = aggregate(scaled, lit(0.0), lambda total, x: total + x * x)
    usable = embeddings.filter(col("vec_id").isNotNull() & (square < 2.0**62))
    vector = transform(scaled, lambda x: floor(x))
    return usable.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, shard_vectors: int = 2**14, page_size: int = 128
) -> DataFrame:
    """The entries of one M-tree per ``shard``, for integer vectors. Store them for searching.

    Shorter vectors count as padded with zeros, so an empty one scores 0 with every query. Of rows
    that share an id, the one with the least vector is indexed.
    """
    if page_size < 2:
        raise ValueError(f"a page must hold at least two entries: {page_size}")
    schema = ddl_to_arrow_schema(_INDEX_SCHEMA)

    def load_tree(shard: pa.Table) -> pa.Table:
        ids, rows = _deduplicate_by_id(shard)
        entries = mtree.bulk_load(ids, mtree.to_matrix(rows), page_size)
        return pa.table(
            [pa.repeat(shard["shard"][0], len(entries[0])), *entries], schema=schema
        )

    shards = math.ceil(vectors.count() / shard_vectors)
    dealt = vectors.select(
        "vec_id", "vector", _hash_partition_id(shards).alias("shard")
    )
    return dealt.groupBy("shard").applyInArrow(load_tree, _INDEX_SCHEMA)


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block: int = 2**11
) -> DataFrame:
    """The ``k`` indexed vectors with the highest inner product for each query, or all if fewer.

    ``queries`` have ``vec_id`` and ``vector``, and are treated like the indexed rows. The result
    has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id, and no
    query finds its own id. A task holds one shard and about ``block`` queries.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1: {k}")
    schema = ddl_to_arrow_schema(_HIT_SCHEMA)

    def search_tree(entries: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(entries) or not len(asked):
            return schema.empty_table()
        return pa.table(
            mtree.BestFirstSearch(entries, *_deduplicate_by_id(asked), k).run(),
            schema=schema,
        )

    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = math.ceil(queries.count() / block)
    trees = index.withColumn("block", _explode_partition_ids(blocks)).groupBy(
        "shard", "block"
    )
    asked = queries.select(
        "vec_id",
        "vector",
        _explode_partition_ids(shards).alias("shard"),
        _hash_partition_id(blocks).alias("block"),
    )
    hits = trees.cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search_tree, _HIT_SCHEMA
    )
    best = top_rows_per_group(hits, "query_id", [desc("score"), "vec_id"], k)
    return best.withColumnRenamed("rank_no", "rank")


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(parts, 1)))


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(max(parts, 1) - 1)))


def _deduplicate_by_id(rows: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """The ids in order, each with its least vector, whatever order the rows came in."""
    ids = rows["vec_id"].to_numpy()
    vectors = rows["vector"].combine_chunks()
    order = np.lexsort((*mtree.to_matrix(vectors).T[::-1], ids))
    order = order[starts_run(ids[order])]
    return ids[order], vectors.take(order)
