"""Iterative graph algorithms on an edge table with ``source`` and ``target`` columns.

Each iteration is written to shared storage, which truncates lineage and limits recomputation to a
lost executor's own tasks. High-degree vertices are salted in joins and pre-aggregated in sums.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import SALT, HotKeys, lookup_join
from feedmart.session import estimated_bytes, fits_broadcast
from feedmart.sources.scratch import Scratch, materialize
from feedmart.sources.store import TableStore, Transaction

# Joins edges to a table with one row per ``source``.
EdgeJoin = Callable[[DataFrame], DataFrame]

_REACHED = "reached"
_INITIAL_HOPS_PER_ROUND = 6
_EDGE_BYTES_PER_TASK = 16 * 2**20


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving any other columns."""
    endpoint_pairs = (("source", "target"), ("target", "source"))
    directions = array(
        *(struct(alias_columns(source=src, target=dst)) for src, dst in endpoint_pairs)
    )
    return edges.select(inline(directions), *edges.drop("source", "target").columns)


@contextmanager
def outgoing(edges: DataFrame) -> Iterator[EdgeJoin]:
    """Yield a function that joins materialized edges to a table with one row per ``source``.

    Edges are shuffled only once across calls. The partition count scales with their size, since each
    partition costs a task and shuffle files per iteration, and small ones reduce map-side aggregation.
    """
    if fits_broadcast(edges):
        yield lambda vertex_values: edges.join(vertex_values, "source")
        return
    hot_keys = HotKeys.find(edges, "source")
    join_keys = ["source", SALT]
    cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * (
        estimated_bytes(edges) // (cores * _EDGE_BYTES_PER_TASK) + 1
    )
    salted_edges = hot_keys.scatter(edges, "source").repartition(
        num_partitions, *join_keys
    )
    salted_edges = salted_edges.sortWithinPartitions(*join_keys).persist()
    try:
        salted_edges.count()
        yield lambda vertex_values: salted_edges.join(
            hot_keys.replicate(vertex_values, "source"), join_keys
        )
    finally:
        salted_edges.unpersist()


def multi_source_bfs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``vertex`` reachable from ``sources`` with its shortest distance in ``hops``.

    ``start`` is the nearest source, with ties going to the lowest ID. Breadth-first search runs
    until the frontier is empty. Most of a social graph is reached in a few hops, so edges into
    visited vertices are pruned periodically to keep the remaining iterations cheap.
    """
    with Scratch(edges.sparkSession, "search") as scratch:
        txn = TableStore(scratch.spark, scratch.location).begin()
        txn.append(
            _REACHED,
            sources.select("vertex", *alias_columns(hops=lit(0), start="vertex")),
        )
        edges, hop_range = scratch.save(edges.select("source", "target")), range(
            _INITIAL_HOPS_PER_ROUND
        )
        while _expand_frontier(txn, edges, hop_range):
            visited = txn[_REACHED].select(col("vertex").alias("target"))
            edges = scratch.save(lookup_join(edges, visited, "target", "left_anti"))
            hop_range = range(hop_range.stop, 2 * hop_range.stop)
        return materialize(txn[_REACHED])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component`` (lowest vertex ID) and the component's ``size``.

    ``edges`` must be materialized, with both directions of every edge and no self-loops. Randomized
    contraction runs until no edges remain. It takes a logarithmic number of progressively smaller
    iterations regardless of graph diameter, and the randomness does not affect the result.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        levels = []
        for iteration in count():
            levels.append(scratch.save(_choose_labels(edges, iteration)))
            edges, edge_count = scratch.save_measured(
                _coarsen(edges, levels[-1]), F.count("*")
            )
            if not edge_count:
                break

        labels = levels.pop()
        for finer_labels in reversed(levels):
            merged = lookup_join(
                finer_labels, labels.toDF("label", "merged_into"), "label", "left"
            )
            final_label = coalesce("merged_into", "label").alias("label")
            labels = scratch.save(merged.select("vertex", final_label))
        components = labels.groupBy("label").agg(
            *alias_columns(component=F.min("vertex"), size=F.count("*"))
        )
        return materialize(lookup_join(labels, components, "label").drop("label"))


def _expand_frontier(txn: Transaction, edges: DataFrame, hop_range: range) -> bool:
    """Run one BFS step per distance in ``hop_range``. Return False once no new vertex is found."""
    with outgoing(edges) as join_edges:
        for hops in hop_range:
            # Edges into vertices visited in earlier rounds have already been pruned.
            recently_visited = txn[_REACHED].filter(col("hops") >= hop_range.start)
            frontier = recently_visited.filter(col("hops") == hops).withColumnRenamed(
                "vertex", "source"
            )
            next_frontier = (
                join_edges(frontier)
                .groupBy(col("target").alias("vertex"))
                .agg(*alias_columns(hops=lit(hops + 1), start=F.min("start")))
                .join(recently_visited, "vertex", "left_anti")
            )
            if not txn.append(_REACHED, next_frontier):
                return False
    return True


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge using a ``vertex`` to ``label`` mapping."""
    labelled = edges
    for endpoint in ("source", "target"):
        lookup = labels.select(col("vertex").alias(endpoint), "label")
        labelled = lookup_join(labelled, lookup, endpoint, skewed_like=edges)
        labelled = labelled.withColumn(endpoint, col("label")).drop("label")
    return labelled.select(edges.columns)


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with its min-hash neighbour, or that neighbour's if it hashes lower."""

    def hash_sort_key(vertex: str) -> Column:
        return struct(alias_columns(place=xxhash64(vertex, lit(seed)), vertex=vertex))

    first_hop = edges.groupBy("source").agg(
        F.min(hash_sort_key("target"))["vertex"].alias("target")
    )
    two_hops = lookup_join(
        first_hop, first_hop.toDF("target", "second"), "target", skewed_like=edges
    )
    label = least(hash_sort_key("target"), hash_sort_key("second"))["vertex"]
    return two_hops.select(alias_columns(vertex="source", label=label))


def _coarsen(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _relabel(edges, labels).filter(col("source") != col("target")).distinct()
