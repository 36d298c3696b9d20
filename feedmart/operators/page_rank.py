"""Weighted PageRank.

A rank is the sum of contributions from incoming edges and a base rank shared by all vertices. The
base rank depends on all ranks, which would normally require a separate Spark job per iteration.
Modeling it as a virtual vertex reduces each iteration to a join and a sum, so several iterations
can run in one job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when

from feedmart.functions.conversions import coalesce_zero
from feedmart.operators.frames import literal_dataframe, alias_columns
from feedmart.operators.graphs import outgoing
from feedmart.operators.keyed import sum_per_key
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import Scratch, materialize

# Vertex indices start at 0, so this cannot collide with a real vertex.
_BASE_VERTEX = -1
_ITERATIONS_PER_JOB = 5


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over edges with ``source``, ``target`` and ``weight`` columns.

    Returns ``vertex``, ``weight_in`` and ``rank``. Ranks start uniform and always sum to 1. A
    dangling vertex (one with no outgoing edges) distributes its rank evenly across all vertices.
    """
    spark = edges.sparkSession
    with Scratch(spark, "page-rank") as scratch:
        edges = scratch.save(edges)
        vertices, num_vertices = scratch.save_measured(
            _index_vertices(edges), count("*")
        )
        base_rank = 1 / max(num_vertices, 1)
        contributions = literal_dataframe(
            spark, [(_BASE_VERTEX, base_rank)], "source bigint, value double"
        )
        with outgoing(
            _build_transitions(edges, vertices, damping, base_rank, scratch)
        ) as join_edges:
            for iteration in range(1, iterations + 1):
                contributions = (
                    join_edges(contributions)
                    .groupBy(col("target").alias("source"))
                    .agg(F.sum(col("value") * col("share")).alias("value"))
                )
                if iteration % _ITERATIONS_PER_JOB == 0 or iteration == iterations:
                    base_rank_expr = F.sum(
                        when(col("source") == _BASE_VERTEX, col("value"))
                    )
                    contributions, base_rank = scratch.save_measured(
                        contributions, base_rank_expr
                    )
        ranked = vertices.join(
            contributions.withColumnRenamed("source", "number"), "number", "left"
        )
        rank = (coalesce_zero("value") + base_rank).alias("rank")
        return materialize(ranked.select("vertex", "weight_in", rank))


def _index_vertices(edges: DataFrame) -> DataFrame:
    out_weights = edges.select(
        alias_columns(vertex="source", weight_out="weight", weight_in=lit(0))
    )
    in_weights = edges.select(
        alias_columns(vertex="target", weight_out=lit(0), weight_in="weight")
    )
    vertices = sum_per_key(out_weights.unionByName(in_weights), "vertex")
    return vertices.withColumn("number", monotonically_increasing_id())


def _build_transitions(
    edges: DataFrame,
    vertices: DataFrame,
    damping: float,
    uniform_share: float,
    scratch: Scratch,
) -> DataFrame:
    """Build the transition matrix: the ``share`` of each ``source`` value sent to each ``target``.

    Rank not sent along edges goes to the base vertex. The base is part of every rank, so its
    transitions are the sum of all vertices' transitions. A vertex with no incoming edges has only
    the base rank, so its outgoing transitions are already covered and can be dropped.
    """
    has_incoming = (col("weight_in") != 0).alias("is_fed")
    sources = vertices.select(
        *alias_columns(source="vertex", sender="number"), "weight_out", has_incoming
    )
    targets = vertices.select(alias_columns(target="vertex", receiver="number"))
    indexed_edges = lookup_join(edges, sources, "source")
    edge_share = damping * col("weight") / col("weight_out")
    indexed_edges = indexed_edges.select(
        "target", *alias_columns(source="sender", share=edge_share), "is_fed"
    )
    indexed_edges = lookup_join(indexed_edges, targets, "target", skewed_like=edges)
    teleport_share = (
        when(col("weight_out") > 0, 1 - damping).otherwise(1) * uniform_share
    )
    vertex_transitions = scratch.save(
        indexed_edges.select(
            "source", *alias_columns(target="receiver"), "share", "is_fed"
        ).unionByName(
            vertices.select(
                *alias_columns(
                    source="number", target=lit(_BASE_VERTEX), share=teleport_share
                ),
                has_incoming
            )
        )
    )
    base_edges = vertex_transitions.drop("is_fed").withColumn(
        "source", lit(_BASE_VERTEX)
    )
    base_transitions = scratch.save(sum_per_key(base_edges, "source", "target"))
    return (
        vertex_transitions.filter("is_fed").drop("is_fed").unionByName(base_transitions)
    )
