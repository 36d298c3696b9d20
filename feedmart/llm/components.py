"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import Scratch

_EDGES_PER_TASK = 50_000


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each connected ``vertex`` with the minimum vertex of its ``component``.

    ``edges`` must have two columns of the same type. Direction, duplicates, self-loops and edges
    with a null endpoint are ignored. Edges are reconnected to lower vertices until every component
    is a star, which takes a logarithmic number of iterations for a path graph. The edge count never
    grows, and the edges of high-degree vertices are pre-aggregated or salted to limit skew. Each
    step, including the result, is materialized in ``scratch``.
    """
    endpoints = edges.columns
    current_edges = edges.select(
        alias_columns(high=greatest(*endpoints), low=least(*endpoints))
    )
    current_edges = current_edges.filter(col("high") != col("low")).distinct()
    # Convergence check: in a star forest, a vertex with a lower neighbour has no other neighbour.
    unconverged_agg = count_if((col("component") < col("vertex")) & (col("degree") > 1))
    while True:
        current_edges, num_edges = scratch.save_measured(current_edges, count("*"))
        # Most graphs are far smaller than the table the session's shuffle partitions are sized for.
        num_partitions = 1 + num_edges // _EDGES_PER_TASK
        vertices = _neighbourhood_stats(current_edges).coalesce(num_partitions)
        vertices, num_unconverged = scratch.save_measured(vertices, unconverged_agg)
        if not num_unconverged:
            return vertices.drop("degree")
        large_star_edges = scratch.save(
            _large_star(current_edges, vertices).coalesce(num_partitions)
        )
        current_edges = (
            _small_star(large_star_edges).distinct().coalesce(num_partitions)
        )


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("high", "low")).alias("vertex"), "low")
    return endpoints.groupBy("vertex").agg(
        *alias_columns(component=F.min("low"), degree=count("*"))
    )


def _large_star(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Connect each vertex's higher neighbours to the minimum of the vertex and its neighbours."""
    min_neighbours = vertices.select(alias_columns(low="vertex", least="component"))
    return lookup_join(edges, min_neighbours, "low").select(
        alias_columns(high="high", low="least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return lookup_join(edges, min_neighbours, "high").select(
        alias_columns(high=high, low="least")
    )
