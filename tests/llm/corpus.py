"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmart.llm.tasks import ddl_to_arrow_schema

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row ids kept size line lines hash chunk position weight shard slot length piece offset "
    "class_id language licences host path rule verdict address vector score item _salt _lot"
).split()


def table(spark: SparkSession, ddl: str, records: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    schema = ddl_to_arrow_schema(ddl)
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    extra = [
        lit("clash").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in schema.names
    ]
    return spark.createDataFrame(data).repartition(3).select("*", *extra)


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id long, text string", records)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def edited(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy with up to `num_edits` words replaced at random."""
    copy = list(original)
    for index in rng.sample(range(len(copy)), min(num_edits, len(copy))):
        copy[index] = f"x{rng.randrange(10**6)}"
    return copy


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
