"""Intermediate tables materialized to the cluster's shared storage.

Materializing a result computes it once and truncates its lineage. Unlike cached blocks, the files
survive executor loss.
"""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedmart.session import is_single_machine
from feedmart.sources.folders import TemporaryFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may do without one."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_machine(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


class Scratch(TemporaryFolder):
    """A per-job temporary folder in shared storage."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, shared_folder(spark), f"feedmart-{purpose}")

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame backed by the written files."""
        location = self / uuid4().hex
        df.write.parquet(location, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(location)

    def save_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`save`, but also compute the aggregate ``metric`` in the same pass."""
        observation = Observation()
        saved = self.save(df.observe(observation, metric.alias("measure")))
        return saved, observation.get["measure"]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in scratch storage until the application exits."""
    return Scratch(df.sparkSession, "result").save(df)
