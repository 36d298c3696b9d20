"""Helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each expression or column to its keyword, for ``select``, ``agg`` or ``struct``."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``condition`` is true and rows where it is false or null.

    The first filter uses the condition unchanged to allow predicate pushdown.
    """
    return df.filter(condition), df.filter(~coalesce(condition, lit(False)))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame. Unlike ``createDataFrame``, this needs no Python workers."""
    row_structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(row_structs.cast(ArrayType(StructType.fromDDL(schema))))
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but keep later filters from re-evaluating the expression."""
    return df.withColumn(name, explode(array(value)))
