"""Consecutive row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from feedmart.session import shuffle_partitions


def number_rows_within_group(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows from 0 per non-null ``group_col``, in an order based on a hash of ``key_cols``.

    Each group is salted into one bucket per shuffle partition, and each bucket is offset by the
    row count of those before it. ``df`` is shuffled only once but read twice, so it should be
    materialised.
    """
    num_buckets = lit(shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_lot", pmod(xxhash64(*key_cols), num_buckets))
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("_lot"))
    sizes = salted.groupBy(group_col, "_lot").count()
    offsets = sizes.select(
        group_col, "_lot", (running_total - col("count")).alias("_start")
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(group_col, "_lot").orderBy(*key_cols)
    )
    row_number = (col("_start") + row_in_bucket - 1).alias(output_col)
    return salted.join(offsets, [group_col, "_lot"]).select(*df.columns, row_number)
