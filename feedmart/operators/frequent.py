"""Approximate frequent values of a column, computed in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

# A frequent-items sketch tracking M values over N rows has a count error of at most this * N / M.
_SKETCH_ERROR = 3.5
# Merge per-task sketches into this many groups first, so that no single task reads them all.
_MERGE_GROUPS = 64


def frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find the values, including null, whose estimated share of rows is at least ``min_share``.

    Returns ``column``, ``estimated_rows`` and ``total_rows``. Estimates are within
    ``error * total_rows`` of the true count, and there are at most ``1 / (min_share - error)`` rows.
    """
    max_results = math.ceil(1 / (min_share - error))
    max_tracked = lit(max(max_results, math.ceil(_SKETCH_ERROR / error)))
    partial_sketches = (
        df.select(
            column, pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("_group")
        )
        .groupBy("_group")
        .agg(
            call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global combine would fail on it.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return merged.select(
        inline(estimates).alias(column, "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= min_share * col("total_rows"))
