"""Ranks, rolling windows and medians that avoid processing a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import materialize

Order = Sequence[Column | str]

_BLOCK_ROWS = 4096
_BAND_BITS = 16


def top_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, numbered in a leading ``rank_no`` column.

    Each task keeps only its local top rows, and the window runs only on the limited result.
    """
    top_n = rows.orderBy(*order).limit(limit)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def top_rows_per_group(
    rows: DataFrame, group: str, order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with the group and ``rank_no`` columns first.

    Spark pushes a limit of up to 1,000 into each task before the shuffle, so even large groups
    shuffle few rows.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    ranked = rows.select(group, rank.alias("rank_no"), *rows.drop(group).columns)
    return ranked.filter(col("rank_no") <= limit)


def with_global_row_number(rows: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Prepend a 1-based, 64-bit global row number in the given order.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. Range boundaries come from a random sample, so the partitioned rows
    are materialized to keep both steps consistent.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per partition, which bounds the size of both the window and the broadcast.
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("n"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("n").over(Window.orderBy("_range")) - col("n")
    offsets = partition_stats.select(
        "_range", (rows_before + 1 - col("first")).alias("_shift")
    )
    row_number = (col("_serial") + col("_shift")).alias(output_col)
    return partitioned.join(broadcast(offsets), "_range").select(
        row_number, *rows.columns
    )


def with_descending_rank(
    rows: DataFrame, group: str, score: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending integer ``score``, as in SQL ``RANK``.

    Only distinct scores are ranked, in bands of 65,536 consecutive values. Each band is offset by
    the row count of the higher bands. Neither ``group`` nor ``score`` may be null.
    """

    def count_higher(partition_cols: list[str], value: str) -> Column:
        return F.sum("_n").over(
            Window.partitionBy(*partition_cols).orderBy(desc(value))
        ) - col("_n")

    rows = materialize(rows)
    score_counts = rows.groupBy(group, score).agg(count("*").alias("_n"))
    score_counts = score_counts.withColumn("_band", shiftright(score, _BAND_BITS))
    bands = score_counts.groupBy(group, "_band").agg(F.sum("_n").alias("_n"))
    bands = bands.select(
        group, "_band", count_higher([group], "_band").alias("_above_band")
    )
    rank = 1 + col("_above_band") + count_higher([group, "_band"], score)
    ranks = score_counts.join(bands, [group, "_band"]).select(
        group, score, rank.alias(output_col)
    )
    return lookup_join(rows, materialize(ranks), [score, group]).select(
        *rows.columns, output_col
    )


def with_trailing_aggregates(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    window_size: int,
    **aggregates: Column
) -> DataFrame:
    """Add aggregates over the ``window_size`` rows preceding each row in its group.

    ``order`` must be a total ordering within each group. The sorted rows are split into fixed-size
    blocks that overlap the previous block by ``window_size`` rows, so large groups cause no skew.
    """
    block_size = max(_BLOCK_ROWS, window_size)
    position = col("_position")
    current_block = call_function("div", position, lit(block_size))
    last_block = call_function("div", position + window_size, lit(block_size))
    window = (
        Window.partitionBy("_block", group)
        .orderBy(position)
        .rowsBetween(-window_size, -1)
    )
    return (
        with_global_row_number(rows, [group, *order], "_position")
        .withColumn("_block", explode(sequence(current_block, last_block)))
        .withColumns({name: expr.over(window) for name, expr in aggregates.items()})
        .filter(col("_block") == current_block)
        .select(*rows.columns, *aggregates)
    )


def order_statistics(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Compute ``size``, ``least``, ``lower_middle``, ``upper_middle`` and ``greatest`` per group.

    Each group is sorted in one task; use :func:`order_statistics_of_few_groups` for hot keys.
    """
    ordered_window = Window.partitionBy(group).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(ordered_window)
    size = count("*").over(full_window)
    return _select_values_by_position(
        rows.withColumns({"_place": position, "size": size}), group, value
    )


def order_statistics_of_few_groups(
    rows: DataFrame, group: str, value: str
) -> DataFrame:
    """Compute :func:`order_statistics` with each group's sort distributed across tasks.

    One row per group is broadcast, so pass only a bounded set of groups, such as ``HotKeys``.
    """
    # Break ties by input partition ID so that equal values can span several range partitions.
    rows = rows.select(group, value, spark_partition_id().alias("_origin"))
    numbered = with_global_row_number(rows, rows.columns, "_position")
    group_stats = numbered.groupBy(group).agg(
        F.min("_position").alias("_start"), count("*").alias("size")
    )
    ranked = numbered.join(broadcast(group_stats), group).withColumn(
        "_place", col("_position") - col("_start") + 1
    )
    return _select_values_by_position(ranked, group, value)


def _select_values_by_position(ranked: DataFrame, group: str, value: str) -> DataFrame:
    size = col("size")
    positions = {
        "least": lit(1),
        "lower_middle": shiftright(size + 1, 1),
        "upper_middle": shiftright(size, 1) + 1,
        "greatest": size,
    }
    aggregates = [
        F.max(when(col("_place") == position, col(value))).alias(name)
        for name, position in positions.items()
    ]
    return ranked.groupBy(group, "size").agg(*aggregates)
