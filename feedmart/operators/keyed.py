"""Deduplication and merges by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from feedmart.operators.prefilter import prefilter_by_keys, split_possible_matches
from feedmart.session import fits_broadcast

# Optional columns with the dates of a row's first and latest version. Null sorts before all dates.
ADDED_ON = "_added_on"
REVISED_ON = "_revised_on"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key: the maximum by ``first``, then by the remaining columns in order.

    Nulls sort lowest. The ordering is total, so the result does not depend on partitioning. Partial
    aggregation reduces a heavily duplicated key to one row per task before the shuffle.
    """
    sort_cols = [*first, *(name for name in df.columns if name not in (*keys, *first))]
    deduplicated = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_winner"))
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def sum_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in keys)
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    batch_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target``, inserting rows with new keys and updating matched rows.

    An updated row keeps its ``preserve`` columns. Values are chosen by row existence rather than
    coalesced per column, so an incoming null overwrites and a preserved null stays null. Both sides
    must have unique, non-null keys.

    If the tables have ``ADDED_ON`` or ``REVISED_ON``, those dates determine which row is older and
    which is newer, regardless of arrival order.

    When prefiltering is worthwhile, only target rows that may match the batch's keys are shuffled.
    Pass ``batch_keys`` if there is a cheaper source of those keys than ``batch``.
    """
    candidates = target
    unaffected = target.filter(lit(False))
    if not fits_broadcast(target):
        candidates, unaffected = split_possible_matches(
            target, batch if batch_keys is None else batch_keys, keys
        )
    value_cols = [name for name in target.columns if name not in keys]
    joined = candidates.select(*keys, struct(value_cols).alias("_old")).join(
        batch.select(*keys, struct(value_cols).alias("_new")), list(keys), "full_outer"
    )

    old, new = col("_old"), col("_new")
    older = coalesce(old, new)
    newer = coalesce(new, old)
    if ADDED_ON in value_cols:
        older = when(new[ADDED_ON] < old[ADDED_ON], new).otherwise(older)
    if REVISED_ON in value_cols:
        newer = when(new[REVISED_ON] < old[REVISED_ON], old).otherwise(newer)
    versions = joined.select(*keys, older.alias("older"), newer.alias("newer"))
    merged_cols = [
        f"{'older' if name in (*preserve, ADDED_ON) else 'newer'}.{name}"
        for name in value_cols
    ]
    return unaffected.unionByName(versions.select(*keys, *merged_cols))


def find_new_rows(
    target: DataFrame,
    batch: DataFrame,
    key_exprs: Sequence[Column],
    prefer: Sequence[Column] = (),
    maybe_seen: DataFrame | None = None,
) -> DataFrame:
    """Return one ``batch`` row per key that is missing from ``target``, with the target's columns.

    Key comparison is null-safe. Duplicates are resolved by taking the maximum by ``prefer``, then
    by the columns in order. Only target rows that may match the batch are shuffled, and both sides
    are deduplicated by key first, so duplicates cannot skew the join.

    If only a known subset of the batch can already exist in ``target``, pass it as ``maybe_seen``.
    """
    key = struct(*(expr.alias(f"part_{i}") for i, expr in enumerate(key_exprs))).alias(
        "_identity"
    )
    ranked_row = struct(*prefer, struct(*target.columns).alias("row"))
    candidates = batch.groupBy(key).agg(F.max(ranked_row).alias("_winner"))
    rows_to_check = batch if maybe_seen is None else maybe_seen
    existing_keys = prefilter_by_keys(
        target.select(key), rows_to_check.select(key), ["_identity"]
    ).distinct()
    return candidates.join(existing_keys, "_identity", "left_anti").select(
        "_winner.row.*"
    )
