"""Joins on skewed keys, where a few values dominate, such as a viral post or a prolific author.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle and
no downstream operator reuses its partitioning. Salting the hot keys works in every plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from feedmart.operators.frequent import frequent_values
from feedmart.session import fits_broadcast, shuffle_partitions

SALT = "_salt"

# A key is hot if it fills a quarter of an average shuffle partition. Clamping that share of all rows
# keeps salt buckets small with few partitions and the hot key list short with many.
_MIN_HOT_SHARE = 0.0001
_MAX_COLD_SHARE = 0.01
# Keys with fewer rows than this are not worth salting, regardless of their share.
_MIN_ROWS_PER_SALT = 500


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key, each mapped to its number of salt buckets.

    This only affects the query plan: results are the same even if the mapping is empty or stale.
    """

    pieces: dict[Any, int]

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys in one scan, collecting at most 20,000 values regardless of table size."""
        threshold = 1 / (4 * shuffle_partitions(df.sparkSession))
        threshold = min(max(threshold, _MIN_HOT_SHARE), _MAX_COLD_SHARE)
        buckets_needed = {
            value: count / max(threshold * total, _MIN_ROWS_PER_SALT)
            for value, count, total in frequent_values(
                df, key, threshold, threshold / 2
            ).collect()
        }
        # Rounding up to powers of two leaves few distinct counts, keeping the per-row check cheap.
        return cls(
            {
                value: 2 ** math.ceil(math.log2(n))
                for value, n in buckets_needed.items()
                if n > 1
            }
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, key: str) -> Column:
        """Return whether the column holds a hot value. The result is never null."""
        return null_safe_isin(col(key), list(self.pieces))

    def scatter(self, facts: DataFrame, key: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its buckets.

        The hash includes the input partition ID so that even identical rows are spread out. A
        retried task sees the same rows in the same partition, so it produces the same salts.
        """
        hashable_cols = [
            field.name for field in facts.schema if _is_hashable(field.dataType)
        ]
        row_hash = xxhash64(*hashable_cols, spark_partition_id())
        return facts.withColumn(SALT, pmod(row_hash, self._pieces_of(key)).cast("int"))

    def gather(self, df: DataFrame, key: str, salt_by: str) -> DataFrame:
        """Add a salt column and repartition by key and salt, splitting hot keys by ``salt_by``."""
        salt = pmod(xxhash64(salt_by), self._pieces_of(key))
        return df.withColumn(SALT, salt).repartition(key, SALT)

    def replicate(self, lookup: DataFrame, key: str) -> DataFrame:
        """Add a salt column, replicating each hot key's rows once per salt bucket."""
        return lookup.withColumn(
            SALT, explode(sequence(lit(0), self._pieces_of(key) - 1))
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join on ``keys``, salting the hot values of the first join key."""
        if not self:
            return facts.join(lookup, keys, how)
        salted_lookup = self.replicate(lookup, keys[0])
        return (
            self.scatter(facts, keys[0])
            .join(salted_lookup, [*keys, SALT], how)
            .drop(SALT)
        )

    def _pieces_of(self, key: str) -> Column:
        num_buckets = lit(1)
        for count in sorted(set(self.pieces.values())):
            values = [
                value
                for value, bucket_count in self.pieces.items()
                if bucket_count == count
            ]
            num_buckets = when(null_safe_isin(col(key), values), count).otherwise(
                num_buckets
            )
        return num_buckets


def null_safe_isin(column: Column, values: Sequence[Any]) -> Column:
    """Like ``isin``, except that None matches null and the result is never null."""
    non_null_values = [value for value in values if value is not None]
    return when(column.isNull(), None in values).otherwise(column.isin(non_null_values))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` table with few rows per key.

    Supports inner, left, semi and anti joins. If either side is within the session's broadcast
    threshold, no skew handling is needed. Otherwise the hot values of the first join key are
    detected and salted. Detection scans ``facts``; if that is expensive to compute, pass a
    materialized table with the same hot values as ``skewed_like``.

    Select and filter ``facts`` first: the optimizer pushes neither below the salting step.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup) or fits_broadcast(facts):
        return facts.join(lookup, keys, how)
    hot_keys = HotKeys.find(facts if skewed_like is None else skewed_like, keys[0])
    return hot_keys.join(facts, lookup, keys, how)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
