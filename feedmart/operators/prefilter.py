"""Telling, without a shuffle, which rows of a large table a batch cannot concern.

A day's delivery touches few of the stored rows, but has too many keys to be sure of a broadcast.
They are folded into a blocked Bloom filter instead, whose size is fixed. It passes every match,
and of the other rows about 1% at ten million keys. A batch that would overfill it gets no filter.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
)
from pyspark.sql.types import IntegralType

from feedmart.session import estimated_bytes, fits_broadcast

# The filter has at most this many rows of two longs, however large the batch.
_WORDS = 2**21
_KEYS_PER_WORD = 12

_HISTOGRAM_BINS = 4096
_MAX_RANGES = 16


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """All ``rows`` whose keys are in ``batch``, and some others. Null matches null."""
    return split_possible_matches(rows, batch, keys)[0]


def split_possible_matches(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The :func:`possible_matches` and the remaining rows.

    Without a filter nothing remains, and the optimizer then reads ``rows`` only once.
    """
    # Equal values hash alike only if they have the same type.
    batch = batch.select(
        [col(k).try_cast(rows.schema[k].dataType).alias(k) for k in keys]
    )
    digest = f"xxhash64(`{'`, `'.join(keys)}`)"
    capacity = _WORDS * _KEYS_PER_WORD
    # Counting rows spares the conversion and hashing of the keys, and mostly settles the matter.
    if estimated_bytes(batch) > capacity and batch.count() > capacity:
        (distinct_keys,) = batch.agg(approx_count_distinct(expr(digest))).first()
        if distinct_keys > capacity:
            return rows, rows.filter(lit(False))

    # A key's hash picks one word and three of its bits. Shifts count modulo 64.
    word = expr(f"{digest} & {_WORDS - 1}")
    bits = expr(
        " | ".join(f"shiftleft(1L, int({digest} >> {n}))" for n in (40, 46, 52))
    )
    words = broadcast(
        batch.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    )
    passes = (col("_word") == word) & (col("_bits").bitwiseAND(bits) == bits)
    return rows.join(words, passes, "left_semi"), rows.join(words, passes, "left_anti")


def filter_by_key_ranges(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The stored ``rows`` within a few ranges that cover the non-null keys of a stored ``batch``.

    The ranges reach the Parquet reader. Where files are sorted by the key, it skips all pages
    outside them, so what a batch reads does not grow with unrelated history.
    """
    if fits_broadcast(rows):
        return rows
    extent = [F.min(key), F.max(key)]
    low, high = batch.agg(*extent).first()
    gaps = []
    if low is not None and isinstance(batch.schema[key].dataType, IntegralType):
        bar = call_function("div", col(key), lit((high - low) // _HISTOGRAM_BINS + 1))
        bars = sorted(batch.groupBy(bar).agg(*extent).collect())
        gaps = [(end, start) for (_, _, end), (_, start, _) in zip(bars, bars[1:])]
        gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [low, *sorted(bound for gap in gaps for bound in gap), high]
    return rows.filter(reduce(or_, map(col(key).between, bounds[::2], bounds[1::2])))


def prefilter_stored_rows(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """:func:`possible_matches` among the rows :func:`within_key_ranges` of the first key."""
    return prefilter_by_keys(filter_by_key_ranges(rows, batch, keys[0]), batch, keys)
