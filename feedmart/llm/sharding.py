"""Size-balanced sharding using the Karmarkar-Karp (1982) largest differencing method.

The algorithm is sequential, so it is applied hierarchically. Each block of items is partitioned
into one balanced bundle per shard, and the bundles become the items of the next level, until they
fit in a single task. Items heavier than a bundle are promoted unbundled, so they can be balanced
against the whole corpus. One block of regular items is also promoted unbundled, giving the top
level small weights for fine-tuning the balance.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from feedmart.llm.numbering import number_rows_within_group
from feedmart.llm.tasks import workspace
from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import materialize

_BLOCK_ITEMS = 2**13
_GROUP_KEY = ["item_hash", "item"]


def shard_documents(
    documents: DataFrame, shards: int = 16, block_items: int = _BLOCK_ITEMS
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, co-locating identical texts.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. Shards are balanced on the
    UTF-8 byte length of each text plus one separator byte. Texts are compared by SHA-256. A group
    of identical texts is never split, even if it exceeds the target shard size.

    Null text is treated as empty, and there is no length limit. Every row is assigned, including
    duplicates and rows without an id. Ties between equal weights are broken by text hash.
    """
    checksum = crc32(_text_bytes()).alias("text_crc32")
    rows = materialize(documents.select("doc_id", checksum, *_size_and_hash_columns()))
    assigned = lookup_join(
        rows, _balanced_groups(rows, shards, block_items), _GROUP_KEY
    )
    assigned = materialize(assigned.select("doc_id", "size", "text_crc32", "shard"))
    return number_rows_within_group(assigned, "shard", ["doc_id", "text_crc32"], "slot")


def write_shards(
    documents: DataFrame,
    output_path: str,
    shards: int = 16,
    block_items: int = _BLOCK_ITEMS,
) -> DataFrame:
    """Write full rows to ``output_path`` as Parquet, partitioned by ``shard``.

    Shard assignments match :func:`shard_documents` and overwrite any existing ``shard`` column.
    Multiple tasks write to each shard, so its rows are unordered. Returns the ``rows`` and ``size``
    of each non-empty ``shard``. Fails if the path already exists.
    """
    rows = documents.select(
        "doc_id", struct("*").alias("row"), *_size_and_hash_columns()
    )
    with workspace(documents.sparkSession, "shard-files") as scratch:
        sizes = scratch.save(rows.drop("row"))
        groups = _balanced_groups(sizes, shards, block_items)
        assigned = lookup_join(
            rows, groups.select(*_GROUP_KEY, "shard"), _GROUP_KEY, skewed_like=sizes
        )
        sharded = assigned.select(
            col("row").withField("shard", col("shard")).alias("row")
        )
        sharded.select("row.*").write.parquet(output_path, partitionBy="shard")
    return groups.groupBy("shard").agg(
        *alias_columns(rows=F.sum("rows"), size=F.sum("weight"))
    )


def assign_balanced_shards(
    items: DataFrame, shards: int, block_items: int = _BLOCK_ITEMS
) -> DataFrame:
    """Add a ``shard`` column to rows with a unique binary ``item`` and a positive ``weight``.

    Each task holds at most roughly ``max(2 * block_items, 32 * shards)`` rows.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard: {shards}")
    block_items = max(block_items, 16 * shards)
    metrics = struct(count("*"), F.sum("weight"))
    with workspace(items.sparkSession, "shards") as scratch:
        items, (num_items, total_weight) = scratch.save_measured(items, metrics)
        level, levels = items.select("item", "weight"), []
        while (num_blocks := math.ceil(num_items / block_items)) > 2:
            levels.append(
                scratch.save(
                    _assign_bundles(
                        level, len(levels), num_blocks, shards, total_weight
                    )
                )
            )
            bundles = levels[-1].groupBy(col("bundle").alias("item"))
            level, (num_items, _) = scratch.save_measured(
                bundles.agg(F.sum("weight").alias("weight")), metrics
            )

        assigned = _split_blocks(level.withColumn("block", lit(0).cast("long")), shards)
        assigned = assigned.select(alias_columns(item="item", shard="part"))
        for lower_level in reversed(levels):
            assigned = lower_level.join(
                assigned.toDF("bundle", "shard"), "bundle"
            ).select("item", "shard")
        return materialize(items.join(assigned, "item"))


def largest_differencing(weights: Sequence[int], num_parts: int) -> list[int]:
    """Return the zero-based part index assigned to each weight.

    Each weight starts as its own partial partition. The two partitions with the largest spread are
    merged, pairing the heaviest subset of one with the lightest of the other, until one remains.
    A partition stores its non-empty subsets as ``(sum, members)`` tuples, heaviest first.
    """
    heap = [
        (-weight, index, [(weight, [index])]) for index, weight in enumerate(weights)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # The heaviest subsets of each partition pair with the other's empty ones, so need no merge.
        unmerged = left[: num_parts - len(right)] + right[: num_parts - len(left)]
        merged = map(_merge_subsets, left[num_parts - len(right) :], reversed(right))
        subsets = sorted([*unmerged, *merged], key=lambda subset: -subset[0])
        min_weight = subsets[-1][0] if len(subsets) == num_parts else 0
        heapq.heappush(heap, (min_weight - subsets[0][0], index, subsets))

    assignments = [0] * len(weights)
    for part, (_, members) in enumerate(heap[0][2] if heap else []):
        for member in members:
            assignments[member] = part
    return assignments


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _size_and_hash_columns() -> list[Column]:
    """Return the text's ``size`` column and the two hash columns that form its group key."""
    return alias_columns(
        size=length(_text_bytes()).cast("long") + 1,
        item=unhex(sha2(_text_bytes(), 256)),
        item_hash=xxhash64(_text_bytes()),
    )


def _balanced_groups(df: DataFrame, shards: int, block_items: int) -> DataFrame:
    aggs = alias_columns(
        weight=F.sum("size"), rows=count("*"), item_hash=F.min("item_hash")
    )
    return assign_balanced_shards(df.groupBy("item").agg(*aggs), shards, block_items)


def _merge_subsets(one: tuple[int, list], other: tuple[int, list]) -> tuple[int, list]:
    smaller, larger = sorted((one[1], other[1]), key=len)
    larger.extend(smaller)
    return one[0] + other[0], larger


def _split_blocks(items: DataFrame, num_parts: int) -> DataFrame:
    def split_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        assignments = largest_differencing(block["weight"].to_pylist(), num_parts)
        return block.append_column("part", pa.array(assignments, pa.int32()))

    blocks = items.select("item", "weight", "block").groupBy("block")
    return blocks.applyInArrow(
        split_block, "item binary, weight long, block long, part int"
    )


def _assign_bundles(
    items: DataFrame, seed: int, num_blocks: int, shards: int, total_weight: int
) -> DataFrame:
    """Assign each item a ``bundle`` id. Ids of unbundled items are prefixed with ``=``."""
    items = items.withColumn(
        "block", pmod(xxhash64("item", lit(seed)), lit(num_blocks))
    )
    is_singleton = (col("weight") > total_weight / (num_blocks * shards)) | (
        col("block") == 0
    )
    singleton_id = concat(lit(b"="), "item").alias("bundle")
    bundle_id = concat_ws("/", "block", "part").cast("binary").alias("bundle")
    bundled = _split_blocks(items.filter(~is_singleton), shards).select(
        "item", "weight", bundle_id
    )
    return bundled.union(
        items.filter(is_singleton).select("item", "weight", singleton_id)
    )
