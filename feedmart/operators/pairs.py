"""Exact item co-occurrence counts that scale to baskets of any size.

Pair generation is quadratic in basket size, so only small baskets are paired directly. Larger ones
are first pruned, as in prefix filtering, of items not needed to find candidate pairs. The remaining
items are self-joined in tiles distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from feedmart.functions.conversions import coalesce_zero
from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join
from feedmart.session import shuffle_partitions
from feedmart.sources.scratch import Scratch

MAX_SMALL_BASKET_SIZE = 64
_TILE_SIDE = 1024


def find_repeated_pairs(
    rows: DataFrame, scratch: Scratch, small: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return item pairs ``a < b`` that co-occur in at least two baskets, saved in ``scratch``.

    ``rows`` must be unique by ``basket`` and ``item`` and include the basket's ``weight``. It is
    scanned more than once. The result has the count of ``shared`` baskets and their total ``weight``.
    """
    basket_sizes = rows.groupBy("basket").agg(count("*").alias("size"))
    large_baskets, num_large = scratch.save_measured(
        basket_sizes.filter(col("size") > small), count("*")
    )
    if num_large:
        small_basket_rows = lookup_join(rows, large_baskets, "basket", "left_anti")
        large_basket_rows = scratch.save(lookup_join(rows, large_baskets, "basket"))
        pairs = _add_large_basket_pairs(
            _pair_directly(small_basket_rows), large_basket_rows, scratch
        )
    else:
        pairs = _aggregate_pairs(_pair_directly(rows))
    return scratch.save(pairs.filter(col("shared") >= 2))


def _pair_directly(rows: DataFrame) -> DataFrame:
    baskets = rows.groupBy("basket", "weight").agg(
        sort_array(collect_list("item")).alias("items")
    )
    following_items = F.slice("items", col("place") + 2, size("items"))
    return (
        baskets.select("*", posexplode("items").alias("place", "a"))
        .select("a", explode(following_items).alias("b"), "weight")
        .filter(col("a") < col("b"))
    )


def _add_large_basket_pairs(
    small_basket_pairs: DataFrame, rows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Aggregate ``small_basket_pairs`` together with the pairs from the large baskets in ``rows``.

    Each item is excluded from pair generation in its largest basket. A pair that shares two baskets
    is still found in the smaller one, which cannot be either item's largest. The excluded baskets
    are then looked up for each candidate pair. The largest basket overall is thus never paired.
    """
    largest_basket = F.max(struct("size", "basket"))["basket"].alias("basket")
    largest_by_item = scratch.save(rows.groupBy("item").agg(largest_basket))
    pruned_rows = scratch.save(
        lookup_join(rows, largest_by_item, ["item", "basket"], "left_anti")
    )
    pairs = scratch.save(
        _aggregate_pairs(small_basket_pairs.unionByName(_pair_in_tiles(pruned_rows)))
    )

    basket_items = rows.select("basket", col("item").alias("partner"), "weight")
    permutations = array(
        *(struct(alias_columns(item=x, partner=y)) for x, y in ("ab", "ba"))
    )
    largest_basket_pairs = (
        lookup_join(
            pairs.select("a", "b", inline(permutations)), largest_by_item, "item"
        )
        .join(basket_items, ["basket", "partner"])
        .select("a", "b", "basket", "weight")
        .distinct()
    )
    largest_basket_totals = _aggregate_pairs(largest_basket_pairs).toDF(
        "a", "b", "home_baskets", "home_weight"
    )
    return (
        pairs.join(largest_basket_totals, ["a", "b"], "left")
        .withColumn("shared", col("shared") + coalesce_zero("home_baskets"))
        .select(
            "a",
            "b",
            "shared",
            (col("weight") + coalesce_zero("home_weight")).alias("weight"),
        )
    )


def _pair_in_tiles(rows: DataFrame) -> DataFrame:
    """Self-join each basket in tiles, limiting each side to about ``_TILE_SIDE`` rows per key."""
    bucket_counts = rows.groupBy("basket").agg(
        ceil(count("*") / _TILE_SIDE).alias("strips")
    )
    rows, num_buckets = lookup_join(rows, bucket_counts, "basket"), col("strips")
    item_bucket = pmod(xxhash64("item"), num_buckets)
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    join_keys = ["basket", "weight", "row", "column"]

    def build_join_side(item_alias: str, row: Column, column: Column) -> DataFrame:
        tiled = rows.select(
            "basket",
            "weight",
            *alias_columns(**{item_alias: "item"}, row=row, column=column)
        )
        # Tiles are small but expensive to join, so fix the partition count to prevent AQE coalescing.
        return tiled.repartition(shuffle_partitions(rows.sparkSession), *join_keys)

    joined = build_join_side("a", item_bucket, all_buckets).join(
        build_join_side("b", all_buckets, item_bucket), join_keys
    )
    return joined.filter(col("a") < col("b")).select("a", "b", "weight")


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(
        *alias_columns(shared=count("*"), weight=F.sum("weight"))
    )
