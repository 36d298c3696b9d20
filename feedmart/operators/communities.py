"""Community detection on item co-occurrence, using local moves that increase modularity.

The edge weight between two items is the number of baskets they share, regardless of basket size,
and every community in an item's baskets is a candidate for it. Edges from small baskets are computed
and partitioned once, so each iteration only has to join the current labels to them.

Edge count is quadratic in basket size, so edges from large baskets are never materialized. Their
exact weight sums come from per-basket community counts. Items in the same set of large baskets form
a cohort, whose sums are computed once with a tiled join spread over many tasks.

This is the first phase of the Louvain method (Blondel et al., 2008) with synchronous updates. To keep
neighbours from swapping labels indefinitely, a random quarter of the items skips each iteration.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from feedmart.functions.conversions import coalesce_zero
from feedmart.operators.frames import alias_columns
from feedmart.operators.graphs import outgoing
from feedmart.operators.ordering import top_rows_per_group
from feedmart.operators.pairs import MAX_SMALL_BASKET_SIZE
from feedmart.operators.skew import HotKeys, lookup_join
from feedmart.session import shuffle_partitions
from feedmart.sources.scratch import Scratch

_TILE_SIDE = 1024
_DIGEST_PARTS = 1024


def find_communities(
    rows: DataFrame,
    scratch: Scratch,
    min_gain: float = 0.01,
    small: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the community ``label`` of each ``item`` that shares a basket, saved in ``scratch``.

    ``rows`` must be materialized and unique on ``basket`` and ``item``. Iteration stops once the
    modularity gain is at most ``min_gain``, and the best assignment is returned. Baskets with more
    than ``small`` items are aggregated by cohort, which changes the query plan but not the result.
    """
    basket_sizes = (
        rows.groupBy("basket").agg(F.count("*").alias("size")).filter(col("size") > 1)
    )
    rows = lookup_join(rows.select("basket", "item"), basket_sizes, "basket")
    rows = rows.withColumn("large", col("size") > small)
    rows, has_large_baskets = scratch.save_measured(rows, bool_or("large"))
    strength = F.sum(col("size") - 1).cast("double")
    singletons = rows.groupBy("item").agg(
        *alias_columns(strength=strength, label="item")
    )
    members, total_strength = scratch.save_measured(singletons, F.sum("strength"))
    if not total_strength:
        return members.select("item", "label")
    item_attrs = members.drop("label")
    if has_large_baskets:
        item_attrs = scratch.save(
            item_attrs.join(_assign_cohorts(rows.filter("large")), "item", "left")
        )
        large_rows = scratch.save(
            lookup_join(rows.filter("large").drop("size", "large"), item_attrs, "item")
        )
        hot_items = HotKeys.find(large_rows, "item")
    small_rows = rows.filter("NOT large").select("basket", "item")
    pairs = scratch.save(
        lookup_join(
            _build_pair_links(small_rows), item_attrs, "item", skewed_like=small_rows
        )
    )

    best_members, best_modularity = members, -math.inf
    with outgoing(pairs) as join_pairs:
        for iteration in count():
            volumes = members.groupBy("label").agg(F.sum("strength").alias("volume"))
            assignments = lookup_join(members.select("item", "label"), volumes, "label")
            edges = join_pairs(assignments.withColumnRenamed("item", "source"))
            edges = edges.select(
                *item_attrs.columns, "label", "volume", "own", "weight"
            )
            if has_large_baskets:
                labelled_rows = scratch.save(
                    hot_items.join(large_rows, assignments, ["item"])
                )
                candidates = _add_large_basket_weights(edges, labelled_rows, scratch)
            else:
                candidates = _sum_link_weights(edges)
            next_members = _reassign_communities(candidates, total_strength, iteration)
            # Modularity is measured for the labels at the start of the iteration.
            next_members, modularity = scratch.save_measured(
                next_members, F.sum("fit_before") / total_strength
            )
            if modularity > best_modularity:
                best_members = members
            if modularity <= best_modularity + min_gain:
                break
            members, best_modularity = next_members, modularity
    return best_members.select("item", "label")


def _build_pair_links(rows: DataFrame) -> DataFrame:
    """Build edges from ``source`` to ``item``, with the co-occurrence count as ``weight``.

    A self-loop (``own``) has zero weight but keeps the item's current community as a candidate.
    """
    grouped_pairs = rows.join(
        rows.withColumnRenamed("item", "source"), "basket"
    ).groupBy("item", "source")
    is_self_loop = col("item") == col("source")
    return grouped_pairs.agg(
        *alias_columns(own=is_self_loop, weight=count_if(~is_self_loop))
    )


def _sum_link_weights(edges: DataFrame) -> DataFrame:
    """Sum edge ``weight`` per item and community, including its current community (``own``)."""
    group_cols = edges.drop("own", "weight").columns
    return edges.groupBy(group_cols).agg(
        *alias_columns(own=bool_or("own"), weight=F.sum("weight"))
    )


def _assign_cohorts(rows: DataFrame) -> DataFrame:
    """Hash each item's basket set into a ``cohort``, in two stages because the set can be huge."""

    def digest(column: str) -> Column:
        return sha2(to_json(sort_array(collect_list(column))), 256)

    bucket = pmod(xxhash64("basket"), lit(_DIGEST_PARTS))
    partial_digests = rows.groupBy("item", bucket).agg(digest("basket").alias("part"))
    return partial_digests.groupBy("item").agg(digest("part").alias("cohort"))


def _add_large_basket_weights(
    edges: DataFrame, large_rows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each item's edge ``weight`` to its current community and every viable candidate.

    The current community (``own``) and those in the item's small baskets get their full weight.
    The rest have only the cohort weight, so equal weights and volumes tie and the highest label wins.
    Two labels are kept per tie, since one may be the item's current label. A community that is also
    in a small basket appears twice, and the row with the full weight takes precedence.
    """
    community_counts = scratch.save(
        large_rows.groupBy("basket", "label", "volume").count()
    )
    basket_cohorts = scratch.save(large_rows.select("basket", "cohort").distinct())
    cohort_sums = _join_in_tiles(basket_cohorts, community_counts, "basket").groupBy(
        "cohort", "label", "volume"
    )
    cohort_sums = scratch.save(cohort_sums.agg(F.sum("count").alias("shared")))

    # Cohort sums count the item itself once per basket, so subtract that contribution.
    self_offsets = large_rows.withColumns({"own": lit(True), "weight": lit(-1)})
    direct_weights = scratch.save(
        _sum_link_weights(edges.unionByName(self_offsets.drop("basket")))
    )
    direct_weights = lookup_join(
        direct_weights, cohort_sums.drop("volume"), ["label", "cohort"], "left"
    )
    direct_weights = direct_weights.withColumn(
        "weight", col("weight") + coalesce_zero("shared")
    ).drop("shared")

    tie_groups = cohort_sums.withColumn("tie", struct("cohort", "shared", "volume"))
    top_labels = top_rows_per_group(tie_groups, "tie", [desc("label")], 2)
    top_labels = scratch.save(
        top_labels.select("cohort", "label", "volume", *alias_columns(weight="shared"))
    )
    items = large_rows.select(
        "cohort", "item", "strength", *alias_columns(home="label")
    ).distinct()
    cohort_weights = _join_in_tiles(scratch.save(items), top_labels, "cohort").filter(
        "label != home"
    )
    return direct_weights.unionByName(
        cohort_weights.drop("home").withColumn("own", lit(False))
    )


def _join_in_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two materialized tables, salting each to roughly ``_TILE_SIDE`` rows per key at most."""

    def count_buckets(rows: DataFrame, axis: str) -> DataFrame:
        return rows.groupBy(key).agg(ceil(F.count("*") / _TILE_SIDE).alias(axis))

    grid = count_buckets(left, "row").join(count_buckets(right, "column"), key)
    tile_keys = [key, "row", "column"]

    def assign_tiles(rows: DataFrame, axis: str, other_axis: str) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), col(axis)).alias(axis)
        replica_salts = explode(sequence(lit(0), col(other_axis) - 1)).alias(other_axis)
        salted = lookup_join(rows, grid, key).select(*rows.columns, salt, replica_salts)
        # Tiles are small but expensive to join, so fix the partition count to prevent AQE coalescing.
        return salted.repartition(shuffle_partitions(rows.sparkSession), *tile_keys)

    return (
        assign_tiles(left, "row", "column")
        .join(assign_tiles(right, "column", "row"), tile_keys)
        .drop(*tile_keys[1:])
    )


def _reassign_communities(
    candidates: DataFrame, total_strength: float, iteration: int
) -> DataFrame:
    """Move eligible items to the community with the highest modularity gain."""
    is_current = col("own")
    strength = col("strength")
    volume = col("volume")
    expected_weight = (
        strength
        * when(is_current, volume - strength).otherwise(volume)
        / total_strength
    )
    if iteration == 0:
        # All communities are still singletons, so moving only toward higher strength prevents swaps.
        can_move = struct(volume, "label") > struct(strength, "item")
    else:
        can_move = pmod(xxhash64("item", lit(iteration)), lit(4)) > 0
    return (
        candidates.filter(is_current | can_move)
        .withColumn("fit", col("weight") - expected_weight)
        .groupBy("item", "strength")
        .agg(
            F.max(struct("fit", "own", "label"))["label"].alias("label"),
            F.max(when(is_current, col("fit"))).alias("fit_before"),
        )
    )
