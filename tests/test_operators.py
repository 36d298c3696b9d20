"""Tests comparing the generic operators with brute-force results on skewed input."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from feedmart.operators import keyed, ordering, pairs, prefilter
from feedmart.operators.frequent import frequent_values
from feedmart.operators.skew import HotKeys, lookup_join
from feedmart.sources.scratch import Scratch
from tests.helpers import sort_rows, get_physical_plan, rows


def make_skewed_rows(spark, hot_key: str, size: int = 30_000):
    """Return a single-column DataFrame in which every third row has the key ``hot_key``."""
    return spark.range(size, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, settings, as_if_large, hot
):
    facts = make_skewed_rows(spark, hot)
    lookup = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with settings({"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(facts.join(lookup, "key", "left")) > 1 / 3
        assert (
            largest_partition_share(lookup_join(facts, lookup, "key", "left")) < 1 / 6
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7", "-1", "NULL"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, hot):
    facts = make_skewed_rows(spark, hot, size=6000)
    lookup = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS value")
    salted = lookup_join(facts, lookup, "key", how)
    assert "_salt" in get_physical_plan(salted)
    assert rows(salted) == rows(facts.join(lookup, "key", how))


def test_salted_join_preserves_unhashable_columns(spark, as_if_large):
    facts = make_skewed_rows(spark, "7", size=6000).selectExpr(
        "key",
        "array(struct(map('a', key) AS meta)) AS nested",
        "parse_json('[1]') AS raw",
    )
    salted = lookup_join(facts, spark.range(7, 8).toDF("key"), "key")
    assert "_salt" in get_physical_plan(salted)
    assert (
        rows(salted.selectExpr("nested[0].meta.a", "to_json(raw)"))
        == [(7, "[1]")] * 2001
    )


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        lookup_join(make_skewed_rows(spark, "7"), spark.range(9).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not HotKeys.find(spark.range(200_000).selectExpr("id % 300 AS key"), "key")


def test_hot_keys_and_salt_buckets_scale_with_shuffle_partitions(spark, settings):
    keys = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    with settings({"spark.sql.shuffle.partitions": "20000"}):
        salt_buckets = HotKeys.find(keys, "key").pieces
    assert salt_buckets == {-1: 2048} | dict.fromkeys(range(1000), 4)


def test_frequent_values_are_found_in_high_cardinality_column(spark):
    values = spark.range(400_000, numPartitions=70).selectExpr(
        "CASE WHEN id % 10 = 0 THEN 'a' WHEN id % 100 = 1 THEN NULL "
        "WHEN id % 500 = 2 THEN 'too rare' ELSE string(id) END AS value"
    )
    estimates = dict(
        rows(frequent_values(values, "value", 0.005, 0.001), "value", "estimated_rows")
    )
    assert estimates == pytest.approx({"a": 40_000, None: 4000}, abs=400)


def test_deduplicate_keeps_entire_max_row_per_key(spark):
    duplicates = [(1, "z", None), (1, None, 2), (1, "a", 2), (2, "～", 0), (2, "😀", 0)]
    df = spark.createDataFrame(
        [*duplicates, (None, None, None)], "key int, text string, time int"
    )
    deduplicated = keyed.deduplicate_by_key(df, ["key"], first=["time"])
    assert rows(deduplicated) == [(1, "a", 2), (2, "😀", 0), (None, None, None)]


def test_upsert_uses_key_presence_instead_of_coalescing_nulls(spark):
    schema = "key int, fixed string, value string"
    existing = spark.createDataFrame(
        [(1, "s", "s"), (2, "s", "s"), (3, None, None)], schema
    )
    batch = spark.createDataFrame(
        [(2, None, None), (3, "b", "b"), (4, "b", None)], schema
    )
    assert rows(keyed.upsert(existing, batch, ["key"], preserve=["fixed"])) == [
        (1, "s", "s"),
        (2, "s", None),
        (3, None, "b"),
        (4, "b", None),
    ]


@pytest.mark.parametrize(
    ("words", "most_passed"), [(2**21, 1010), (256, 3000), (1, 100_001)]
)
def test_prefilter_has_no_false_negatives(spark, monkeypatch, words, most_passed):
    monkeypatch.setattr(prefilter, "_WORDS", words)
    existing = spark.range(-1, 100_000).selectExpr("nullif(id, -1) AS key")
    batch = spark.range(-1, 1000).selectExpr("int(nullif(id, -1)) AS key")
    candidates, unmatched = prefilter.split_possible_matches(existing, batch, ["key"])
    assert batch.subtract(candidates).isEmpty()
    assert candidates.count() <= most_passed
    assert rows(candidates.union(unmatched)) == rows(existing)


def test_prefilter_sizing_does_not_evaluate_keys_of_small_batch(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "_WORDS", 16)
    batch = spark.range(100).selectExpr(
        "if(id < 0, id, raise_error('computed')) AS key"
    )
    candidates, _ = prefilter.split_possible_matches(
        spark.range(1000).toDF("key"), batch, ["key"]
    )
    with pytest.raises(Exception, match="computed"):
        candidates.collect()


def test_merges_are_exact_when_prefilter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "_WORDS", 4)
    existing = spark.range(1000).selectExpr("id", "'stored' AS origin")
    batch = spark.range(900, 1100).selectExpr("id", "'batch' AS origin")
    expected = [(n, "stored" if n < 900 else "batch") for n in range(1100)]
    assert rows(keyed.upsert(existing, batch, ["id"])) == expected
    assert rows(keyed.find_new_rows(existing, batch, [col("id")])) == expected[1000:]


@pytest.fixture
def grouped_values():
    """Return ``(group, serial, value)`` rows, with half in one group and many tied values."""
    rng = random.Random(3)
    values = [0, 0, 0, 1, -1, 65_535, 65_536, -65_537, 2**40]
    return [
        (
            rng.choice([0, rng.randrange(300)]),
            n,
            rng.choice([*values, rng.randrange(10**6)]),
        )
        for n in range(10_000)
    ]


@pytest.fixture
def grouped(spark, as_if_large, grouped_values):
    return spark.createDataFrame(grouped_values, "group int, serial int, value long")


def values_by_group(grouped_values) -> dict[int, list[int]]:
    groups = {}
    for group, _, value in grouped_values:
        groups.setdefault(group, []).append(value)
    return groups


def test_global_row_numbers_are_consecutive_across_partitions(grouped, grouped_values):
    numbered = ordering.with_global_row_number(
        grouped, [desc("value"), "serial"], "position"
    )
    expected = sorted(grouped_values, key=lambda row: (-row[2], row[1]))
    assert rows(numbered) == [(n, *row) for n, row in enumerate(expected, start=1)]


def test_tied_scores_get_same_rank(grouped, grouped_values):
    sorted_desc = {
        g: sorted(v, reverse=True) for g, v in values_by_group(grouped_values).items()
    }
    expected = [
        (g, n, value, 1 + sorted_desc[g].index(value)) for g, n, value in grouped_values
    ]
    ranked = ordering.with_descending_rank(grouped, "group", "value", "rank")
    assert rows(ranked) == sorted(expected)


def test_trailing_windows_span_block_boundaries(grouped, grouped_values):
    preceding, expected = {}, []
    for group, serial, value in grouped_values:
        window = preceding.setdefault(group, [])[-20:]
        expected.append(
            (group, serial, value, len(window), sum(window) if window else None)
        )
        preceding[group].append(value)
    trailing = ordering.with_trailing_aggregates(
        grouped, "group", ["serial"], 20, size=count("*"), total=F.sum("value")
    )
    assert rows(trailing) == sort_rows(expected)


@pytest.mark.parametrize(
    "summarise", [ordering.order_statistics, ordering.order_statistics_of_few_groups]
)
def test_order_statistics_are_exact(grouped, grouped_values, summarise):
    expected = [
        (
            group,
            len(v),
            min(v),
            statistics.median_low(v),
            statistics.median_high(v),
            max(v),
        )
        for group, v in values_by_group(grouped_values).items()
    ]
    assert rows(summarise(grouped, "group", "value")) == sorted(expected)


def make_basket_rows(spark, baskets):
    basket_rows = [(n, item, n) for n, basket in enumerate(baskets) for item in basket]
    return spark.createDataFrame(basket_rows, "basket int, item int, weight long")


@pytest.mark.parametrize("small", [0, 4, 64])
def test_pair_counts_are_exact_for_any_basket_size_threshold(spark, monkeypatch, small):
    monkeypatch.setattr(pairs, "_TILE_SIDE", 8)
    rng = random.Random(small)
    baskets = [
        rng.sample(range(150), rng.choice([1, 2, 3, 4, 5, 5, 30])) for _ in range(60)
    ]
    pair_counts, pair_weights = Counter(), Counter()
    for n, basket in enumerate(baskets):
        for pair in combinations(sorted(basket), 2):
            pair_counts[pair] += 1
            pair_weights[pair] += n
    expected = [
        (*p, n, pair_weights[p]) for p, n in sorted(pair_counts.items()) if n > 1
    ]
    with Scratch(spark, "test") as scratch:
        assert (
            rows(
                pairs.find_repeated_pairs(
                    make_basket_rows(spark, baskets), scratch, small
                )
            )
            == expected
        )


def test_large_basket_is_counted_without_pair_explosion(spark):
    baskets = make_basket_rows(
        spark, [range(200_000), [1, 2, -1], range(199_998, 200_100)]
    )
    with Scratch(spark, "test") as scratch:
        result = rows(pairs.find_repeated_pairs(baskets, scratch))
    assert result == [(1, 2, 2, 1), (199_998, 199_999, 2, 2)]
