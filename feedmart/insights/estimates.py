"""Approximate metrics from bounded-size sketches, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from feedmart.functions.engagement import engagement_score, reported_location
from feedmart.functions.times import month_start
from feedmart.insights.creators import posts_with_author_and_time
from feedmart.operators.frames import alias_columns
from feedmart.operators.frequent import frequent_values
from feedmart.operators.skew import lookup_join

# Log2 of the number of HyperLogLog registers; gives a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000
_PERCENTILES = (50, 90, 99)


def author_sketches(posts: DataFrame) -> DataFrame:
    """Return the post count and a storable HLL sketch of authors per location and month."""
    return (
        posts_with_author_and_time(posts)
        .groupBy(
            reported_location(), month_start(col("post_timestamp")).alias("month_start")
        )
        .agg(
            *alias_columns(
                total_posts=count("*"), authors=hll_sketch_agg("user_id", _HLL_BITS)
            )
        )
    )


def estimate_active_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per location and month. A null month marks the all-time rollup."""
    overall = sketches.groupBy("location").agg(
        *alias_columns(
            total_posts=F.sum("total_posts"), authors=hll_union_agg("authors")
        )
    )
    return (
        sketches.unionByName(overall, allowMissingColumns=True)
        .withColumn("active_users", hll_sketch_estimate("authors"))
        .drop("authors")
    )


def estimate_tag_audiences(post_tags: DataFrame, comments: DataFrame) -> DataFrame:
    """Count comments with a non-null author and estimate distinct commenters per tag.

    Comments are pre-aggregated into one sketch per post, so the join does not fan them out per tag.
    """
    post_sketches = (
        comments.filter(isnotnull("comment_user_id"))
        .groupBy("post_id")
        .agg(
            *alias_columns(
                comments=count("*"),
                writers=hll_sketch_agg("comment_user_id", _HLL_BITS),
            )
        )
    )
    audience = hll_sketch_estimate(hll_union_agg("writers"))
    return (
        lookup_join(post_tags, post_sketches, "post_id")
        .groupBy("tag")
        .agg(*alias_columns(total_comments=F.sum("comments"), audience=audience))
    )


def estimate_score_percentiles(posts: DataFrame) -> DataFrame:
    """Return the post count and approximate p50, p90 and p99 scores per location."""
    scores = percentile_approx(
        engagement_score(),
        [percent / 100 for percent in _PERCENTILES],
        _PERCENTILE_ACCURACY,
    )
    return posts.groupBy(reported_location()).agg(
        count("*").alias("total_posts"),
        *(
            scores[i].alias(f"p{percent}_score")
            for i, percent in enumerate(_PERCENTILES)
        ),
    )


def estimate_frequent_tags(
    post_tags: DataFrame, support: float = 0.004, error: float = 0.0005
) -> DataFrame:
    """Return the tags whose estimated share of all tag uses reaches ``support``, within ``error``."""
    frequent_tags = frequent_values(post_tags, "tag", support, error)
    return frequent_tags.select("tag", col("estimated_rows").alias("estimated_posts"))
