"""Hashtag trends, co-occurrence and sentiment. Tags without a matching post are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    isnotnull,
    lag,
    when,
)

from feedmart.functions import engagement
from feedmart.functions.times import week_start
from feedmart.marts.build import tagged_posts
from feedmart.operators.frames import alias_columns
from feedmart.operators.ordering import top_rows_per_group
from feedmart.operators.pairs import find_repeated_pairs
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import Scratch


def weekly_trending_tags(
    post_tags: DataFrame, posts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each week's top tags by week-over-week growth in post count."""
    dated_posts = posts.filter(isnotnull("post_timestamp"))
    weekly = (
        tagged_posts(
            post_tags,
            dated_posts,
            week_start(col("post_timestamp")).alias("week_start"),
        )
        .groupBy("week_start", "tag")
        .agg(count("*").alias("total_posts"))
    )
    tag_window = Window.partitionBy("tag").orderBy("week_start")
    is_consecutive = lag("week_start").over(tag_window) == date_sub("week_start", 7)
    trending = (
        weekly.withColumn(
            "previous_posts",
            when(is_consecutive, lag("total_posts").over(tag_window)).otherwise(0),
        )
        .withColumn("growth", col("total_posts") - col("previous_posts"))
        .filter(col("growth") > 0)
    )
    return top_rows_per_group(trending, "week_start", [desc("growth"), "tag"], limit)


def cooccurring_tag_pairs(post_tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the tag pairs that co-occur in at least two posts, with their lift and mean post score.

    A lift of 1 means the tags occur independently.
    """
    scratch = Scratch(posts.sparkSession, "tag-pairs")
    tagged = tagged_posts(
        post_tags, posts, engagement.engagement_score().alias("score")
    )
    basket_items = scratch.save(
        tagged.select(alias_columns(basket="post_id", item="tag", weight="score"))
    )
    pairs = with_counts = find_repeated_pairs(basket_items, scratch)
    posts_per_tag = basket_items.groupBy("item").count()
    for side in ("a", "b"):
        lookup = posts_per_tag.toDF(side, f"posts_{side}")
        with_counts = lookup_join(with_counts, lookup, side, skewed_like=pairs)
    num_tagged_posts = basket_items.agg(
        count_distinct("basket").cast("double")
    ).scalar()
    shared_posts = col("shared")
    return with_counts.select(
        alias_columns(
            tag_a="a",
            tag_b="b",
            shared_posts=shared_posts,
            lift=shared_posts
            * num_tagged_posts
            / (col("posts_a").cast("double") * col("posts_b")),
            avg_engagement_per_post=engagement.rounded_mean(
                col("weight"), shared_posts
            ),
        )
    )


def sentiment_by_tag(post_tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each tag's post count, reaction totals by type and the sentiment of the top type."""
    reaction_columns = (*engagement.REPORTED_REACTION_COLUMNS, "total_reactions")
    totals = alias_columns(
        total_posts=count("*"), total_reactions=F.sum("total_reactions")
    )
    return (
        tagged_posts(post_tags, posts, *reaction_columns)
        .groupBy("tag")
        .agg(*totals, *engagement.reaction_total_aggs())
        .withColumn("dominant_sentiment", engagement.dominant_sentiment())
        .drop("total_reactions")
    )


def top_posts_by_tag(
    post_tags: DataFrame, posts: DataFrame, users: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the highest-scoring posts per tag. Usernames are joined only after the top-N filter."""
    score = engagement.engagement_score().alias("engagement_score")
    tagged = tagged_posts(post_tags, posts, "user_id", score)
    top_posts = top_rows_per_group(
        tagged, "tag", [desc("engagement_score"), "post_id"], limit
    )
    usernames = users.select("user_id", "username")
    return lookup_join(
        top_posts, usernames, "user_id", "left", skewed_like=posts
    ).select("tag", "rank_no", "post_id", "user_id", "username", "engagement_score")
