"""Transformations that build the marts from the staging tables.

Comment totals come from the posts' ``comments_count``, so no mart reads the comments table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, hour

from feedmart.functions import engagement
from feedmart.functions.conversions import coalesce_zero
from feedmart.functions.times import weekday_name
from feedmart.marts import subtotals
from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join


def user_engagement(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute totals, score and dominant reaction per user, including users with no posts.

    Posts are aggregated before the join, so prolific authors do not skew it.
    """
    return join_user_totals(users, author_totals(posts))


def author_totals(posts: DataFrame) -> DataFrame:
    """Count posts and sum each engagement counter per author."""
    return posts.groupBy("user_id").agg(
        *engagement.post_totals(), *engagement.reaction_total_aggs()
    )


def join_user_totals(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Build :func:`user_engagement` from the precomputed :func:`author_totals` of all posts."""
    metrics = "posts shares like love haha wow sad angry reactions comments".split()
    profiles = users.select("user_id", "username", "name", "age", "gender")
    return (
        profiles.join(totals, "user_id", "left")
        .select(
            *profiles.columns,
            *(coalesce_zero(f"total_{m}").alias(f"total_{m}") for m in metrics),
        )
        .withColumns(
            {
                "total_engagement_score": engagement.total_score(),
                "avg_engagement_per_post": engagement.avg_score_per_post(),
                "dominant_reaction_type": engagement.dominant_reaction(),
                "dominant_sentiment": engagement.dominant_sentiment(),
            }
        )
    )


def content_performance(posts: DataFrame) -> DataFrame:
    """Return each post's counters, text length and engagement score."""
    length = F.length("post_text")
    return posts.select(
        *("post_id", "user_id", "post_timestamp", "location", "shares"),
        *engagement.REPORTED_REACTION_COLUMNS,
        *("total_reactions", "comments_count"),
        *alias_columns(
            post_length_chars=length,
            post_length_category=engagement.length_category(length),
            engagement_score=engagement.engagement_score(),
        ),
    )


def tag_analysis(post_tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute totals and mean score per tag. A post counts in full under each of its tags."""
    tagged = tagged_posts(post_tags, posts, *engagement.SCORED_COUNTERS)
    return with_mean_score(tagged.groupBy("tag").agg(*engagement.post_totals()))


def location_analysis(posts: DataFrame) -> DataFrame:
    """Compute the distinct author count, totals and mean score per location.

    The distinct count shuffles on location and author, which limits skew from large cities.
    """
    active_users = count_distinct("user_id").alias("active_users")
    by_location = posts.groupBy(engagement.reported_location())
    return with_mean_score(by_location.agg(active_users, *subtotals.post_totals(posts)))


def summed_by_location_and_author(posts: DataFrame) -> DataFrame:
    """Pre-aggregate posts into subtotals that :func:`location_analysis` accepts as input."""
    return posts.groupBy("location", "user_id").agg(
        *subtotals.sums(engagement.SCORED_COUNTERS)
    )


def time_of_day_activity(posts: DataFrame) -> DataFrame:
    """Compute post count and mean slot score by hour and weekday (both null for undated posts)."""
    timestamp = col("post_timestamp")
    mean_score = engagement.rounded_mean(F.sum(engagement.slot_score()), count("*"))
    return posts.groupBy(
        *alias_columns(
            posting_hour=hour(timestamp), day_of_week=weekday_name(timestamp)
        )
    ).agg(*alias_columns(total_posts=count("*"), avg_engagement=mean_score))


def tagged_posts(
    post_tags: DataFrame, posts: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner-join tags to posts, returning ``post_id``, ``tag`` and the given post columns."""
    return lookup_join(post_tags, posts.select("post_id", *columns), "post_id")


def with_mean_score(totals: DataFrame) -> DataFrame:
    """Add ``avg_engagement_per_post`` to a group's post totals."""
    return totals.withColumn("avg_engagement_per_post", engagement.avg_score_per_post())
