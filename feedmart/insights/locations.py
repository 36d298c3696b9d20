"""Top tags and peak engagement hours by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, hour, isnotnull, min_by, struct

from feedmart.functions.engagement import (
    engagement_score,
    reported_location,
    rounded_mean,
)
from feedmart.marts.build import tagged_posts
from feedmart.operators.frames import alias_columns
from feedmart.operators.ordering import top_rows_per_group


def top_tags_by_location(
    post_tags: DataFrame, posts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most used tags per location, with each tag's share of all posts in that location."""
    tag_counts = (
        tagged_posts(post_tags, posts, reported_location())
        .groupBy("location", "tag")
        .agg(count("*").alias("total_posts"))
    )
    return (
        top_rows_per_group(tag_counts, "location", [desc("total_posts"), "tag"], limit)
        .join(posts.groupBy(reported_location()).count(), "location")
        .withColumn("post_share", col("total_posts") / col("count"))
        .drop("count")
    )


def peak_engagement_hours(posts: DataFrame) -> DataFrame:
    """Return each location's peak hour by mean score, and its mean over all timestamped posts."""
    hourly = (
        posts.filter(isnotnull("post_timestamp"))
        .groupBy(reported_location(), hour("post_timestamp").alias("posting_hour"))
        .agg(*alias_columns(total_posts=count("*"), score=F.sum(engagement_score())))
        .withColumn("avg_engagement", rounded_mean(col("score"), col("total_posts")))
    )
    peak_hour = min_by(
        struct("posting_hour", "total_posts", "avg_engagement"),
        struct(-col("avg_engagement"), "posting_hour"),
    )
    location_avg = rounded_mean(F.sum("score"), F.sum("total_posts"))
    return (
        hourly.groupBy("location")
        .agg(*alias_columns(best=peak_hour, location_avg_engagement=location_avg))
        .select("location", "best.*", "location_avg_engagement")
    )
