"""Metrics for the content tab (from the content mart) and the posting-window tab (from posts)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, hour

from feedmart.functions import engagement
from feedmart.functions.conversions import coalesce_zero
from feedmart.functions.times import weekday_name
from feedmart.marts import subtotals
from feedmart.operators.frames import alias_columns
from feedmart.operators.ordering import top_rows

INTERACTIONS = (*engagement.REPORTED_REACTION_COLUMNS, "shares", "comments_count")
_DERIVED_COUNTERS = ("total_reactions", "engagement_score")


def summed(content_mart: DataFrame) -> DataFrame:
    """Pre-aggregate posts by length category and hour, keeping each group's earliest timestamp.

    The result can replace the post-level input to :func:`by_length`, :func:`interaction_totals`
    and :func:`engagement_by_hour`.
    """
    min_timestamp = F.min("post_timestamp").alias("post_timestamp")
    grouped = content_mart.groupBy(
        "post_length_category", hour("post_timestamp").alias("hour")
    )
    return grouped.agg(
        min_timestamp, *subtotals.sums([*INTERACTIONS, *_DERIVED_COUNTERS])
    ).drop("hour")


def by_length(content_mart: DataFrame) -> DataFrame:
    """Return the post count and unrounded average engagement score per length category."""
    post_count = subtotals.post_count(content_mart)
    return content_mart.groupBy("post_length_category").agg(
        *alias_columns(
            total_posts=post_count,
            avg_engagement_score=F.sum("engagement_score") / post_count,
        )
    )


def interaction_totals(content_mart: DataFrame) -> DataFrame:
    """Return unweighted totals, one row per interaction type (each reaction, shares, comments)."""
    totals = content_mart.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in INTERACTIONS)
    )
    return totals.unpivot([], list(INTERACTIONS), "interaction_type", "total_count")


def top_posts(content_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top posts by engagement score, breaking ties by lowest ``post_id``."""
    return top_rows(content_mart, [desc("engagement_score"), "post_id"], limit)


def scorecards(content_mart: DataFrame) -> DataFrame:
    """Return each post's engagement score, slot score and labels for post-level drill-down."""
    derived_columns = alias_columns(
        slot_score=engagement.slot_score(),
        day_of_week=weekday_name(col("post_timestamp")),
        dominant_reaction_type=engagement.dominant_reaction("{}_reactions"),
        dominant_sentiment=engagement.dominant_sentiment("{}_reactions"),
    )
    base_columns = (
        "post_id",
        *engagement.SCORED_COUNTERS,
        "post_length_category",
        "engagement_score",
    )
    return content_mart.select(*base_columns, *derived_columns)


def engagement_by_hour(posts: DataFrame) -> DataFrame:
    """Return totals and average engagement per hour of day, sorted by hour with nulls last.

    This uses the engagement score rather than the slot score, so it cannot be rolled up from the
    posting-time mart.
    """
    grouped = posts.groupBy(hour("post_timestamp").alias("posting_hour"))
    return (
        grouped.agg(*subtotals.post_totals(posts))
        .withColumn("avg_engagement", engagement.avg_score_per_post())
        .drop("total_comments")
        .orderBy(asc_nulls_last("posting_hour"))
    )
