"""User activity metrics: comment response times, rolling active users and cohort retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from feedmart.functions.times import (
    interval_to_seconds,
    month_start,
    calendar_months_between,
)
from feedmart.operators.frames import alias_columns
from feedmart.operators.ordering import order_statistics, order_statistics_of_few_groups
from feedmart.operators.skew import HotKeys


def response_times(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the minimum, exact median and maximum comment delay per post, in seconds.

    Comments dated before their post are excluded. Most posts are joined and sorted after a single
    shuffle. The few hot keys (viral posts) are too large for one task and use a distributed sort.
    """
    comments = comments.select("post_id", "comment_timestamp").dropna()
    posts = posts.select("post_id", "post_timestamp")
    hot_keys = HotKeys.find(comments, "post_id")
    is_hot = hot_keys.contains("post_id")

    def compute_delays(comments_df: DataFrame, posts_df: DataFrame) -> DataFrame:
        commented_at = col("comment_timestamp")
        posted_at = col("post_timestamp")
        joined = comments_df.join(posts_df, "post_id").filter(commented_at >= posted_at)
        return joined.select("post_id", (commented_at - posted_at).alias("delay"))

    summary = order_statistics(
        compute_delays(comments.filter(~is_hot), posts), "post_id", "delay"
    )
    if hot_keys:
        # Safe to broadcast: there is one post per hot key, and the number of hot keys is bounded.
        hot_delays = compute_delays(
            comments.filter(is_hot), broadcast(posts.filter(is_hot))
        )
        summary = summary.unionByName(
            order_statistics_of_few_groups(hot_delays, "post_id", "delay")
        )
    return summary.select(
        "post_id",
        *alias_columns(
            timed_comments="size",
            first_delay_seconds=interval_to_seconds(col("least")),
            median_delay_seconds=interval_to_seconds(
                col("lower_middle") + col("upper_middle")
            )
            / 2,
            last_delay_seconds=interval_to_seconds(col("greatest")),
        ),
    )


def active_users(
    posts: DataFrame, comments: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact rolling active user counts per window size for each day with activity.

    Each user is counted once, via their most recent active day. Daily user counts grouped by the
    gap to the next active day are therefore enough, and user rows are not replicated per window.
    """
    max_window_days = max(window_days)
    user_days = (
        _activity_events(posts, comments)
        .select("user_id", to_date("time").alias("day"))
        .distinct()
    )
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_covered = least(datediff(next_active_day, "day"), lit(max_window_days))
    exploded_counts = (
        user_days.select("day", days_covered.alias("days"))
        .groupBy("day", "days")
        .count()
        .withColumn("days_ago", explode(sequence(lit(0), col("days") - 1)))
    )

    def count_active(days: int) -> Column:
        return F.sum(when(col("days_ago") < days, col("count"))).alias(
            f"active_{days}d"
        )

    return (
        exploded_counts.groupBy(date_add("day", "days_ago").alias("activity_date"))
        .agg(F.min("days_ago").alias("idle_days"), *map(count_active, window_days))
        .filter(col("idle_days") == 0)
        .drop("idle_days")
    )


def cohort_retention(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count the users who posted or commented, by sign-up month and months since sign-up."""
    user_cohorts = users.filter(isnotnull("date_created")).select(
        "user_id", month_start(col("date_created")).alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )
    months_since = calendar_months_between(col("cohort_month"), col("month")).alias(
        "months_since"
    )
    return (
        _activity_events(posts, comments)
        .select("user_id", month_start(col("time")).alias("month"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_users", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def _activity_events(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``time`` of every post and comment where both are non-null."""
    post_events = posts.select("user_id", col("post_timestamp").alias("time"))
    comment_events = comments.select(
        alias_columns(user_id="comment_user_id", time="comment_timestamp")
    )
    return post_events.unionByName(comment_events).filter(
        isnotnull("user_id") & isnotnull("time")
    )
