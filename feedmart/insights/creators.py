"""Creator engagement metrics over time and by gender and age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count_if,
    floor,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)

from feedmart.functions.engagement import engagement_score, rounded_mean
from feedmart.functions.times import month_start
from feedmart.operators.frames import alias_columns
from feedmart.operators.ordering import (
    with_descending_rank,
    with_global_row_number,
    with_trailing_aggregates,
)

# Aggregation levels of the gender and age band cube, indexed by Spark's grouping ID.
_CUBE_LEVELS = ["gender_age", "gender", "age", "all"]


def engagement_by_demographics(user_mart: DataFrame) -> DataFrame:
    """Aggregate the user mart by gender and ten-year age band, with subtotals and a grand total."""
    age_band = (floor(col("age") / 10) * 10).cast("int")
    total_posts = F.sum("total_posts")
    total_score = F.sum("total_engagement_score")
    cube = (
        user_mart.withColumn("age_band", age_band)
        .cube("gender", "age_band")
        .agg(
            *alias_columns(
                grouped_by=get(lit(_CUBE_LEVELS), grouping_id().cast("int")),
                total_users=F.count("*"),
                posting_users=count_if(col("total_posts") > 0),
                total_posts=total_posts,
                total_engagement_score=total_score,
                avg_engagement_per_post=rounded_mean(total_score, total_posts),
            )
        )
    )
    return cube.select("grouped_by", *cube.drop("grouped_by").columns)


def monthly_trend(posts: DataFrame) -> DataFrame:
    """Return score, month-over-month change, running total and rank per author and month with posts."""
    monthly = (
        posts_with_author_and_time(posts)
        .groupBy("user_id", month_start(col("post_timestamp")).alias("month_start"))
        .agg(
            *alias_columns(
                total_posts=F.count("*"),
                total_engagement_score=F.sum(engagement_score()),
            )
        )
    )
    score = col("total_engagement_score")
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(user_window) == add_months(
        "month_start", -1
    )
    trend = monthly.withColumns(
        {
            "score_change": score
            - when(is_consecutive, lag(score).over(user_window)).otherwise(0),
            "running_score": F.sum(score).over(user_window),
        }
    )
    return with_descending_rank(
        trend, "month_start", "total_engagement_score", "rank_in_month"
    )


def find_breakout_posts(
    posts: DataFrame, factor: int = 5, lookback: int = 20, min_posts: int = 5
) -> DataFrame:
    """Return the posts that score at least ``factor`` times their author's baseline.

    The baseline is the mean score of the author's previous ``lookback`` posts. It must be positive
    and based on at least ``min_posts`` posts.
    """
    scored = posts_with_author_and_time(posts).select(
        "post_id",
        "user_id",
        "post_timestamp",
        engagement_score().alias("engagement_score"),
    )
    with_history = with_trailing_aggregates(
        scored,
        "user_id",
        ["post_timestamp", "post_id"],
        lookback,
        earlier_posts=F.count("*"),
        earlier_total=F.sum("engagement_score"),
    )
    score, count, total = map(
        col, ("engagement_score", "earlier_posts", "earlier_total")
    )
    is_breakout = (count >= min_posts) & (total > 0) & (score * count >= factor * total)
    baseline = alias_columns(
        baseline_posts=count.cast("int"), baseline_score=total / count
    )
    return with_history.filter(is_breakout).select(
        "post_id", "user_id", score, *baseline
    )


def concentration(posts: DataFrame) -> DataFrame:
    """Group authors into percentiles by descending score, with the cumulative share of total score."""
    score = col("total_engagement_score")
    by_author = posts.filter(isnotnull("user_id")).groupBy("user_id")
    totals = by_author.agg(F.sum(engagement_score()).alias("total_engagement_score"))
    ranked = with_global_row_number(totals, [score.desc(), "user_id"], "place")
    num_authors = ranked.agg(F.count("*")).scalar()
    percentiles = (
        ranked.withColumn(
            "top_percent", ceil(100 * col("place") / num_authors).cast("int")
        )
        .groupBy("top_percent")
        .agg(*alias_columns(creators=F.count("*"), total_engagement_score=F.sum(score)))
    )
    # Unpartitioned windows are safe here because there are at most 100 rows.
    running_window = Window.orderBy("top_percent")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum(score).over(running_window), F.sum(score).over(full_window)
    )
    return percentiles.withColumn("cumulative_share", share)


def posts_with_author_and_time(posts: DataFrame) -> DataFrame:
    """Return the posts with a non-null author and timestamp."""
    return posts.filter(isnotnull("user_id") & isnotnull("post_timestamp"))
