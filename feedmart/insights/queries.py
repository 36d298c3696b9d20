"""Trend, ranking and estimation queries over the staging tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.insights import activity, creators, estimates, locations, tags
from feedmart.marts.catalog import USER_MART
from feedmart.sources.store import TableStore
from feedmart.sources.tables import Tables


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten hashtags by week-over-week growth in post count."""
    tables = Tables(spark, data_dir)
    return tags.weekly_trending_tags(tables.post_tags, tables.posts)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hashtag pairs that co-occur in multiple posts, with their lift and mean post score."""
    tables = Tables(spark, data_dir)
    return tags.cooccurring_tag_pairs(tables.post_tags, tables.posts)


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reaction totals and the dominant sentiment for each hashtag."""
    tables = Tables(spark, data_dir)
    return tags.sentiment_by_tag(tables.post_tags, tables.posts)


def top_posts_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hashtag's ten highest-scoring posts, with their authors' usernames."""
    tables = Tables(spark, data_dir)
    return tags.top_posts_by_tag(tables.post_tags, tables.posts, tables.users)


def top_tags_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each location's ten most used hashtags."""
    tables = Tables(spark, data_dir)
    return locations.top_tags_by_location(tables.post_tags, tables.posts)


def best_hour_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's peak posting hour by mean engagement, along with its overall mean."""
    return locations.peak_engagement_hours(Tables(spark, data_dir).posts)


def demographic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, posts and score by gender and ten-year age band, with all subtotals."""
    return creators.engagement_by_demographics(USER_MART.read(Tables(spark, data_dir)))


def creator_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's monthly score, month-over-month change, running total and rank."""
    return creators.monthly_trend(Tables(spark, data_dir).posts)


def breakout_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts that scored at least five times their author's trailing average."""
    return creators.find_breakout_posts(Tables(spark, data_dir).posts)


def engagement_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of engagement for the top 1%, 2% and so on of creators."""
    return creators.concentration(Tables(spark, data_dir).posts)


def comment_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median and maximum comment delay for each post."""
    tables = Tables(spark, data_dir)
    return activity.response_times(tables.comments, tables.posts)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the users who posted or commented in the last 1, 7 and 28 days."""
    tables = Tables(spark, data_dir)
    return activity.active_users(tables.posts, tables.comments)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active users and retention for each monthly sign-up cohort."""
    tables = Tables(spark, data_dir)
    return activity.cohort_retention(tables.users, tables.posts, tables.comments)


def approx_location_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish author sketches per location and month, then estimate distinct authors from them."""
    sketches = estimates.author_sketches(Tables(spark, data_dir).posts)
    published = TableStore(spark, output).publish_one(
        "location_author_sketches", sketches
    )
    return estimates.estimate_active_authors(published)


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commenters for each hashtag."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_tag_audiences(tables.post_tags, tables.comments)


def approx_engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 engagement scores for each location."""
    return estimates.estimate_score_percentiles(Tables(spark, data_dir).posts)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of the most used hashtags without counting the rare ones."""
    return estimates.estimate_frequent_tags(Tables(spark, data_dir).post_tags)
