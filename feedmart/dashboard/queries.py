"""Dashboard panel queries that run against a data directory.

Each panel reads its mart if it is materialized there. Otherwise, only the required columns are
computed from the staging tables.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmart.dashboard import content, rankings, snapshot, users
from feedmart.dashboard.users import DEFAULT_FILTER, UserFilter
from feedmart.marts.catalog import (
    CONTENT_MART,
    LOCATION_MART,
    SLOT_MART,
    TAG_MART,
    USER_MART,
)
from feedmart.schemas import POSTS
from feedmart.sources.tables import Tables

CORE_AUDIENCE = UserFilter(genders=("female", "other", None), ages=(25, 44))


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, user_filter: UserFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return the metrics for all five tabs from the materialized marts, one row per metric."""
    return snapshot.figures(
        snapshot.materialize_inputs(Tables(spark, data_dir)), user_filter
    )


def empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the dashboard's five input tables are empty."""
    return snapshot.input_status(Tables(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genders and age range available in the user filter."""
    return users.filter_choices(Tables(spark, data_dir).users)


def filter_users(
    spark: SparkSession, data_dir: str, user_filter: UserFilter = CORE_AUDIENCE
) -> DataFrame:
    """List users filtered by gender and age, with their post count and total engagement score."""
    filtered_users = _filtered_users(spark, data_dir, user_filter)
    return filtered_users.select(
        *users.PROFILE_COLUMNS, "total_posts", "total_engagement_score"
    )


def user_kpis(
    spark: SparkSession, data_dir: str, user_filter: UserFilter = DEFAULT_FILTER
) -> DataFrame:
    """Compute user count, post count, total score and posts per user for the filtered users."""
    return users.kpis(_filtered_users(spark, data_dir, user_filter))


def sentiment_distribution(
    spark: SparkSession, data_dir: str, user_filter: UserFilter = DEFAULT_FILTER
) -> DataFrame:
    """Break down the filtered users by dominant audience sentiment."""
    return users.sentiment_shares(_filtered_users(spark, data_dir, user_filter))


def top_creators(
    spark: SparkSession, data_dir: str, user_filter: UserFilter = DEFAULT_FILTER
) -> DataFrame:
    """Rank the top ten filtered users by total engagement score."""
    return users.top_creators(_filtered_users(spark, data_dir, user_filter))


def age_vs_engagement(
    spark: SparkSession, data_dir: str, user_filter: UserFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return each filtered author's age and average engagement score for a scatter plot."""
    return users.age_engagement_points(_filtered_users(spark, data_dir, user_filter))


def engagement_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average engagement across short, medium and long posts."""
    return content.by_length(CONTENT_MART.read(Tables(spark, data_dir)))


def interaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shares, comments and each reaction type across all posts."""
    return content.interaction_totals(CONTENT_MART.read(Tables(spark, data_dir)))


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten highest-scoring posts."""
    return content.top_posts(CONTENT_MART.read(Tables(spark, data_dir)))


def post_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's engagement score, slot score, length category, weekday and sentiment."""
    return content.scorecards(CONTENT_MART.read(Tables(spark, data_dir)))


def hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume and average engagement by hour of day."""
    return content.engagement_by_hour(Tables(spark, data_dir).posts)


def top_tags_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most used hashtags."""
    return rankings.most_used_tags(TAG_MART.read(Tables(spark, data_dir)))


def top_tags_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten hashtags by average engagement per post."""
    return rankings.most_engaging_tags(TAG_MART.read(Tables(spark, data_dir)))


def tag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hashtags by descending post count."""
    return rankings.leaderboard(TAG_MART.read(Tables(spark, data_dir)), "tag")


def location_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by descending post count."""
    return rankings.leaderboard(LOCATION_MART.read(Tables(spark, data_dir)), "location")


def best_posting_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank posting slots (weekday and hour) by descending average engagement."""
    return rankings.rank_time_slots(SLOT_MART.read(Tables(spark, data_dir)))


def _filtered_users(
    spark: SparkSession, data_dir: str, user_filter: UserFilter
) -> DataFrame:
    return user_filter.apply(USER_MART.read(Tables(spark, data_dir)))
