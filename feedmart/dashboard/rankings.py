"""Tag, location and posting slot rankings. Ties are broken by name for deterministic ranks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from feedmart.operators.ordering import top_rows, with_global_row_number


def leaderboard(mart: DataFrame, key_column: str) -> DataFrame:
    """Rank and sort the entire tag or location mart by descending post count."""
    return with_global_row_number(
        mart, [desc("total_posts"), key_column], "rank_no"
    ).orderBy("rank_no")


def most_used_tags(tag_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags by post count."""
    return top_rows(
        tag_mart.select("tag", "total_posts"), [desc("total_posts"), "tag"], limit
    )


def most_engaging_tags(tag_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags by average engagement, with no minimum post count."""
    tag_metrics = tag_mart.select("tag", "total_posts", "avg_engagement_per_post")
    return top_rows(tag_metrics, [desc("avg_engagement_per_post"), "tag"], limit)


def rank_time_slots(slot_mart: DataFrame) -> DataFrame:
    """Rank posting slots by descending average engagement.

    The mart has at most 169 rows, so a single-partition window is safe.
    """
    sort_keys = [desc("avg_engagement"), asc_nulls_last("posting_hour"), "day_of_week"]
    return slot_mart.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("rank_no"), "*"
    )
