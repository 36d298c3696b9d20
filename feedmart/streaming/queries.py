"""Run the streaming jobs over the tables in a data folder.

Each query replays its input tables in full as file streams, stops and restarts the job halfway,
and returns the final result. ``feedmart stream`` runs the same jobs on live landing folders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmart.ingest.staging import StagingArea
from feedmart.sources.tables import Tables
from feedmart.streaming import comments, feed, posts
from feedmart.streaming.replay import Replay


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming deliveries into the staging tables and return an overview of every post."""
    staging = StagingArea(spark, seed=data_dir)
    with Replay(spark) as replay:
        records = _replay_deliveries(replay, Tables(spark, data_dir))
        return replay.run(feed.load_records(records, staging), staging.store)


def stream_creator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per creator, counting only the latest version of each post."""
    with Replay(spark) as replay:
        return replay.run(
            feed.creator_totals(_replay_deliveries(replay, Tables(spark, data_dir)))
        )


def stream_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each comment that is not already in the warehouse once, on its first delivery."""
    tables = Tables(spark, data_dir)
    with Replay(spark) as replay:
        return replay.run(
            feed.new_comments(_replay_deliveries(replay, tables), tables.comments)
        )


def stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running post and engagement totals per city and hour."""
    with Replay(spark) as replay:
        return replay.run(
            posts.hourly_engagement(_replay_posts(replay, Tables(spark, data_dir)))
        )


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hashtags with at least three posts in a 24-hour sliding window."""
    tables = Tables(spark, data_dir)
    with Replay(spark) as replay:
        return replay.run(
            posts.busy_tags(_replay_posts(replay, tables), tables.post_tags)
        )


def stream_early_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post and comment streams and emit comments made in each post's first hour."""
    tables = Tables(spark, data_dir)
    with Replay(spark) as replay:
        return replay.run(
            comments.early_comments(
                _replay_posts(replay, tables), _replay_comments(replay, tables)
            )
        )


def stream_comment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each post's comments and return sessions with at least three comments."""
    with Replay(spark) as replay:
        return replay.run(
            comments.bursts(_replay_comments(replay, Tables(spark, data_dir)))
        )


def _replay_deliveries(replay: Replay, tables: Tables) -> DataFrame:
    return replay.stream(tables.records, col("feed_date"))


def _replay_posts(replay: Replay, tables: Tables) -> DataFrame:
    return replay.stream(tables.posts.drop("post_text"))


def _replay_comments(replay: Replay, tables: Tables) -> DataFrame:
    return replay.stream(tables.comments.drop("comment_text"))
