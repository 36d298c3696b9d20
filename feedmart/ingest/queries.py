"""Queries that read, flatten and load the feed in a data directory.

Queries that write take an ``output`` location, which defaults to a temporary store in the shared
folder. The tables in ``data_dir`` are treated as read-only.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmart.ingest import accounting, flatten, history, parsing
from feedmart.ingest.staging import StagingArea, load_files, quarantine_documents
from feedmart.schemas import COMMENTS, FEED_FILES, POST_TAGS, POSTS, USERS
from feedmart.sources.scratch import materialize
from feedmart.sources.store import TableStore
from feedmart.sources.tables import Tables, table_path


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed profile per batch and user."""
    return flatten.users(Tables(spark, data_dir).records)


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per batch and post, with zero-filled counters and total reactions."""
    return flatten.posts(Tables(spark, data_dir).records)


def flatten_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (post, tag) pairs in each batch."""
    return flatten.post_tags(Tables(spark, data_dir).records)


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every comment in the feed as a typed row."""
    return flatten.comments(Tables(spark, data_dir).records)


def upsert_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each user's latest profile into the users table."""
    return _load_pending_batches(spark, data_dir, output, USERS)


def upsert_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each post's latest content and counters, preserving its author and timestamp."""
    return _load_pending_batches(spark, data_dir, output, POSTS)


def merge_post_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new (post, tag) pairs into the tags table."""
    return _load_pending_batches(spark, data_dir, output, POST_TAGS)


def merge_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new comments into the comments table."""
    return _load_pending_batches(spark, data_dir, output, COMMENTS)


def load_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the JSON files into all four tables in one commit and return a summary per post."""
    merged = load_files(spark, table_path(data_dir, FEED_FILES), data_dir, output)
    return accounting.post_overview(merged)


def incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Commit each daily batch separately and report its incoming and inserted row counts."""
    area = StagingArea(spark, output, seed=data_dir, keep_seed_repeats=True)
    return accounting.load_incrementally(area, Tables(spark, data_dir).records)


def post_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type, counter deltas and ignored updates for each batch and post."""
    tables = Tables(spark, data_dir)
    return history.build_post_changelog(tables.posts, tables.records)


def user_profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 profile history, which the users table does not retain."""
    tables = Tables(spark, data_dir)
    versions = history.build_profile_history(tables.users, tables.records)
    return TableStore(spark, output).publish_one("user_profile_history", versions)


def _load_pending_batches(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    area = StagingArea(spark, output, seed=data_dir, tables=[table])
    return area.load(Tables(spark, data_dir).records)[table]
