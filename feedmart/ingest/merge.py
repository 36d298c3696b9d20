"""Merge rules for each staging table.

Each rule accepts any number of batches and returns the result of applying them oldest first, so
catching up on several days takes a single pass over the stored table. Rows are never deleted.

Stored rows may carry the dates of the batches that inserted and last updated them. With those
dates, merges are idempotent and independent of arrival order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnull,
    struct,
    unix_date,
    when,
)

from feedmart.ingest.flatten import Batch
from feedmart.operators.frames import split_rows
from feedmart.operators.keyed import (
    ADDED_ON,
    REVISED_ON,
    deduplicate_by_key,
    find_new_rows,
    upsert,
)
from feedmart.operators.prefilter import prefilter_by_keys
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, USERS

# Post columns that keep their values from the initial insert.
IMMUTABLE_POST_COLUMNS = ("post_timestamp", "user_id")
COMMENT_KEY = ("post_id", "comment_user_id", "comment_timestamp")
DATE_COLUMNS = {
    USERS: (REVISED_ON,),
    POSTS: (ADDED_ON, REVISED_ON),
    POST_TAGS: (),
    COMMENTS: (ADDED_ON,),
}


def merged_users(stored: DataFrame, batch: Batch) -> DataFrame:
    """Upsert users. The latest profile overwrites every stored column, even with nulls."""
    latest = deduplicate_by_key(
        batch[USERS], ["user_id"], first=["feed_date", "date_created"]
    )
    latest = latest.withColumnRenamed("feed_date", REVISED_ON)
    return upsert(stored, latest, ["user_id"], batch_keys=batch[USERS])


def merged_posts(stored: DataFrame, batch: Batch) -> DataFrame:
    """Upsert posts with the latest text, location and counters and the earliest author and time."""
    incoming = batch[POSTS]
    mutable_columns = incoming.drop(
        "feed_date", "post_id", *IMMUTABLE_POST_COLUMNS
    ).columns
    posts = reduce_post_versions(post_versions(incoming)).select(
        "post_id",
        *(f"earliest.{name}" for name in IMMUTABLE_POST_COLUMNS),
        *(f"latest.{name}" for name in mutable_columns),
        date_from_unix_date(-col("earliest.earliness")).alias(ADDED_ON),
        col("latest.feed_date").alias(REVISED_ON),
    )
    return upsert(
        stored, posts, ["post_id"], IMMUTABLE_POST_COLUMNS, batch_keys=batch.post_ids()
    )


def merged_post_tags(stored: DataFrame, batch: Batch) -> DataFrame:
    """Union and deduplicate (post, tag) pairs. Tags that a post no longer lists are retained."""
    return stored.unionByName(batch[POST_TAGS].select(stored.columns)).distinct()


def new_post_tags(stored: DataFrame, batch: Batch) -> DataFrame:
    """Return the distinct (post, tag) pairs that are not stored yet."""
    incoming = batch[POST_TAGS].select(stored.columns)
    # A prefilter on post_id alone is smaller than one on (post_id, tag).
    existing = prefilter_by_keys(stored, incoming, ["post_id"])
    return incoming.distinct().join(existing, stored.columns, "left_anti")


def new_comments(stored: DataFrame, batch: Batch) -> DataFrame:
    """Return the comments to insert, each with the greatest text from its earliest batch.

    Comments are keyed by post, commenter and timestamp. If part of the key is null, the text must
    match too. This preserves distinct anonymous comments while keeping replays idempotent.
    """
    return _new_comments(stored, batch[COMMENTS])


def backfilled_comments(stored: DataFrame, batch: Batch, first_day: date) -> DataFrame:
    """Merge late-arriving comments, which may replace those added after ``first_day``."""
    replaceable, finalized = split_rows(stored, col(ADDED_ON) > first_day)
    incoming = batch[COMMENTS]
    candidates = incoming.unionByName(
        replaceable.withColumnRenamed(ADDED_ON, "feed_date")
    )
    # Loads only insert new keys, so a replaceable comment cannot match a finalized one.
    return finalized.unionByName(
        _new_comments(finalized, candidates, maybe_seen=incoming)
    )


def post_versions(posts: DataFrame) -> DataFrame:
    """Pack each post row into ``earliest`` and ``latest`` structs for aggregation with ``max``.

    Within a batch, both orderings agree with the row kept by :func:`feedmart.ingest.flatten.posts`.
    """
    sort_columns = ("feed_date", *IMMUTABLE_POST_COLUMNS)
    other_columns = [
        name for name in posts.columns if name not in ("post_id", *sort_columns)
    ]
    return posts.select(
        "post_id",
        struct(earliness(), *IMMUTABLE_POST_COLUMNS).alias("earliest"),
        struct(*sort_columns, *other_columns).alias("latest"),
    )


def reduce_post_versions(versions: DataFrame) -> DataFrame:
    """Aggregate :func:`post_versions` to one row per post. The result can be re-aggregated."""
    return versions.groupBy("post_id").agg(
        F.max("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def earliness() -> Column:
    """Return a sort key that is greater for earlier feed dates."""
    return (-unix_date("feed_date")).alias("earliness")


def _new_comments(
    stored: DataFrame, candidates: DataFrame, maybe_seen: DataFrame | None = None
) -> DataFrame:
    has_null_key = isnull("comment_user_id") | isnull("comment_timestamp")
    dedup_key = [*map(col, COMMENT_KEY), when(has_null_key, col("comment_text"))]
    dated = candidates.withColumn(ADDED_ON, col("feed_date"))
    return find_new_rows(
        stored, dated, dedup_key, prefer=[earliness()], maybe_seen=maybe_seen
    )
