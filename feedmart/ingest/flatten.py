"""Flatten nested user records into typed user, post, tag and comment rows.

Every row keeps the ``feed_date`` of its batch. Child rows are extracted from the raw records
rather than from cleaned parent rows, so posts without an author are retained and every duplicate
of a post contributes its tags and comments.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, explode, inline, isnotnull

from feedmart.functions.conversions import (
    array_size_or_zero,
    coalesce_zero,
    to_int,
    to_utc_timestamp,
)
from feedmart.operators.frames import alias_columns
from feedmart.operators.keyed import deduplicate_by_key
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, REACTIONS, USERS


def explode_posts(records: DataFrame, *fields: str) -> DataFrame:
    """Explode ``posts`` into rows of ``feed_date``, ``user_id``, ``post_id`` and ``fields``.

    Zipping the requested fields instead of exploding whole structs lets the Parquet reader prune
    the other nested columns.
    """
    zipped = arrays_zip(
        *(col(f"posts.{name}").alias(name) for name in ("post_id", *fields))
    )
    return records.select("feed_date", "user_id", inline(zipped))


def typed_user_columns() -> list[Column]:
    """Return the expressions that map a raw record to the users schema."""
    return alias_columns(
        user_id="user_id",
        username="username",
        email="email",
        age=to_int(col("age")),
        gender="gender",
        name="name",
        date_created=to_utc_timestamp(col("date_created")),
    )


def typed_post_columns() -> list[Column]:
    """Return the expressions that map ``user_id`` and an exploded post to the posts schema."""
    counters = {
        f"{kind}_reactions": coalesce_zero(f"reactions.{kind}") for kind in REACTIONS
    }
    return alias_columns(
        post_id="post_id",
        user_id="user_id",
        post_text="post_text",
        post_timestamp=to_utc_timestamp(col("timestamp")),
        location="location",
        shares=coalesce_zero(to_int(col("shares"))),
        **counters,
        total_reactions=reduce(operator.add, counters.values()),
        comments_count=array_size_or_zero("comments"),
    )


def user_copies(records: DataFrame) -> DataFrame:
    """Return typed user rows with a non-null ID, including duplicates."""
    return records.filter(isnotnull("user_id")).select(
        "feed_date", *typed_user_columns()
    )


def post_copies(records: DataFrame) -> DataFrame:
    """Return typed post rows with a non-null ID, including duplicates. Null counters become 0."""
    fields = ("post_text", "timestamp", "location", "shares", "reactions", "comments")
    return _posts_with_id(records, *fields).select("feed_date", *typed_post_columns())


def users(records: DataFrame) -> DataFrame:
    """Return users deduplicated within each batch.

    Records have no update timestamp, so the row with the latest ``date_created`` is kept. Ties are
    broken by the greatest values in the remaining columns.
    """
    return deduplicate_by_key(
        user_copies(records), ["feed_date", "user_id"], ["date_created"]
    )


def posts(records: DataFrame) -> DataFrame:
    """Deduplicate posts per batch, keeping the greatest row by timestamp, then other columns."""
    return deduplicate_by_key(
        post_copies(records), ["feed_date", "post_id"], ["post_timestamp"]
    )


def tag_copies(records: DataFrame) -> DataFrame:
    """Explode the tags of posts with an ID, without normalizing or deduplicating them."""
    tags = _posts_with_id(records, "tags").select(
        "feed_date", "post_id", explode("tags").alias("tag")
    )
    return tags.filter(isnotnull("tag"))


def post_tags(records: DataFrame) -> DataFrame:
    """Return the distinct (post, tag) pairs in each batch."""
    return tag_copies(records).distinct()


def comments(records: DataFrame) -> DataFrame:
    """Return typed comment rows for posts with an ID. Deduplication is left to the merge."""
    exploded = _posts_with_id(records, "comments").select(
        "feed_date", "post_id", explode("comments").alias("entry")
    )
    return exploded.select(
        "feed_date",
        "post_id",
        *alias_columns(
            comment_user_id="entry.user_id",
            comment_text="entry.comment",
            comment_timestamp=to_utc_timestamp(col("entry.timestamp")),
        ),
    )


FLATTENERS = {USERS: users, POSTS: posts, POST_TAGS: post_tags, COMMENTS: comments}
_RAW_FLATTENERS = {
    USERS: user_copies,
    POSTS: post_copies,
    POST_TAGS: tag_copies,
    COMMENTS: comments,
}


@dataclass(frozen=True)
class Batch:
    """Incoming ``records`` as typed rows by table name, reusing any ``flattened`` tables."""

    records: DataFrame
    flattened: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.flattened[name]
            if name in self.flattened
            else _RAW_FLATTENERS[name](self.records)
        )

    def post_ids(self) -> DataFrame:
        """Return rows containing the batch's post IDs, without converting other post fields."""
        return (
            self.flattened[POSTS]
            if POSTS in self.flattened
            else explode_posts(self.records)
        )


def _posts_with_id(records: DataFrame, *fields: str) -> DataFrame:
    return explode_posts(records, *fields).filter(isnotnull("post_id"))
