"""Consistency checks across the stored tables and against the source feed."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    lit,
)

from feedmart.functions.conversions import coalesce_zero
from feedmart.functions.engagement import REPORTED_REACTION_COLUMNS
from feedmart.ingest import flatten
from feedmart.operators.frames import alias_columns, union_all
from feedmart.operators.prefilter import prefilter_by_keys
from feedmart.operators.skew import lookup_join
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, USERS
from feedmart.sources.tables import TableSource

# Relationship name -> (child table, foreign key, parent table, primary key).
RELATIONSHIPS = {
    "post_author": (POSTS, "user_id", USERS, "user_id"),
    "tag_post": (POST_TAGS, "post_id", POSTS, "post_id"),
    "comment_post": (COMMENTS, "post_id", POSTS, "post_id"),
    "comment_author": (COMMENTS, "comment_user_id", USERS, "user_id"),
}


def find_dangling_references(staging: TableSource) -> DataFrame:
    """Return each relationship's foreign key values with no parent row, and their orphan counts.

    Child rows are aggregated before the join, so a hot key such as a viral post is looked up once.
    """

    def find_orphans(relationship: str) -> DataFrame:
        child, foreign_key, parent, primary_key = RELATIONSHIPS[relationship]
        reference_counts = (
            staging[child]
            .filter(isnotnull(foreign_key))
            .groupBy(col(foreign_key).alias("missing_id"))
            .agg(count("*").alias("orphan_rows"))
        )
        parent_keys = staging[parent].select(col(primary_key).alias("missing_id"))
        orphans = reference_counts.join(parent_keys, "missing_id", "left_anti")
        return orphans.select(lit(relationship).alias("relationship"), "*")

    return union_all(map(find_orphans, RELATIONSHIPS))


def find_comment_count_mismatches(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return posts whose ``comments_count`` differs from their stored or distinct comment count.

    Grouping by all columns first spreads a viral post's comments across tasks to avoid skew.
    """
    counts = (
        comments.groupBy(comments.columns)
        .count()
        .groupBy("post_id")
        .agg(*alias_columns(stored=F.sum("count"), different=count("*")))
    )
    reported = col("comments_count")
    stored = coalesce_zero("stored")
    distinct = coalesce_zero("different")
    return (
        posts.join(counts, "post_id", "left")
        .filter((reported != stored) | (reported != distinct))
        .select(
            "post_id",
            reported,
            *alias_columns(
                stored_rows=stored, distinct_rows=distinct, surplus=stored - reported
            ),
        )
    )


def implausible_values(
    staging: TableSource, age_range: tuple[int, int] = (13, 120)
) -> DataFrame:
    """Count the applicable and failing stored rows for each sanity check."""
    signups = staging[USERS].select("user_id", "date_created")
    posts = staging[POSTS]
    post_ts = col("post_timestamp")
    reaction_sum = reduce(operator.add, map(col, REPORTED_REACTION_COLUMNS))
    comment_ts = col("comment_timestamp")
    comments_by_post = staging[COMMENTS].select("post_id", comment_ts)
    comments_by_user = staging[COMMENTS].select(
        col("comment_user_id").alias("user_id"), comment_ts
    )
    rules = {
        "age_is_credible": (staging[USERS], col("age").between(*age_range)),
        "shares_not_negative": (posts, col("shares") >= 0),
        "reactions_add_up": (posts, col("total_reactions") == reaction_sum),
        "post_follows_signup": (
            lookup_join(posts.select("user_id", post_ts), signups, "user_id"),
            post_ts >= col("date_created"),
        ),
        "comment_follows_signup": (
            lookup_join(comments_by_user, signups, "user_id"),
            comment_ts >= col("date_created"),
        ),
        "comment_follows_post": (
            lookup_join(comments_by_post, posts.select("post_id", post_ts), "post_id"),
            comment_ts >= post_ts,
        ),
    }
    return union_all(
        df.agg(
            *alias_columns(
                rule=lit(rule),
                rows_checked=count(is_valid),
                failures=count_if(~is_valid),
            )
        )
        for rule, (df, is_valid) in rules.items()
    )


def find_stale_tags(stored_tags: DataFrame, records: DataFrame) -> DataFrame:
    """Return tags previously seen on a post that are missing from its latest delivery."""
    feed_posts = flatten.explode_posts(records)
    last_delivery = feed_posts.groupBy("post_id").agg(
        F.max("feed_date").alias("last_feed_date")
    )
    tag_history = prefilter_by_keys(stored_tags, feed_posts, ["post_id"]).unionByName(
        flatten.tag_copies(records), allowMissingColumns=True
    )
    return (
        lookup_join(tag_history, last_delivery, "post_id")
        .groupBy("post_id", "tag", "last_feed_date")
        .agg(bool_or(equal_null("feed_date", "last_feed_date")).alias("still_listed"))
        .filter(~col("still_listed"))
        .drop("still_listed")
    )
