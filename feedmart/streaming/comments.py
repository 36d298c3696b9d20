"""Streaming jobs over comments.

Without a watermark, Spark's stream-stream joins and session windows would keep every comment in
state indefinitely and send all comments on a viral post to one task. These jobs keep less state
and store it in tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, window

from feedmart.functions.times import interval_to_seconds, minutes
from feedmart.operators.frames import alias_columns
from feedmart.operators.prefilter import prefilter_stored_rows
from feedmart.operators.skew import lookup_join
from feedmart.session import run_actions_concurrently
from feedmart.sources.revised_table import MergeOnReadTable
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Snapshot, Transaction
from feedmart.streaming.job import StreamJob

EARLY_COMMENTS = "early_comments"
COMMENT_SESSIONS = MergeOnReadTable("comment_runs", ("post_id",))
_SEEN_POSTS = "seen_posts"
_PENDING_COMMENTS = "waiting_comments"


def early_comments(
    posts: DataFrame, comments: DataFrame, within_minutes: int = 60
) -> StreamJob:
    """Append comments made up to ``within_minutes`` after their post, in either arrival order.

    Each post arrives only once, so a comment is resolved as soon as its post is known. Unmatched
    comments are buffered and not reprocessed until their post arrives.
    """
    posts = posts.select("post_id", col("user_id").alias("author_id"), "post_timestamp")
    comments = comments.select("post_id", "comment_user_id", "comment_timestamp")
    events = posts.withColumn("has_post", lit(True)).unionByName(
        comments.filter(isnotnull("comment_timestamp")), allowMissingColumns=True
    )
    has_no_post = isnull("has_post")
    delay = col("comment_timestamp") - col("post_timestamp")
    is_early = delay.between(minutes(0), minutes(within_minutes))

    def write_batch(change: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        new_posts = batch.filter("has_post").select(*posts.columns, "has_post")
        new_comments = batch.filter(has_no_post).select(comments.columns)
        change.append(_SEEN_POSTS, new_posts.sortWithinPartitions("post_id"))
        candidate_posts = prefilter_stored_rows(
            change[_SEEN_POSTS], new_comments, ["post_id"]
        )
        joined = lookup_join(new_comments, candidate_posts, "post_id", "left")
        candidate_comments, resolved_count = (
            scratch.save(joined.filter(has_no_post | is_early)),
            0,
        )
        if _PENDING_COMMENTS in change.base:
            resolved = prefilter_stored_rows(
                change.base[_PENDING_COMMENTS], new_posts, ["post_id"]
            )
            resolved = lookup_join(resolved, new_posts, "post_id")
            resolved, resolved_count = scratch.save_measured(resolved, count("*"))
            candidate_comments = candidate_comments.unionByName(resolved)
        output = candidate_comments.filter(is_early).select(
            *("post_id", "author_id", "comment_user_id", "comment_timestamp"),
            interval_to_seconds(delay).alias("delay_seconds"),
        )
        run_actions_concurrently(
            scratch.spark,
            lambda: change.append(EARLY_COMMENTS, output),
            lambda: _update_pending_comments(
                change,
                candidate_comments.filter(has_no_post).select(comments.columns),
                resolved_count,
            ),
        )

    return StreamJob(
        "early_comments", events, write_batch, lambda snapshot: snapshot[EARLY_COMMENTS]
    )


def bursts(
    comments: DataFrame, gap_minutes: int = 30, min_comments: int = 3
) -> StreamJob:
    """Sessionize each post's comments with a maximum gap, including sessions that are still open.

    Comments in the same ``gap_minutes`` tumbling window always share a session, so they are
    pre-aggregated. This leaves about one row per post and window, even for viral posts. Sessions
    below ``min_comments`` are stored too, since a late comment can turn them into a burst.
    """

    def write_batch(change: Transaction, batch: DataFrame, _: Scratch) -> None:
        window_totals = _aggregate_sessions(
            batch, window("burst_start", f"{gap_minutes} minutes")
        )
        partial_sessions = window_totals.unionByName(
            COMMENT_SESSIONS.read_near(change.base, batch)
        )
        COMMENT_SESSIONS.revise(
            change, _merge_sessions(partial_sessions, minutes(gap_minutes))
        )

    def read_result(snapshot: Snapshot) -> DataFrame:
        return COMMENT_SESSIONS.read(snapshot).filter(
            col("total_comments") >= min_comments
        )

    event_time = col("comment_timestamp")
    session_columns = alias_columns(
        burst_start=event_time, burst_end=event_time, total_comments=lit(1)
    )
    events = comments.filter(event_time.isNotNull()).select("post_id", *session_columns)
    return StreamJob("comment_bursts", events, write_batch, read_result)


def _update_pending_comments(
    change: Transaction, unmatched: DataFrame, resolved_count: int
) -> None:
    """Buffer unmatched comments. Resolved rows are harmless and purged at half the buffer size."""
    change.append(_PENDING_COMMENTS, unmatched.sortWithinPartitions("post_id"))
    total_resolved = change.notes.get("settled_comments", 0) + resolved_count
    if total_resolved and 2 * total_resolved >= change.base.row_count(
        _PENDING_COMMENTS
    ):
        pending = change[_PENDING_COMMENTS]
        total_resolved = 0
        seen_posts = prefilter_stored_rows(change[_SEEN_POSTS], pending, ["post_id"])
        pending = lookup_join(pending, seen_posts, "post_id", "left_anti")
        change.replace(_PENDING_COMMENTS, pending.sortWithinPartitions("post_id"))
    change.notes["settled_comments"] = total_resolved


def _merge_sessions(sessions: DataFrame, gap: Column) -> DataFrame:
    """Merge each post's sessions that overlap or are at most ``gap`` apart."""
    post_window = Window.partitionBy("post_id").orderBy("burst_start", "burst_end")
    previous_end = F.max("burst_end").over(
        post_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn("starts_run", col("burst_start") - previous_end > gap)
    return _aggregate_sessions(flagged, count_if("starts_run").over(post_window))


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    aggregates = alias_columns(
        burst_start=F.min("burst_start"),
        burst_end=F.max("burst_end"),
        total_comments=F.sum("total_comments"),
    )
    return (
        sessions.withColumn("group", group_key)
        .groupBy("post_id", "group")
        .agg(*aggregates)
        .drop("group")
    )
