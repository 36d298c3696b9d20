"""Windowed aggregations over the stream of posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date, window

from feedmart.functions import engagement
from feedmart.marts.build import tagged_posts
from feedmart.operators.frames import alias_columns
from feedmart.operators.keyed import sum_per_key
from feedmart.operators.prefilter import prefilter_stored_rows
from feedmart.sources.revised_table import MergeOnReadTable
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Snapshot, Transaction
from feedmart.streaming.job import StreamJob

HOURLY_ENGAGEMENT = MergeOnReadTable(
    "hourly_engagement", ("hour_start", "location"), looked_up=False
)
# day_no is the first key column because Spark cannot skip Parquet pages on a TIMESTAMP_NTZ filter.
TAG_WINDOWS = MergeOnReadTable("tag_periods", ("day_no", "period_start", "tag"))


def hourly_engagement(posts: DataFrame) -> StreamJob:
    """Maintain post, share, reaction and score totals per hourly window and location."""
    hourly_totals = (
        posts.groupBy(
            window("post_timestamp", "1 hour"), engagement.reported_location()
        )
        .agg(*engagement.post_totals())
        .select(
            col("window.start").alias("hour_start"),
            *("location", "total_posts", "total_shares", "total_reactions"),
            engagement.total_score().alias("total_engagement_score"),
        )
    )
    return StreamJob(
        "hourly_engagement",
        hourly_totals,
        write=lambda change, batch, _: HOURLY_ENGAGEMENT.revise(change, batch),
        read=HOURLY_ENGAGEMENT.read,
        rereads_batch=False,
    )


def busy_tags(posts: DataFrame, post_tags: DataFrame, min_posts: int = 3) -> StreamJob:
    """Maintain post and score totals per tag over 24-hour windows that slide every six hours.

    ``post_tags`` is a static table. A stream-static join would shuffle all of it for every
    micro-batch, so it is prefiltered to the batch's posts. Each batch is pre-aggregated into
    six-hour buckets, and only those totals are expanded into their four sliding windows.
    """
    metrics = {
        "total_posts": lit(1),
        "total_engagement_score": engagement.engagement_score(),
    }

    def write_batch(change: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        batch_tags = prefilter_stored_rows(post_tags, batch, ["post_id"])
        tagged = tagged_posts(batch_tags, batch, "step", *metrics).drop("post_id")
        bucket_totals = scratch.save(sum_per_key(tagged, "step", "tag"))
        period_start = window("step", "24 hours", "6 hours")["start"].alias(
            "period_start"
        )
        window_deltas = bucket_totals.select(period_start, "tag", *metrics)
        day_no = unix_date(col("period_start").cast("date")).alias("day_no")
        TAG_WINDOWS.add(change, window_deltas.select(day_no, "*"))

    def read_result(snapshot: Snapshot) -> DataFrame:
        return TAG_WINDOWS.read(snapshot, lasting=col("total_posts") >= min_posts).drop(
            "day_no"
        )

    bucket_start = window("post_timestamp", "6 hours")["start"]
    events = posts.select("post_id", *alias_columns(step=bucket_start, **metrics))
    return StreamJob("busy_tags", events, write_batch, read_result)
