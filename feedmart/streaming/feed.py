"""Streaming jobs over the feed's user records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from feedmart.functions.engagement import signed_post_totals, total_score
from feedmart.ingest import flatten
from feedmart.ingest.accounting import post_overview
from feedmart.ingest.merge import COMMENT_KEY, reduce_post_versions, post_versions
from feedmart.ingest.staging import StagingArea
from feedmart.operators.keyed import find_new_rows
from feedmart.operators.prefilter import filter_by_key_ranges
from feedmart.session import run_actions_concurrently
from feedmart.sources.revised_table import MergeOnReadTable
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Snapshot, Transaction
from feedmart.streaming.job import StreamJob

NEW_COMMENTS = "new_comments"
CREATOR_TOTALS = MergeOnReadTable("creator_totals", ("user_id",))
_POST_VERSIONS = MergeOnReadTable("post_versions", ("post_id",))


def load_records(records: DataFrame, staging: StagingArea) -> StreamJob:
    """Merge incoming deliveries into the staging tables. Must run on the staging area's store.

    Deliveries may arrive in any order and several at once, but a delivery must not span two
    micro-batches: move its folder into place atomically, and do not limit the batch size.
    """
    return StreamJob(
        "load_records",
        records,
        write=lambda change, batch, _: staging.merge(change, batch),
        read=post_overview,
    )


def load_documents(documents: DataFrame, staging: StagingArea) -> StreamJob:
    """Like :func:`load_records`, but for JSON documents. Each micro-batch is one delivery."""
    return StreamJob(
        "load_documents",
        documents,
        write=lambda change, batch, _: staging.merge_documents(change, batch),
        read=post_overview,
    )


def creator_totals(records: DataFrame) -> StreamJob:
    """Incrementally maintain per-author totals as posts and their updates arrive in any order.

    A post takes its author from its earliest version and its counters from its latest. Each batch
    subtracts its posts' previous values from the totals and adds their updated values.
    """

    def write_batch(change: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        previous = scratch.save(_POST_VERSIONS.read_near(change.base, batch))
        updated = scratch.save(reduce_post_versions(batch.unionByName(previous)))
        deltas = _compute_creator_deltas(updated, +1).unionByName(
            _compute_creator_deltas(previous, -1)
        )
        run_actions_concurrently(
            scratch.spark,
            lambda: _POST_VERSIONS.revise(change, updated),
            lambda: CREATOR_TOTALS.add(change, deltas),
        )

    def read_result(snapshot: Snapshot) -> DataFrame:
        totals = CREATOR_TOTALS.read(snapshot).filter(col("total_posts") > 0)
        return totals.withColumn("total_engagement_score", total_score())

    return StreamJob(
        "creator_totals",
        post_versions(flatten.post_copies(records)),
        write_batch,
        read_result,
    )


def new_comments(records: DataFrame, stored: DataFrame) -> StreamJob:
    """Append deduplicated comments, skipping those in ``stored`` or with no commenter or timestamp.

    The output table also serves as the deduplication state. Unlike ``dropDuplicates``, this
    deduplicates heavily repeated comments before the shuffle.
    """

    def write_batch(change: Transaction, batch: DataFrame, _: Scratch) -> None:
        existing = stored.unionByName(change.base.get(NEW_COMMENTS, stored.limit(0)))
        existing_in_range = filter_by_key_ranges(existing, batch, "post_id")
        new_rows = find_new_rows(existing_in_range, batch, [*map(col, COMMENT_KEY)])
        change.append(NEW_COMMENTS, new_rows.sortWithinPartitions("post_id"))

    incoming = flatten.comments(records).drop("feed_date").dropna(subset=COMMENT_KEY)
    return StreamJob(
        "new_comments", incoming, write_batch, lambda snapshot: snapshot[NEW_COMMENTS]
    )


def _compute_creator_deltas(versions: DataFrame, sign: int) -> DataFrame:
    posts = versions.select(col("earliest.user_id").alias("author"), "latest.*")
    return posts.filter(isnotnull("author")).select(
        col("author").alias("user_id"), *signed_post_totals(sign)
    )
