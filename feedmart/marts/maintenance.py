"""Incremental maintenance of the tag mart from the changes in each batch.

A full rebuild joins all tags to all posts. The mart's totals are additive, so it is enough to
store each post's contribution to each of its tags and apply the deltas.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from feedmart.functions.conversions import coalesce_zero
from feedmart.functions.engagement import POST_TOTALS, signed_post_totals
from feedmart.ingest import flatten
from feedmart.ingest.deliveries import Ledger, delivered_on, delivery_dates
from feedmart.marts.build import with_mean_score
from feedmart.marts.catalog import TAG_MART
from feedmart.operators.keyed import deduplicate_by_key, sum_per_key
from feedmart.operators.skew import lookup_join
from feedmart.session import run_actions_concurrently
from feedmart.sources.revised_table import MergeOnReadTable
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Snapshot, TableStore, Transaction
from feedmart.sources.tables import Tables

# Tags with no matching post are kept with null totals, since the post may arrive later.
_CONTRIBUTIONS = MergeOnReadTable("tag_contributions", ("post_id", "tag"))
_DELIVERED_POSTS = MergeOnReadTable("delivered_post_totals", ("post_id",))
_APPLIED_BATCHES = Ledger(_CONTRIBUTIONS.name)


def apply_pending_batches(store: TableStore, tables: Tables) -> DataFrame:
    """Apply pending batches to the tag mart one at a time, initialising the mart if needed."""
    if _CONTRIBUTIONS.name not in store.latest():
        init_tag_mart(store, tables.post_tags, tables.posts)
    records = tables.records
    for batch_date in delivery_dates(records):
        apply_batch(store, delivered_on(records, batch_date), batch_date)
    change = store.begin()
    if _was_overwritten(change.base):
        _write_mart(change, _totals(change.base))
        change.commit()
    return store.latest()[TAG_MART.name]


def init_tag_mart(
    store: TableStore, post_tags: DataFrame, posts: DataFrame
) -> Snapshot:
    """Build and store the tag mart and its per-post contributions from the given tables."""
    counters = posts.select("post_id", *signed_post_totals(+1))
    change = store.begin()
    with Scratch(store.spark, "tag-contributions") as scratch:
        # Materialize first: sorting samples its input, which would run the join a second time.
        contributions = scratch.save(
            lookup_join(post_tags, counters, "post_id", "left").distinct()
        )
        run_actions_concurrently(
            store.spark,
            lambda: _CONTRIBUTIONS.revise(change, contributions),
            lambda: _write_mart(change, contributions),
        )
    return change.commit()


def apply_batch(
    store: TableStore, records: DataFrame, batch_date: date | None = None
) -> Snapshot:
    """Apply one batch to the mart. A late batch adds its tags without overwriting newer counters.

    Replays are idempotent: they are skipped by ``batch_date``, or produce no deltas without one.
    """
    change = store.begin()
    applied_dates = _APPLIED_BATCHES.dates(change)
    if batch_date in applied_dates:
        return change.base
    with Scratch(store.spark, "tag-changes") as scratch:
        as_of = (
            lit(batch_date or max(applied_dates, default=None))
            .cast("date")
            .alias("as_of")
        )
        totals = struct(signed_post_totals(+1)).alias("now")
        posts = scratch.save(flatten.posts(records).select("post_id", as_of, totals))
        if batch_date and any(
            applied_date > batch_date for applied_date in applied_dates
        ):
            posts = scratch.save(_latest_totals(change.base, posts))
        updates = scratch.save(_changed_contributions(change.base, records, posts))
        deltas = [
            (col(f"now.{name}") - coalesce_zero(name)).alias(name)
            for name in POST_TOTALS
        ]
        partial_totals = _totals(change.base).unionByName(
            updates.select("tag", *deltas)
        )
        run_actions_concurrently(
            store.spark,
            lambda: _write_mart(change, partial_totals),
            lambda: _CONTRIBUTIONS.revise(
                change, updates.select("post_id", "tag", "now.*")
            ),
            lambda: _DELIVERED_POSTS.revise(change, posts),
        )
    _APPLIED_BATCHES.record(change, [batch_date] if batch_date else [])
    return change.commit()


def _latest_totals(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """Return the totals of the incoming posts, preferring stored totals from a later batch."""
    existing = _DELIVERED_POSTS.read_near(snapshot, incoming)
    versions = incoming.withColumn("is_new", lit(True)).unionByName(existing, True)
    return deduplicate_by_key(versions, ["post_id"], first=["as_of", "is_new"]).drop(
        "is_new"
    )


def _changed_contributions(
    snapshot: Snapshot, records: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return the incoming posts' existing and new tags whose stored totals differ from ``now``."""
    incoming_tags = flatten.tag_copies(records).drop("feed_date")
    existing = _CONTRIBUTIONS.read_near(snapshot, posts)
    previous = sum_per_key(
        existing.unionByName(incoming_tags, allowMissingColumns=True), "post_id", "tag"
    )
    joined = lookup_join(
        previous, posts.drop("as_of"), "post_id", skewed_like=incoming_tags
    )
    return joined.filter(struct(*POST_TOTALS) != col("now"))


def _was_overwritten(snapshot: Snapshot) -> bool:
    return snapshot.written_in(TAG_MART.name) != snapshot.notes.get(
        "tag_mart_summed_in"
    )


def _totals(snapshot: Snapshot) -> DataFrame:
    """Read additive totals from the mart, or from its contributions if another job rebuilt it."""
    partial_totals = (
        _CONTRIBUTIONS.read(snapshot)
        if _was_overwritten(snapshot)
        else snapshot[TAG_MART.name]
    )
    return partial_totals.select("tag", *POST_TOTALS)


def _write_mart(change: Transaction, partial_totals: DataFrame) -> None:
    change.replace(TAG_MART.name, _aggregate_contributions(partial_totals))
    change.notes["tag_mart_summed_in"] = change.version


def _aggregate_contributions(partial_totals: DataFrame) -> DataFrame:
    totals = sum_per_key(partial_totals.select("tag", *POST_TOTALS), "tag")
    return with_mean_score(totals.filter(col("total_posts") > 0))
