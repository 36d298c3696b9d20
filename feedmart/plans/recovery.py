"""Simulations of interrupted, replayed and late-arriving loads, using real deliveries.

Run them to validate a new file system or object store before using it for the daily load.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedmart.functions.conversions import coalesce_zero
from feedmart.ingest.accounting import flag_changed_rows
from feedmart.ingest.deliveries import Ledger, delivered_on, delivery_dates
from feedmart.ingest.staging import StagingArea
from feedmart.operators.frames import alias_columns, union_all
from feedmart.schemas import COMMENTS, POSTS, USERS
from feedmart.sources.store import StoreStateError


def simulate_recovery(
    open_staging: Callable[[], StagingArea], records: DataFrame
) -> DataFrame:
    """Interrupt, retry and replay the last delivery, and return committed totals after each step.

    Each step reopens the staging area like a restarted job, so it only sees persisted state.
    """
    _require_empty_store(open_staging())
    dates = delivery_dates(records)
    last_date = dates[-1] if dates else None
    last_delivery = delivered_on(records, last_date)
    open_staging().catch_up(records.filter(col("feed_date") < last_date))

    interrupted = open_staging()
    interrupted.merge(interrupted.store.begin(), last_delivery, [USERS, POSTS])
    after_stop = _summarize_committed_tables(open_staging(), "after_stop")

    open_staging().catch_up(records)
    after_retry = _summarize_committed_tables(open_staging(), "after_retry")

    open_staging().load(last_delivery)
    return union_all(
        [
            after_stop,
            after_retry,
            _summarize_committed_tables(open_staging(), "after_replay"),
        ]
    )


def simulate_backfill(
    open_staging: Callable[[], StagingArea], records: DataFrame
) -> DataFrame:
    """Skip one delivery, commit the others, then backfill it in a separate run.

    Skips the second delivery, or the first if there are fewer than three. Returns all rows of the
    final tables, flagged as ``backfilled`` if the backfill inserted or updated them.
    """
    _require_empty_store(open_staging())
    dates = delivery_dates(records)
    is_missed = col("feed_date").isin(dates[1:2] if len(dates) >= 3 else dates[:1])
    staging = open_staging()
    staging.catch_up(records.filter(~is_missed))
    before = _with_dated_comments(staging)
    late_dates = sorted(
        set(dates) - set(Ledger(COMMENTS).dates(staging.store.latest()))
    )

    missed = records.filter(is_missed)
    open_staging().catch_up(missed)
    return flag_changed_rows(
        before, _with_dated_comments(open_staging()), missed, "backfilled", late_dates
    )


def _with_dated_comments(staging: StagingArea) -> dict[str, DataFrame]:
    """Return the currently committed tables, with the delivery date added to each comment."""
    tables = {name: staging[name] for name in staging.tables}
    return tables | {COMMENTS: staging.dated(staging.store.latest(), COMMENTS)}


def _require_empty_store(staging: StagingArea) -> None:
    if any(name in staging.store.latest() for name in staging.tables):
        raise StoreStateError(
            f"a drill needs a new store, but {staging.store.location} holds loads"
        )


def _summarize_committed_tables(staging: StagingArea, stage: str) -> DataFrame:
    """Return per-table totals for the current snapshot. Later commits do not affect the result."""

    def summarize_table(name: str) -> DataFrame:
        shares = (
            coalesce_zero(F.sum("shares")) if name == POSTS else lit(None).cast("long")
        )
        labels = alias_columns(stage=lit(stage), table_name=lit(name))
        return staging[name].agg(
            *labels, *alias_columns(row_count=count("*"), total_shares=shares)
        )

    return union_all(map(summarize_table, staging.tables))
