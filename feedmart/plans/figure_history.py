"""Per-delivery history of dashboard metrics. The marts only retain the latest state."""

import logging
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, lag, lit, when

from feedmart.dashboard.users import UserFilter
from feedmart.ingest.deliveries import Ledger
from feedmart.ingest.staging import StagingArea
from feedmart.operators.frames import literal_dataframe
from feedmart.plans.backlog import Backlog
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import TableStore, StoreStateError

HISTORY_TABLE = "dashboard_history"
_HISTORY_LEDGER = Ledger(HISTORY_TABLE)
_HISTORY_SCHEMA = (
    "feed_date date, panel string, label string, figure double, previous_figure double"
)

log = logging.getLogger(__name__)


def record_deliveries(
    staging: StagingArea, records: DataFrame, user_filter: UserFilter
) -> None:
    """Load each pending delivery and commit it together with the marts and dashboard metrics.

    All three share one commit, so a delivery's metrics are appended exactly once. Out-of-order
    deliveries are loaded without metrics, because the state as of their date cannot be rebuilt.
    """
    gender_filter = {
        "genders": user_filter.genders and sorted(user_filter.genders, key=repr)
    }
    audience = str(
        gender_filter | {"ages": user_filter.ages and list(user_filter.ages)}
    )
    if (
        stored := staging.store.latest().notes.get("history_audience", audience)
    ) != audience:
        raise StoreStateError(
            f"the history at {staging.store.location} is of the users {stored}"
        )

    if not (pending_dates := staging.pending_dates(records)):
        return
    with Scratch(staging.spark, "backlog") as scratch:
        backlog = Backlog(
            staging, records.filter(col("feed_date").isin(pending_dates)), scratch
        )
        for date in pending_dates:
            txn = staging.store.begin()
            backlog.load(txn, date)
            if date < (staging.last_day(txn.base) or date):
                log.warning(
                    "the delivery of %s came after later ones and gets no figures", date
                )
            else:
                metrics = backlog.figures(txn, user_filter)
                txn.append(
                    HISTORY_TABLE, metrics.select(lit(date).alias("feed_date"), "*")
                )
                _HISTORY_LEDGER.record(txn, [date])
            txn.commit(history_audience=audience)


def read_metric_history(store: TableStore) -> DataFrame:
    """Return all recorded metrics, with ``previous_figure`` from the prior delivery if present."""
    snapshot = store.latest()
    if not (dates := _HISTORY_LEDGER.dates(snapshot)):
        return literal_dataframe(store.spark, [], _HISTORY_SCHEMA)
    date_to_index = create_map(
        *map(lit, chain.from_iterable(zip(dates, range(len(dates)))))
    )
    index = date_to_index[col("feed_date")]
    window = Window.partitionBy("panel", "label").orderBy("feed_date")
    previous_value = when(
        lag(index).over(window) == index - 1, lag("figure").over(window)
    )
    return snapshot[HISTORY_TABLE].withColumn("previous_figure", previous_value)
