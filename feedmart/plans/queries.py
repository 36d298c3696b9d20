"""End-to-end jobs that run against a data directory.

Warehouse jobs take their connection as ``database``. If omitted, they use an embedded in-process
database, which only works in local mode.
"""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from feedmart.dashboard.queries import CORE_AUDIENCE
from feedmart.dashboard.users import UserFilter
from feedmart.ingest.accounting import union_staging_tables
from feedmart.ingest.staging import StagingArea
from feedmart.marts.catalog import mart_summary_rows
from feedmart.plans import daily, erasure, feed_export, figure_history, recovery
from feedmart.schemas import FEED_FILES, POST_TAGS, POSTS, USERS
from feedmart.sources.scratch import Scratch, materialize
from feedmart.sources.store import TableStore
from feedmart.sources.tables import Tables, table_path


def daily_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON files, rebuild the marts, run the checks and return the rows of all marts."""
    result = daily.refresh(spark, table_path(data_dir, FEED_FILES), data_dir, output)
    return mart_summary_rows(result.tables)


def resume_failed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Interrupt, retry and replay the last delivery, and return table totals after each step."""
    location = TableStore(spark, output).location
    return recovery.simulate_recovery(
        lambda: StagingArea(spark, location, seed=data_dir),
        Tables(spark, data_dir).records,
    )


def backfill_missed_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one delivery out of order and return all rows, flagging those the backfill changed."""
    location = TableStore(spark, output).location
    return recovery.simulate_backfill(
        lambda: StagingArea(spark, location, seed=data_dir),
        Tables(spark, data_dir).records,
    )


def dashboard_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    user_filter: UserFilter = CORE_AUDIENCE,
) -> DataFrame:
    """Load each delivery, record its dashboard metrics and return them with their prior values."""
    staging = StagingArea(
        spark, output, seed=data_dir, tables=[USERS, POSTS, POST_TAGS]
    )
    figure_history.record_deliveries(
        staging, Tables(spark, data_dir).records, user_filter
    )
    return figure_history.read_metric_history(staging.store)


def erase_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tables and marts with minors' accounts removed, and return the remaining rows."""
    tables = Tables(spark, data_dir)
    return union_staging_tables(
        erasure.erase(erasure.find_minors(tables.users), tables, output)
    )


def export_nested_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the staging tables as nested JSON files and return per-user totals from the export."""
    tables = Tables(spark, data_dir)
    export_dir = output or Scratch(spark, "feed") / "files"
    feed_export.write_feed(tables, export_dir)
    return feed_export.account_totals(
        spark, export_dir, tables.users.schema["user_id"].dataType
    )
