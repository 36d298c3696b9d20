"""Entry points that build the marts from the staging tables in a data directory.

Each query overwrites its mart at ``output``, or writes it to a temporary store, and reads it back.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmart.marts import catalog, maintenance
from feedmart.sources.store import TableStore
from feedmart.sources.tables import Tables


def user_engagement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish engagement metrics and the dominant audience reaction per user."""
    return _publish_mart(spark, data_dir, output, catalog.USER_MART)


def content_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the engagement score and text length of each post."""
    return _publish_mart(spark, data_dir, output, catalog.CONTENT_MART)


def tag_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish post counts and engagement metrics per hashtag."""
    return _publish_mart(spark, data_dir, output, catalog.TAG_MART)


def location_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish active user counts and engagement metrics per city."""
    return _publish_mart(spark, data_dir, output, catalog.LOCATION_MART)


def time_of_day_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish post counts and average engagement for each hour of the week."""
    return _publish_mart(spark, data_dir, output, catalog.SLOT_MART)


def materialize_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all five marts in a single commit and return their control totals."""
    snapshot = catalog.rebuild(Tables(spark, data_dir), TableStore(spark, output))
    return catalog.control_totals(snapshot)


def maintain_tag_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the tag mart from the daily batches."""
    return maintenance.apply_pending_batches(
        TableStore(spark, output), Tables(spark, data_dir)
    )


def _publish_mart(
    spark: SparkSession, data_dir: str, output: str | None, mart: catalog.Mart
) -> DataFrame:
    return TableStore(spark, output).publish_one(
        mart.name, mart.compute(Tables(spark, data_dir))
    )
