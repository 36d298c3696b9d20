"""Data quality queries over the feed and staging tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.quality import checks, consistency, duplicates, feed_audit
from feedmart.sources.store import TableStore
from feedmart.sources.tables import Tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables and the raw feed for duplicate and null ids.

    This only reports results. ``feedmart check`` passes them to :func:`checks.enforce_checks` and
    exits with an error if a stored table fails.
    """
    tables = Tables(spark, data_dir)
    return checks.build_report(tables, tables.records)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user and post ids that are duplicated within a delivery."""
    return feed_audit.find_duplicate_ids(Tables(spark, data_dir).records)


def check_not_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows that the load drops for a missing id to the ``quarantine`` table."""
    dropped = feed_audit.find_dropped_rows(Tables(spark, data_dir).records)
    return TableStore(spark, output).publish_one("quarantine", dropped)


def feed_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ages, share counts and timestamps per delivery that fall back to null or zero."""
    return feed_audit.count_conversion_losses(Tables(spark, data_dir).records)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity and list referenced user and post ids that do not exist."""
    return consistency.find_dangling_references(Tables(spark, data_dir))


def reconcile_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's reported comment count with its stored comments and list mismatches."""
    tables = Tables(spark, data_dir)
    return consistency.find_comment_count_mismatches(tables.posts, tables.comments)


def stale_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tags that were removed from their posts but are still counted in the marts."""
    tables = Tables(spark, data_dir)
    return consistency.find_stale_tags(tables.post_tags, tables.records)


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns where duplicate users or posts within a delivery have conflicting values."""
    return feed_audit.conflicting_copies(Tables(spark, data_dir).records)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new posts by delivery and arrival delay to show how long past metrics keep changing."""
    tables = Tables(spark, data_dir)
    return feed_audit.measure_arrival_delay(tables.posts, tables.records)


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible stored rows, such as out-of-range ages or comments predating their post."""
    return consistency.implausible_values(Tables(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hashtags and cities whose metrics are split across multiple spellings."""
    tables = Tables(spark, data_dir)
    tag_variants = duplicates.spelling_variants(tables.post_tags, "tag")
    return tag_variants.unionByName(
        duplicates.spelling_variants(tables.posts, "location")
    )


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or username and may inflate the user count."""
    return duplicates.find_linked_accounts(Tables(spark, data_dir).users)
