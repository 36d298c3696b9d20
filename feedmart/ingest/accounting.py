"""Row counts, change flags and summaries for auditing staging loads."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct, xxhash64

from feedmart.functions.conversions import coalesce_zero
from feedmart.functions.engagement import SCORED_COUNTERS
from feedmart.ingest import flatten
from feedmart.ingest.deliveries import delivered_on
from feedmart.ingest.open_rows import ActiveRows
from feedmart.ingest.staging import StagingArea
from feedmart.operators.frames import (
    literal_dataframe,
    alias_columns,
    split_rows,
    union_all,
)
from feedmart.operators.keyed import ADDED_ON
from feedmart.operators.prefilter import prefilter_by_keys, split_possible_matches
from feedmart.operators.skew import lookup_join
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, STAGING_TABLES, USERS
from feedmart.session import run_concurrently
from feedmart.sources.scratch import Scratch, materialize
from feedmart.sources.tables import TableSource


def load_incrementally(area: StagingArea, records: DataFrame) -> DataFrame:
    """Commit each pending batch separately, oldest first, and report its row counts.

    Returns one row per batch and table with ``batch_rows`` (after flattening), ``inserted_rows``
    and ``rows_after`` (the table size after the commit). Already committed batches are skipped.
    """
    days, load_stats = area.pending_dates(records), []
    pending = records.filter(col("feed_date").isin(days))
    with Scratch(area.spark, "deliveries") as scratch:

        def flatten_table(name: str) -> DataFrame:
            return scratch.save(flatten.FLATTENERS[name](pending), "feed_date")

        flattened = dict(
            zip(area.tables, run_concurrently(area.spark, flatten_table, area.tables))
        )
        batch_counts = _count_rows_per_batch(flattened)
        merge, row_count = area.merge, area.row_count
        # Splitting the tables costs a full scan, so it only pays off with multiple batches.
        if len(days) > 1:
            active_rows = ActiveRows(
                area, flatten.Batch(pending, flattened).post_ids(), scratch
            )
            merge, row_count = active_rows.merge, partial(
                area.row_count, change=active_rows.settled
            )
        before = dict(
            zip(area.tables, run_concurrently(area.spark, row_count, area.tables))
        )
        for day in days:
            change = area.store.begin()
            batch_tables = {
                name: delivered_on(df, day) for name, df in flattened.items()
            }
            merge(
                change, delivered_on(records, day), days=[day], flattened=batch_tables
            )
            after = dict(zip(area.tables, map(change.commit().row_count, area.tables)))
            load_stats += [
                (
                    day,
                    name,
                    batch_counts.get((day, name), 0),
                    after[name] - before[name],
                    after[name],
                )
                for name in area.tables
            ]
            before = after
    counts_ddl = "batch_rows bigint, inserted_rows bigint, rows_after bigint"
    return literal_dataframe(
        area.spark, load_stats, f"feed_date date, table_name string, {counts_ddl}"
    )


def union_staging_tables(staging: TableSource) -> DataFrame:
    """Union the four staging tables, adding ``table_name`` and null-filling missing columns."""
    tables = (
        staging[name].select(lit(name).alias("table_name"), "*")
        for name in STAGING_TABLES
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def flag_changed_rows(
    before: TableSource,
    after: TableSource,
    records: DataFrame,
    flag_column: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Return :func:`union_staging_tables` of ``after``, flagging rows that are not in ``before``.

    ``after`` must be the result of loading ``records`` into ``before``. A load only affects the
    users and posts it references, so most other rows are marked unchanged without a shuffle.

    If both comment tables come from :meth:`StagingArea.dated`, pass the batch dates as ``days``.
    Only comments added on those dates can have changed, so the scan can skip older files.
    """

    def flag_table(name: str) -> DataFrame:
        key, batch_keys = "post_id", flatten.explode_posts(records)
        if name == USERS:
            key, batch_keys = "user_id", records
        if name == COMMENTS and days is not None:
            added_on = col(ADDED_ON)
            parts = split_rows(after[name], added_on.isin(*days))
            candidates, unaffected = (part.drop(ADDED_ON) for part in parts)
            baseline = (
                before[name]
                .filter(added_on >= min(days, default=date.max))
                .drop(ADDED_ON)
            )
        else:
            candidates, unaffected = split_possible_matches(
                after[name], batch_keys, [key]
            )
            baseline = before[name]
        current, previous = (
            df.select(alias_columns(digest=xxhash64("*"), row=struct("*")))
            for df in (
                materialize(candidates),
                prefilter_by_keys(baseline, batch_keys, [key]),
            )
        )
        existing = previous.distinct().withColumn("known", lit(True))
        compared = lookup_join(current, existing, ["digest", "row"], "left")
        compared = compared.select("row.*", isnull("known").alias(flag_column))
        return compared.unionByName(unaffected.withColumn(flag_column, lit(False)))

    tables = run_concurrently(records.sparkSession, flag_table, STAGING_TABLES)
    combined = union_staging_tables(dict(zip(STAGING_TABLES, tables)))
    return combined.select(*combined.drop(flag_column).columns, flag_column)


def post_overview(staging: TableSource) -> DataFrame:
    """Return each post with its author's username and its stored tag and comment counts."""
    posts = staging[POSTS].select(
        "post_id", "user_id", "post_timestamp", *SCORED_COUNTERS
    )
    children = union_all(
        staging[name].select("post_id", lit(name == POST_TAGS).alias("is_tag"))
        for name in (POST_TAGS, COMMENTS)
    )
    counts = children.groupBy("post_id").agg(
        *alias_columns(tags=count_if("is_tag"), comments=count_if(~col("is_tag")))
    )
    return (
        lookup_join(
            posts, staging[USERS].select("user_id", "username"), "user_id", "left"
        )
        .join(counts, "post_id", "left")
        .select(
            "post_id",
            "user_id",
            "username",
            "post_timestamp",
            *SCORED_COUNTERS,
            *alias_columns(
                stored_tags=coalesce_zero("tags"),
                stored_comments=coalesce_zero("comments"),
            ),
        )
    )


def _count_rows_per_batch(
    flattened: dict[str, DataFrame],
) -> dict[tuple[date, str], int]:
    labelled = union_all(
        df.select("feed_date", lit(name).alias("table_name"))
        for name, df in flattened.items()
    )
    counts = labelled.groupBy("feed_date", "table_name").count().collect()
    return {(day, name): count for day, name, count in counts}
