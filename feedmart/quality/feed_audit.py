"""Audits of issues the load does not report: duplicates, null ids, parse failures and late data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_date,
)

from feedmart.functions.conversions import to_int, to_utc_timestamp
from feedmart.ingest.flatten import post_copies, explode_posts, user_copies
from feedmart.ingest.merge import earliness
from feedmart.operators.frames import alias_columns, union_all
from feedmart.operators.keyed import deduplicate_by_key
from feedmart.operators.prefilter import prefilter_by_keys
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, USERS

# The id column that must be non-null for a row to be loaded into each table.
_REQUIRED_IDS = {
    USERS: "user_id",
    POSTS: "post_id",
    POST_TAGS: "post_id",
    COMMENTS: "post_id",
}


def raw_tables(records: DataFrame, post_text: bool = False) -> dict[str, DataFrame]:
    """Flatten the feed into raw rows for each staging table, keeping nulls and duplicates.

    Each row has its record's ``feed_date`` and ``user_id``, its ``post_id`` where applicable, and
    its own ``text``. The text of posts is only read if ``post_text`` is true.
    """

    def extract_post_field(field: str, text: Column) -> DataFrame:
        return explode_posts(records, field).withColumn("text", text).drop(field)

    return {
        USERS: records.select("feed_date", "user_id", col("username").alias("text")),
        POSTS: (
            extract_post_field("post_text", col("post_text"))
            if post_text
            else explode_posts(records)
        ),
        POST_TAGS: extract_post_field("tags", explode("tags")),
        COMMENTS: extract_post_field("comments", explode("comments.comment")),
    }


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return user and post ids that are duplicated within a delivery, with their counts."""
    raw = raw_tables(records)
    ids = union_all(
        raw[table].select(
            "feed_date", *alias_columns(column_name=lit(column), repeated_id=column)
        )
        for table, column in ((USERS, "user_id"), (POSTS, "post_id"))
    ).filter(isnotnull("repeated_id"))
    return (
        ids.groupBy(ids.columns)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def conflicting_copies(records: DataFrame) -> DataFrame:
    """Return columns where duplicate users or posts in a delivery conflict after type conversion.

    In these cases the load has to choose a value without knowing which is newer.
    """

    def find_conflicts(table: str, df: DataFrame) -> DataFrame:
        key = _REQUIRED_IDS[table]
        conflict_flags = [
            (F.min(struct(name)) != F.max(struct(name))).alias(name)
            for name in df.drop("feed_date", key).columns
        ]
        duplicate_keys = df.groupBy("feed_date", key).count().filter(col("count") > 1)
        return (
            prefilter_by_keys(df, duplicate_keys, ["feed_date", key])
            .groupBy(
                "feed_date", *alias_columns(table_name=lit(table), repeated_id=key)
            )
            .agg(*conflict_flags)
            .unpivot(
                ["feed_date", "table_name", "repeated_id"],
                None,
                "column_name",
                "differs",
            )
        )

    dfs = [
        find_conflicts(USERS, user_copies(records)),
        find_conflicts(POSTS, post_copies(records)),
    ]
    return union_all(dfs).filter("differs").drop("differs")


def measure_arrival_delay(stored_posts: DataFrame, records: DataFrame) -> DataFrame:
    """Count each delivery's ``new_posts`` by arrival delay in days, which is null if unknown."""
    post_ts = to_utc_timestamp(col("timestamp")).alias("written")
    feed_posts = explode_posts(records, "timestamp").filter(isnotnull("post_id"))
    existing_posts = prefilter_by_keys(
        stored_posts, explode_posts(records), ["post_id"]
    )
    first_seen = deduplicate_by_key(
        feed_posts.select("post_id", earliness(), "feed_date", post_ts), ["post_id"]
    ).join(existing_posts, "post_id", "left_anti")
    days_late = datediff("feed_date", to_date("written")).alias("days_late")
    return first_seen.groupBy("feed_date", days_late).agg(count("*").alias("new_posts"))


def find_dropped_rows(records: DataFrame) -> DataFrame:
    """Return rows missing a required id, with enough context to trace their source record."""
    return union_all(
        df.filter(isnull(_REQUIRED_IDS[table])).select(
            "feed_date",
            *alias_columns(
                table_name=lit(table), record_user_id="user_id", dropped_text="text"
            ),
        )
        for table, df in raw_tables(records, post_text=True).items()
    )


def count_conversion_losses(records: DataFrame) -> DataFrame:
    """Count total, missing and unparseable values per delivery and converted field."""
    comments = flatten(array_compact("posts.comments"))
    fields = {
        "age": (array("age"), to_int),
        "date_created": (array("date_created"), to_utc_timestamp),
        "posts[].shares": (col("posts.shares"), to_int),
        "posts[].timestamp": (col("posts.timestamp"), to_utc_timestamp),
        "posts[].comments[].timestamp": (comments["timestamp"], to_utc_timestamp),
    }
    flags = union_all(
        _flag_conversion_losses(records, path, *field) for path, field in fields.items()
    )
    counts = [
        count_if(name).alias(name) for name in ("entries", "missing", "unreadable")
    ]
    return flags.groupBy("feed_date", "field_path").agg(*counts)


def _flag_conversion_losses(
    records: DataFrame,
    path: str,
    raw_values: Column,
    convert: Callable[[Column], Column],
) -> DataFrame:
    """Return one row of flags per value. Records with none still yield a row to keep every date."""
    raw_value = col("text")
    is_entry = isnotnull("place")
    return records.select(
        "feed_date", posexplode_outer(raw_values).alias("place", "text")
    ).select(
        "feed_date",
        *alias_columns(
            field_path=lit(path),
            entries=is_entry,
            missing=is_entry & raw_value.isNull(),
            unreadable=raw_value.isNotNull() & convert(raw_value).isNull(),
        ),
    )
