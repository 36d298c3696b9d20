"""Change history for posts and user profiles, which upserts do not preserve.

Windows are partitioned by post or user. Each key has at most one row per batch, so key skew is
not a concern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    equal_null,
    first,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from feedmart.functions.conversions import coalesce_zero
from feedmart.ingest import flatten
from feedmart.ingest.merge import IMMUTABLE_POST_COLUMNS
from feedmart.operators.frames import alias_columns
from feedmart.operators.prefilter import prefilter_by_keys


def build_post_changelog(stored_posts: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each post per batch as ``insert``, ``update`` or ``unchanged``, with counter deltas.

    ``author_ignored`` and ``time_ignored`` flag incoming values that conflict with the post's
    immutable author or timestamp.
    """
    mutable_columns = [
        c for c in stored_posts.columns if c not in ("post_id", *IMMUTABLE_POST_COLUMNS)
    ]
    immutable_values = struct(*IMMUTABLE_POST_COLUMNS)
    mutable_values = struct(*mutable_columns)
    incoming = flatten.posts(records).select(
        "feed_date",
        "post_id",
        *alias_columns(fixed=immutable_values, values=mutable_values),
    )
    stored = prefilter_by_keys(
        stored_posts, flatten.explode_posts(records), ["post_id"]
    ).select(
        "post_id",
        *alias_columns(stored_fixed=immutable_values, stored_values=mutable_values),
    )
    post_window = Window.partitionBy("post_id").orderBy("feed_date")
    compared = incoming.join(stored, "post_id", "left").withColumns(
        {
            "previous": coalesce(lag("values").over(post_window), "stored_values"),
            "kept": coalesce("stored_fixed", first("fixed").over(post_window)),
        }
    )

    def compute_delta(counter: str) -> Column:
        return col(f"values.{counter}").cast("long") - coalesce_zero(
            f"previous.{counter}"
        )

    def is_ignored(name: str) -> Column:
        return ~equal_null(f"fixed.{name}", f"kept.{name}")

    change_type = (
        when(isnull("previous"), "insert")
        .when(col("values") == col("previous"), "unchanged")
        .otherwise("update")
    )
    return compared.select(
        "feed_date",
        "post_id",
        *alias_columns(
            change_type=change_type,
            reactions_gain=compute_delta("total_reactions"),
            shares_gain=compute_delta("shares"),
            comments_gain=compute_delta("comments_count"),
            author_ignored=is_ignored("user_id"),
            time_ignored=is_ignored("post_timestamp"),
        ),
    )


def build_profile_history(stored_users: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user profiles, with version numbers and validity dates.

    ``valid_from`` is null for the stored profile and ``valid_to`` is null for the current one. A
    batch with an unchanged profile does not create a new version.
    """
    profile = struct(*stored_users.drop("user_id").columns)
    user_window = Window.partitionBy("user_id").orderBy(asc_nulls_first("feed_date"))
    versions = stored_users.unionByName(
        flatten.users(records), allowMissingColumns=True
    )
    return (
        versions.withColumn(
            "changed", ~profile.eqNullSafe(lag(profile).over(user_window))
        )
        .filter("changed")
        .select(
            *stored_users.columns,
            *alias_columns(
                version_no=row_number().over(user_window),
                valid_from="feed_date",
                valid_to=lead("feed_date").over(user_window),
            ),
        )
    )
