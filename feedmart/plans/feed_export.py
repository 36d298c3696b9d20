"""Export of the staging tables in feed format, for data owners or to seed another installation."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    explode_outer,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    rtrim,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from feedmart.functions.conversions import (
    array_size_or_zero,
    coalesce_zero,
    to_utc_timestamp,
)
from feedmart.ingest import flatten, parsing
from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join
from feedmart.schemas import NUMERIC_IDS, REACTIONS
from feedmart.sources.documents import read_documents
from feedmart.sources.scratch import Scratch, materialize
from feedmart.sources.tables import Tables

_PROFILE_COLUMNS = ("username", "email", "age", "gender", "name", "date_created")


def write_feed(
    staging: Tables,
    folder: str,
    record_entries: int = 2000,
    target_file_bytes: int = 2**21,
) -> None:
    """Write JSON files of nested user records into a new ``folder``.

    Posts with null or unknown authors get a record without a profile. Orphaned tags and comments
    are dropped. A viral post or a prolific author is split into pages of about ``record_entries``
    array elements each, which keeps record, file and task sizes bounded.
    """
    with Scratch(staging.spark, "export") as scratch:
        posts, post_bytes = scratch.save_measured(
            _build_nested_posts(staging, record_entries, scratch),
            F.sum(octet_length("post")),
        )
        profile = struct(
            *(_cast_to_string(name).alias(name) for name in _PROFILE_COLUMNS)
        )
        users = staging.users.select("user_id", profile.alias("profile"))
        (user_bytes,) = users.agg(F.sum(octet_length(_record(lit(""))))).first()
        if total_bytes := (post_bytes or 0) + (user_bytes or 0):
            documents = _build_documents(
                users,
                posts,
                record_entries,
                math.ceil(total_bytes / target_file_bytes),
                scratch,
            )
        else:
            documents = staging.spark.range(1, numPartitions=1).select(lit("[]"))
        documents.write.options(maxRecordsPerFile=1).text(folder)


def account_totals(
    spark: SparkSession, folder: str, id_type: DataType = NUMERIC_IDS
) -> DataFrame:
    """Parse exported files as a load would and return totals per ``user_id``, including null.

    Text lengths are computed in the parsing task, so the text itself is never shuffled or stored.
    """
    parsed = parsing.parse_documents(read_documents(spark, folder), id_type)
    records = parsing.accepted_records(parsed).select(
        *flatten.typed_user_columns(), "posts"
    )
    # Append a null post to each record so that exploding it yields an extra row for the profile.
    padded_posts = concat(coalesce("posts", array()), array(lit(None)))
    profile_cols = ("username", "age", "date_created")
    is_post = isnotnull("post_id")
    has_profile = ~is_post & isnotnull("user_id")
    exploded = records.select("user_id", *profile_cols, inline(padded_posts)).select(
        *flatten.typed_post_columns(),
        *(when(has_profile, col(name)).alias(name) for name in profile_cols),
        *alias_columns(
            tag_entries=array_size_or_zero("tags"),
            comment_chars=aggregate(
                "comments.comment",
                lit(0).cast("long"),
                lambda acc, text: acc + coalesce_zero(length(text)),
            ),
            latest_comment=array_max(transform("comments.timestamp", to_utc_timestamp)),
        ),
    )
    # Each page of a post repeats its scalar fields but holds only part of its arrays.
    posts = exploded.groupBy("user_id", "post_id", *profile_cols).agg(
        *alias_columns(
            total_posts=is_post.cast("int"),
            total_shares=F.max("shares"),
            total_reactions=F.max("total_reactions"),
            tag_entries=F.sum("tag_entries"),
            comment_entries=F.sum("comments_count"),
            text_chars=coalesce_zero(F.max(length("post_text")))
            + coalesce_zero(F.sum("comment_chars")),
            latest_comment=F.max("latest_comment"),
        )
    )
    sum_cols = "total_posts total_shares total_reactions tag_entries comment_entries text_chars".split()
    totals = posts.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in profile_cols),
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("latest_comment").alias("latest_comment"),
    )
    return materialize(totals)


def _build_nested_posts(staging: Tables, page_size: int, scratch: Scratch) -> DataFrame:
    """Return one row per post page: its ``user_id``, count of array ``entries`` and ``post`` JSON."""
    comment_fields = alias_columns(
        user_id="comment_user_id",
        comment="comment_text",
        timestamp=_cast_to_string("comment_timestamp"),
    )
    children = staging.post_tags.unionByName(
        staging.comments.select(
            "post_id", _to_json_object(*comment_fields).alias("comment")
        ),
        allowMissingColumns=True,
    )
    posts, children = _paginate(
        staging.posts, children, "post_id", lit(1), page_size, scratch
    )
    child_arrays = (
        children.repartition("post_id", "page")
        .groupBy("post_id", "page")
        .agg(*alias_columns(tags=collect_list("tag"), comments=collect_list("comment")))
    )
    post_fields = alias_columns(
        post_id="post_id",
        post_text="post_text",
        timestamp=_cast_to_string("post_timestamp"),
        location="location",
        shares=_cast_to_string("shares"),
        reactions=struct(
            alias_columns(
                **{reaction: f"{reaction}_reactions" for reaction in REACTIONS}
            )
        ),
        tags=coalesce("tags", array()),
    )
    post_json = _append_json_array(
        _to_json_object(*post_fields), "comments", concat_ws(",", "comments")
    )
    entry_count = 1 + array_size_or_zero("tags") + array_size_or_zero("comments")
    post_pages = posts.join(child_arrays, ["post_id", "page"], "left")
    return post_pages.select(
        "user_id", *alias_columns(entries=entry_count, post=post_json)
    )


def _build_documents(
    users: DataFrame, posts: DataFrame, page_size: int, num_files: int, scratch: Scratch
) -> DataFrame:
    """Build each file's JSON ``body``. One shuffle by file serves both aggregations."""
    users, posts = _paginate(
        users, posts, "user_id", col("entries"), page_size, scratch
    )
    body = concat(lit("["), concat_ws(",\n", collect_list("record")), lit("]"))
    return (
        users.unionByName(posts, allowMissingColumns=True)
        .withColumn("file", pmod(xxhash64("user_id", "page"), lit(num_files)))
        .repartition("file")
        .groupBy("file", "user_id", "page")
        .agg(
            *alias_columns(profile=collect_list("profile"), posts=collect_list("post"))
        )
        .withColumn("profile", explode_outer("profile"))
        .select("file", _record(concat_ws(",", "posts")).alias("record"))
        .groupBy("file")
        .agg(body.alias("body"))
        .select("body")
    )


def _paginate(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    entry_count: Column,
    page_size: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Split the ``children`` of each ``key``, including null, into pages of about ``page_size`` entries.

    Returns both DataFrames with a ``page`` column. Each parent row is replicated once per page.
    """
    key_hash = xxhash64(key).alias("owner")
    page_counts = children.groupBy(key_hash).agg(
        ceil(F.sum(entry_count) / page_size).alias("pages")
    )
    multi_page_keys = scratch.save(page_counts.filter(col("pages") > 1))
    num_pages = coalesce("pages", lit(1))

    def with_page(df: DataFrame, page: Column) -> DataFrame:
        joined = lookup_join(df.select("*", key_hash), multi_page_keys, "owner", "left")
        return joined.select(*df.columns, page.alias("page"))

    # Include the input partition ID in the hash so that even identical rows spread across pages.
    hashed_children = children.withColumn(
        "draw", xxhash64(*children.columns, spark_partition_id())
    )
    return (
        with_page(parents, explode(sequence(lit(0), num_pages - 1))),
        with_page(hashed_children, pmod("draw", num_pages)).drop("draw"),
    )


def _record(posts_json: Column) -> Column:
    """Build a user's JSON record from ``user_id``, ``profile`` and the serialized posts."""
    profile_fields = alias_columns(
        **{name: f"profile.{name}" for name in _PROFILE_COLUMNS}
    )
    return _append_json_array(
        _to_json_object(col("user_id"), *profile_fields), "posts", posts_json
    )


def _append_json_array(
    json_object: Column, field_name: str, elements: Column
) -> Column:
    """Append an array of serialized ``elements`` to a JSON object whose last value is not an object."""
    unclosed_json = rtrim(json_object, lit("}"))
    return concat(unclosed_json, lit(f',"{field_name}":['), elements, lit("]}"))


def _to_json_object(*fields: Column) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _cast_to_string(column: str) -> Column:
    return col(column).cast("string")
