"""Parse JSON documents into user records and reject invalid documents.

Each document is accepted or rejected as a whole. Partially loading a truncated file would look
like a low-volume day, so the data loss would go unnoticed and the file would never be resent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    forall,
    isnotnull,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from feedmart.functions.conversions import array_size_or_zero, nested_array_size
from feedmart.functions.json_text import (
    is_valid_json,
    first_non_whitespace_char,
    parse_json_strict,
)
from feedmart.operators.frames import alias_columns, with_column_evaluated_once
from feedmart.operators.skew import lookup_join
from feedmart.schemas import NUMERIC_IDS, feed_schema
from feedmart.sources.scratch import materialize

ACCEPTED = "ok"


def validate_documents(
    documents: DataFrame, id_type: DataType = NUMERIC_IDS
) -> DataFrame:
    """Add a ``verdict``, with ``records`` for accepted documents and ``body`` for rejected ones.

    The verdict is ``ok`` for a user object or an array of user objects. Otherwise it is ``blank``,
    ``malformed`` (invalid JSON), ``wrong_shape`` (valid JSON with another structure) or
    ``wrong_type`` (a field does not match the schema). Only rejected documents are parsed again
    to classify the failure.
    """
    body = col("body")
    records = _parse_objects(body, feed_schema(id_type))
    untyped = _parse_objects(body, MapType(StringType(), StringType()))
    is_accepted = _all_non_null(col("records"))
    verdict = (
        when(is_accepted, ACCEPTED)
        .when(first_non_whitespace_char(body) == "", "blank")
        .when(~is_valid_json(body), "malformed")
        .when(_all_non_null(untyped), "wrong_type")
        .otherwise("wrong_shape")
    )
    return with_column_evaluated_once(documents, "records", records).select(
        *documents.drop("body").columns,
        verdict.alias("verdict"),
        when(is_accepted, col("records")).alias("records"),
        when(~is_accepted, make_valid_utf8(body)).alias("body"),
    )


def parse_documents(documents: DataFrame, id_type: DataType = NUMERIC_IDS) -> DataFrame:
    """Return one row per accepted ``record`` and one row per rejected document.

    Use this layout for storage: rows stay small and readers can prune unused fields.
    """
    validated = validate_documents(documents, id_type)
    return validated.withColumn("record", explode_outer("records")).drop("records")


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return accepted user records as one batch, with ``file_id`` and a null ``feed_date``."""
    null_feed_date = lit(None).cast("date").alias("feed_date")
    return parsed.filter(isnotnull("record")).select(
        "file_id", "record.*", null_feed_date
    )


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the ``file_id``, ``verdict`` and ``body`` of each rejected document."""
    return parsed.filter(col("verdict") != ACCEPTED).select(
        "file_id", "verdict", "body"
    )


def record_summaries(records: DataFrame) -> DataFrame:
    """Return each record's raw profile fields with its post, tag and comment counts."""
    counts = alias_columns(
        post_entries=array_size_or_zero("posts").cast("long"),
        tag_entries=nested_array_size("posts.tags"),
        comment_entries=nested_array_size("posts.comments"),
    )
    return records.select("*", *counts).drop("posts", "feed_date")


def file_validation_report(
    documents: DataFrame, id_type: DataType = NUMERIC_IDS
) -> DataFrame:
    """Report each document's verdict, record count and, for duplicates, the original file ID.

    Duplicates are matched by SHA-256 hash to avoid shuffling document bodies.
    """
    parsed = validate_documents(
        documents.withColumn("digest", sha2("body", 256)), id_type
    )
    record_count = array_size("records").cast("long").alias("user_records")
    files = materialize(parsed.select("file_id", "digest", "verdict", record_count))
    originals = (
        files.groupBy("digest")
        .agg(F.min("file_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return lookup_join(files, originals, "digest", "left").select(
        "file_id",
        "verdict",
        "user_records",
        nullif("original", "file_id").alias("copy_of"),
    )


def _parse_objects(text: Column, object_type: DataType) -> Column:
    """Parse a JSON object or object array into an array. Other input gives a null array or item."""
    first_char = first_non_whitespace_char(text)
    single_object = array(parse_json_strict(text, object_type))
    object_array = parse_json_strict(text, ArrayType(object_type))
    return when(first_char == "[", object_array).when(first_char == "{", single_object)


def _all_non_null(entries: Column) -> Column:
    return coalesce(forall(entries, isnotnull), lit(False))
