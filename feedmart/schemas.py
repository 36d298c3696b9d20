"""Schema definitions for the raw feed and the four staging tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_RECORDS = "feed_records"
FEED_FILES = "feed_files"

USERS = "stg_users"
POSTS = "stg_posts"
POST_TAGS = "stg_post_tags"
COMMENTS = "stg_comments"
STAGING_TABLES = (USERS, POSTS, POST_TAGS, COMMENTS)

# Reaction types, in the column order of the posts table.
REACTIONS = ("love", "wow", "angry", "sad", "like", "haha")

# A feed uses either numeric or string ids for users and posts. Ids are never cast.
NUMERIC_IDS = LongType()
TEXT_IDS = StringType()

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def feed_schema(id_type: DataType = NUMERIC_IDS) -> StructType:
    """Return the schema of an exported user record.

    Ages, share counts and timestamps are read as strings because the export formats them
    inconsistently, and one malformed value must not invalidate the whole record.
    """
    comment = _struct(user_id=id_type, comment=_TEXT, timestamp=_TEXT)
    post = _struct(
        post_id=id_type,
        post_text=_TEXT,
        timestamp=_TEXT,
        location=_TEXT,
        shares=_TEXT,
        reactions=_struct(
            like=_LONG, love=_LONG, haha=_LONG, wow=_LONG, sad=_LONG, angry=_LONG
        ),
        tags=ArrayType(_TEXT),
        comments=ArrayType(comment),
    )
    return _struct(
        user_id=id_type,
        username=_TEXT,
        email=_TEXT,
        age=_TEXT,
        gender=_TEXT,
        name=_TEXT,
        date_created=_TEXT,
        posts=ArrayType(post),
    )


def table_schemas(id_type: DataType = NUMERIC_IDS) -> dict[str, StructType]:
    """Return the feed and staging schemas by table name. Timestamps are timezone-naive UTC."""
    return {
        FEED_RECORDS: feed_schema(id_type).add("feed_date", DateType()),
        FEED_FILES: _struct(file_id=_LONG, body=_TEXT),
        USERS: _struct(
            user_id=id_type,
            username=_TEXT,
            email=_TEXT,
            age=_INT,
            gender=_TEXT,
            name=_TEXT,
            date_created=_TIME,
        ),
        POSTS: _struct(
            post_id=id_type,
            user_id=id_type,
            post_text=_TEXT,
            post_timestamp=_TIME,
            location=_TEXT,
            shares=_INT,
            **{f"{reaction}_reactions": _LONG for reaction in REACTIONS},
            total_reactions=_LONG,
            comments_count=_INT,
        ),
        POST_TAGS: _struct(post_id=id_type, tag=_TEXT),
        COMMENTS: _struct(
            post_id=id_type,
            comment_user_id=id_type,
            comment_text=_TEXT,
            comment_timestamp=_TIME,
        ),
    }


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )
