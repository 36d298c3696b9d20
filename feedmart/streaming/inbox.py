"""Registry of streaming jobs and the landing folders they read from."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from feedmart import schemas
from feedmart.ingest.staging import StagingArea
from feedmart.schemas import COMMENTS, FEED_FILES, FEED_RECORDS, POST_TAGS, POSTS
from feedmart.sources.documents import arriving_documents
from feedmart.streaming import comments, feed, posts
from feedmart.streaming.job import StreamJob, read_file_stream


@dataclass(frozen=True)
class Inbox:
    """A landing folder where each table's files arrive in a subfolder named after the table.

    ``feed_files`` accepts JSON documents. The other tables accept Parquet or JSON Lines.
    """

    spark: SparkSession
    location: str
    file_format: str = "parquet"
    id_type: DataType = schemas.NUMERIC_IDS

    def __getitem__(self, name: str) -> DataFrame:
        folder = f"{self.location}/{name}"
        if name == FEED_FILES:
            return arriving_documents(self.spark, folder)
        schema = schemas.table_schemas(self.id_type)[name]
        return read_file_stream(self.spark, folder, schema, self.file_format)


JOBS: dict[str, Callable[[Inbox, StagingArea], StreamJob]] = {
    "load-documents": lambda inbox, staging: feed.load_documents(
        inbox[FEED_FILES], staging
    ),
    "load-records": lambda inbox, staging: feed.load_records(
        inbox[FEED_RECORDS], staging
    ),
    "creator-totals": lambda inbox, _: feed.creator_totals(inbox[FEED_RECORDS]),
    "new-comments": lambda inbox, staging: feed.new_comments(
        inbox[FEED_RECORDS], staging[COMMENTS]
    ),
    "hourly-engagement": lambda inbox, _: posts.hourly_engagement(inbox[POSTS]),
    "busy-tags": lambda inbox, staging: posts.busy_tags(
        inbox[POSTS], staging[POST_TAGS]
    ),
    "early-comments": lambda inbox, _: comments.early_comments(
        inbox[POSTS], inbox[COMMENTS]
    ),
    "comment-bursts": lambda inbox, _: comments.bursts(inbox[COMMENTS]),
}
