"""Read tables by name from a table store or a plain Parquet folder."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from feedmart import schemas
from feedmart.sources.store import TableStore


class TableSource(Protocol):
    """Table lookup by name, provided by a dict, snapshot, staging area or :class:`Tables`."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def table_path(location: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder within a plain data folder."""
    return f"{location}/{name}.parquet"


class Tables:
    """Read access to the tables at a location.

    The location may hold a :class:`TableStore`, plain ``<name>.parquet`` tables, or both.
    Committed tables are pinned to the latest snapshot at construction time. Plain tables are
    read with their declared schema, using ``id_type`` for the ID columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        id_type: DataType = schemas.NUMERIC_IDS,
    ):
        self.spark = spark
        self._location = location
        self._declared = schemas.table_schemas(id_type)
        self.committed = TableStore(spark, location).latest()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.committed:
            return self.committed[name]
        reader = self.spark.read.schema(self._declared[name])
        return reader.parquet(table_path(self._location, name))

    def with_bookkeeping(self, name: str) -> DataFrame:
        """Read the table, including any internal metadata columns in the store."""
        return (
            self.committed.with_bookkeeping(name)
            if name in self.committed
            else self[name]
        )

    @property
    def records(self) -> DataFrame:
        """The delivered user records, each with the ``feed_date`` of its delivery."""
        return self[schemas.FEED_RECORDS]

    @property
    def users(self) -> DataFrame:
        """One row per account."""
        return self[schemas.USERS]

    @property
    def posts(self) -> DataFrame:
        """One row per post, with its latest counters."""
        return self[schemas.POSTS]

    @property
    def post_tags(self) -> DataFrame:
        """One row per post and tag."""
        return self[schemas.POST_TAGS]

    @property
    def comments(self) -> DataFrame:
        """One row per comment."""
        return self[schemas.COMMENTS]
