"""Registry of marts, with helpers to write and summarise them together."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedmart.functions.conversions import coalesce_zero
from feedmart.marts import build
from feedmart.operators.frames import alias_columns, union_all
from feedmart.schemas import POST_TAGS, POSTS, STAGING_TABLES, USERS
from feedmart.session import run_concurrently
from feedmart.sources.store import Snapshot, TableStore, Transaction
from feedmart.sources.tables import Tables, TableSource


@dataclass(frozen=True)
class Mart:
    """A mart's build function, input staging tables, entity column and primary metric."""

    definition: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    entity: str
    headline: str = "avg_engagement_per_post"

    @property
    def name(self) -> str:
        """The name of the stored table."""
        return self.definition.__name__

    def compute(self, staging: TableSource) -> DataFrame:
        """Compute the mart from the staging tables."""
        return self.definition(*(staging[name] for name in self.inputs))

    def is_current(self, tables: Tables) -> bool:
        """Return whether the mart is stored and no input has changed since it was written."""
        written_in = tables.committed.written_in
        return written_in(self.name) >= max(1, *map(written_in, self.inputs))

    def read(self, tables: Tables) -> DataFrame:
        """Read the stored mart if it is up to date, otherwise compute it."""
        return tables[self.name] if self.is_current(tables) else self.compute(tables)


USER_MART = Mart(build.user_engagement, (USERS, POSTS), "user_id")
CONTENT_MART = Mart(build.content_performance, (POSTS,), "post_id", "engagement_score")
TAG_MART = Mart(build.tag_analysis, (POST_TAGS, POSTS), "tag")
LOCATION_MART = Mart(build.location_analysis, (POSTS,), "location")
SLOT_MART = Mart(build.time_of_day_activity, (POSTS,), "posting_hour", "avg_engagement")
MARTS = (USER_MART, CONTENT_MART, TAG_MART, LOCATION_MART, SLOT_MART)


def rebuild(
    staging: TableSource, store: TableStore, marts: Iterable[Mart] = MARTS
) -> Snapshot:
    """Build the marts concurrently and overwrite them in a single commit."""
    change = store.begin()
    write_marts(staging, change, marts)
    return change.commit()


def write_marts(
    staging: TableSource, change: Transaction, marts: Iterable[Mart] = MARTS
) -> None:
    """Write the marts within an existing transaction."""
    run_concurrently(
        change.spark,
        lambda mart: change.replace(mart.name, mart.compute(staging)),
        marts,
    )


def register_views(tables: Tables) -> None:
    """Register the staging tables and marts as Spark SQL temporary views."""
    marts = {mart.name: mart.read(tables) for mart in MARTS}
    for name, df in ({name: tables[name] for name in STAGING_TABLES} | marts).items():
        df.createOrReplaceTempView(name)


def mart_summary_rows(source: TableSource) -> DataFrame:
    """Union all marts into a common schema with each row's entity, post count and primary metric."""

    def to_summary(mart: Mart) -> DataFrame:
        df = source[mart.name]

        def column_or_default(name: str, default: Column) -> Column:
            return col(name) if name in df.columns else default

        return df.select(
            alias_columns(
                mart=lit(mart.name),
                entity=col(mart.entity).cast("string"),
                day_of_week=column_or_default("day_of_week", lit(None).cast("string")),
                total_posts=column_or_default("total_posts", lit(1).cast("long")),
                engagement=col(mart.headline).cast("double"),
            )
        )

    return union_all(map(to_summary, MARTS))


def control_totals(source: TableSource) -> DataFrame:
    """Return totals per mart, including empty ones, to reconcile a rebuild against staging."""
    summary = mart_summary_rows(source).select("mart", "total_posts", "engagement")
    mart_names = summary.sparkSession.tvf.explode(
        lit([mart.name for mart in MARTS])
    ).toDF("mart")
    row_count = count("total_posts")
    return (
        summary.unionByName(mart_names, allowMissingColumns=True)
        .groupBy("mart")
        .agg(
            *alias_columns(
                row_count=row_count,
                total_posts=coalesce_zero(F.sum("total_posts")),
                max_engagement=F.max("engagement"),
                is_empty=row_count == 0,
            )
        )
    )
