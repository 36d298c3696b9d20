"""Helpers to build test tables and compare results. All users, posts and comments are synthetic."""

import math
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedmart import schemas

DAY_1, DAY_2, DAY_3 = (date(2024, 4, day) for day in (1, 2, 3))

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def record(user_id, *posts, day: date = DAY_1, **profile) -> dict:
    """Build a user record in the feed format."""
    return {"user_id": user_id, "posts": list(posts), "feed_date": day} | profile


def post(post_id, user_id=None, time: str | datetime | None = None, **values) -> dict:
    """Build a stored post row. Pass reactions by type, e.g. ``love=3``. Counters default to 0."""
    reactions = {f"{kind}_reactions": values.pop(kind, 0) for kind in schemas.REACTIONS}
    return {
        "post_id": post_id,
        "user_id": user_id,
        "post_timestamp": parse_timestamp(time) if isinstance(time, str) else time,
        "shares": 0,
        "comments_count": 0,
        "total_reactions": sum(reactions.values()),
        **reactions,
        **values,
    }


def comment(
    post_id, user_id=None, time: str | datetime | None = None, text=None
) -> dict:
    """Build a stored comment row."""
    return {
        "post_id": post_id,
        "comment_user_id": user_id,
        "comment_text": text,
        "comment_timestamp": parse_timestamp(time) if isinstance(time, str) else time,
    }


def tags(tags_by_post: dict) -> list[dict]:
    """Build stored tag rows from a mapping of post ID to tags."""
    return [
        {"post_id": post_id, "tag": tag}
        for post_id, post_tags in tags_by_post.items()
        for tag in post_tags
    ]


def arrow_table(name: str, data: list[dict], id_type=schemas.NUMERIC_IDS) -> pa.Table:
    return pa.Table.from_pylist(
        data, to_arrow_schema(schemas.table_schemas(id_type)[name])
    )


def make_dataframe(spark: SparkSession, name: str, data: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's declared schema. Missing fields are null."""
    return spark.createDataFrame(arrow_table(name, data), schemas.table_schemas()[name])


def write_tables(
    folder: Path, id_type=schemas.NUMERIC_IDS, **rows_by_table: list[dict]
) -> str:
    """Write all declared tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.table_schemas():
        table = arrow_table(name, rows_by_table.get(name, []), id_type)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.table_schemas():
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def sort_rows(unsorted_rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""

    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    # Skipped stages read no rows and are evicted from the status store first in a long session.
    retained_stages = [
        stage for stage in stages if sc.statusTracker().getStageInfo(stage)
    ]
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained_stages
    )


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted
