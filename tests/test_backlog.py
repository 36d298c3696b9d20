"""A backlog of deliveries writes and aggregates unaffected posts only once."""

import pytest
from feedmart.dashboard.snapshot import DASHBOARD_MARTS, figures
from feedmart.ingest.staging import StagingArea
from feedmart.marts.catalog import CONTENT_MART
from feedmart.plans import queries as plans
from feedmart.schemas import POST_TAGS, POSTS, USERS
from feedmart.sources import store
from feedmart.sources.store import TableStore
from feedmart.sources.tables import Tables
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    post,
    record,
    rows,
    count_rows_read,
    tags,
    write_tables,
)


def test_commits_share_unchanged_posts_and_marts_are_complete(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        stg_users=[{"user_id": n, "age": 30} for n in range(3)],
        stg_posts=[post(n, n % 4 or None, shares=n, love=1) for n in range(100)],
        stg_post_tags=tags({n: ["all", f"some {n % 5}"] for n in range(102)}),
        feed_records=[
            record(1, {"post_id": 1, "shares": "500", "tags": ["new"]}, day=DAY_1),
            record(
                2,
                {"post_id": 2, "shares": "0"},
                {"post_id": 100, "shares": "9"},
                day=DAY_2,
            ),
        ],
    )
    output = str(tmp_path / "store")
    plans.dashboard_history(spark, data_dir, output)

    stored = Tables(spark, output)
    bulk_staging = StagingArea(spark, seed=data_dir, tables=[POSTS])
    assert rows(stored.posts) == rows(
        bulk_staging.catch_up(Tables(spark, data_dir).records)[POSTS]
    )
    for mart in DASHBOARD_MARTS:
        assert mart.is_current(stored)
        assert rows(stored[mart.name]) == rows(mart.compute(stored))
    unused = set(TableStore(spark, output).unused_folders())
    for name in (POSTS, CONTENT_MART.name):
        assert stored.committed.row_count(name) == 101
        assert unused.isdisjoint(stored.committed.folders(name))
        assert (
            spark.read.parquet(f"{output}/{name}", recursiveFileLookup=True).count()
            == 103
        )


def test_additional_deliveries_do_not_rescan_unchanged_posts_and_tags(spark, tmp_path):
    num_posts = 5000

    def measure_rows_read(*days) -> int:
        data_dir = write_tables(
            tmp_path / str(len(days)),
            stg_posts=[post(n, n % 3, shares=n) for n in range(num_posts)],
            stg_post_tags=tags({n: ["old"] for n in range(num_posts)}),
            feed_records=[
                record(1, {"post_id": d.day, "tags": ["new"]}, day=d) for d in days
            ],
        )
        return count_rows_read(spark, lambda: plans.dashboard_history(spark, data_dir))

    assert (
        0
        < measure_rows_read(DAY_1, DAY_2, DAY_3) - measure_rows_read(DAY_1)
        < num_posts
    )


def test_dashboard_history_warns_on_empty_inputs(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, stg_posts=[post(1)], feed_records=[record(None)])
    plans.dashboard_history(spark, data_dir)
    flagged = {
        message.split()[0] for message in caplog.messages if "has no rows" in message
    }
    assert flagged == {"user_engagement", "tag_analysis"}
