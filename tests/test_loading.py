"""Tests for loading across runs: resuming, replays, retries and failure handling."""

import json
import logging

import pytest

from feedmart import schemas
from feedmart.catalog import all_queries
from feedmart.definitions import definition
from feedmart.ingest import accounting, flatten, merge
from feedmart.ingest.staging import REJECTED_FILES, StagingArea, load_files
from feedmart.marts import maintenance
from feedmart.marts.catalog import MARTS, mart_summary_rows
from feedmart.operators import prefilter
from feedmart.plans import daily
from feedmart.schemas import (
    COMMENTS,
    FEED_RECORDS,
    POST_TAGS,
    POSTS,
    STAGING_TABLES,
    USERS,
)
from feedmart.sources.revised_table import MergeOnReadTable
from feedmart.sources.store import TableStore
from feedmart.sources.tables import Tables
from tests.awkward_tables import EdgeCaseTables
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    post,
    record,
    rows,
    connect_duckdb,
    tags,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), **EdgeCaseTables(seed=2).build()
    )


@pytest.fixture
def feed(tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    (folder / "good.json").write_text(
        '[{"user_id": 1, "posts": [{"post_id": 7, "tags": ["a"]}]}]'
    )
    # Intentionally truncated JSON.
    (folder / "cut.json").write_text('[{"user_id": 2}, {"user_')
    return str(folder)


def collect_staging_tables(tables) -> dict:
    return {name: rows(tables[name]) for name in STAGING_TABLES}


def test_incremental_load_processes_only_pending_batches(spark, tmp_path):
    initial_records = [
        record(1, username="old", day=DAY_1),
        record(1, username="new", day=DAY_2),
    ]

    def run_load(records):
        staging = StagingArea(spark, str(tmp_path), tables=[USERS])
        return rows(
            accounting.load_incrementally(
                staging, make_dataframe(spark, FEED_RECORDS, records)
            )
        )

    assert run_load(initial_records) == [
        (DAY_1, USERS, 1, 1, 1),
        (DAY_2, USERS, 1, 0, 1),
    ]
    assert run_load(initial_records) == []
    assert run_load([*initial_records, record(2, day=DAY_3)]) == [
        (DAY_3, USERS, 1, 1, 2)
    ]
    assert rows(Tables(spark, str(tmp_path)).users, "username") == [("new",), (None,)]


def test_existing_store_rejects_different_seed(spark, data_dir, tmp_path):
    output = str(tmp_path / "output")
    StagingArea(spark, output, seed=data_dir, tables=[USERS]).load(
        make_dataframe(spark, FEED_RECORDS, [])
    )
    for compatible_seed in (data_dir, output, None):
        StagingArea(spark, output, seed=compatible_seed)
    with pytest.raises(ValueError, match="did not start from"):
        StagingArea(spark, output, seed=str(tmp_path / "other"))


def test_flatten_prunes_unused_nested_fields(spark, settings, data_dir):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(flatten.post_tags(Tables(spark, data_dir).records))
    assert "posts:array<struct<post_id:bigint,tags:array<string>>>" in plan


def test_upsert_flattens_feed_once_and_skips_shuffle_for_most_posts(
    spark, settings, data_dir
):
    tables = Tables(spark, data_dir)
    with settings(LARGE_DATA_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            merge.merged_posts(tables.posts, flatten.Batch(tables.records))
        )
    assert plan.count("posts:array<struct<post_id:bigint,post_text") == 1
    assert "Exchange" not in plan.split("FileScan")[0]


@pytest.mark.parametrize(
    ("name", "rule"),
    [
        (USERS, merge.merged_users),
        (POSTS, merge.merged_posts),
        (COMMENTS, merge.new_comments),
    ],
)
def test_merge_scans_table_once_when_batch_exceeds_prefilter_capacity(
    spark, settings, monkeypatch, data_dir, name, rule
):
    tables = Tables(spark, data_dir)
    with settings(LARGE_DATA_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered = rule(tables[name], flatten.Batch(tables.records))
        monkeypatch.setattr(prefilter, "_WORDS", 1)
        unfiltered = rule(tables[name], flatten.Batch(tables.records))
        assert "Broadcast" in get_physical_plan(
            filtered
        ) and "Broadcast" not in get_physical_plan(unfiltered)
        assert get_physical_plan(unfiltered).count(f"{name}.parquet") == 1
        assert rows(unfiltered) == rows(filtered)


def test_daily_run_rejects_malformed_files_and_cleans_up_scratch(
    spark, feed, tmp_path, shared_folder, caplog
):
    before = set(shared_folder.iterdir())
    with caplog.at_level(logging.WARNING):
        run = daily.refresh(spark, feed, None, str(tmp_path / "store"))
    assert rows(run.tables[USERS], "user_id") == [(1,)]
    assert rows(run.tables[REJECTED_FILES], "verdict", "commit_no") == [
        ("malformed", 1)
    ]
    assert "1 delivered files were refused" in caplog.text
    assert [result.passed for result in run.checks] == [True] * 6
    assert set(shared_folder.iterdir()) == before


def test_daily_run_is_idempotent_on_its_own_output(spark, data_dir, tmp_path):
    files = f"{data_dir}/feed_files.parquet"
    output = str(tmp_path)
    first = daily.refresh(spark, files, data_dir, output).tables
    second = daily.refresh(spark, files, output, output).tables
    assert rows(mart_summary_rows(second)) == rows(mart_summary_rows(first))
    assert collect_staging_tables(second) == collect_staging_tables(first)


def test_json_files_and_archives_load_into_same_store(spark, feed, tmp_path):
    archive = write_tables(
        tmp_path / "archive", feed_files=[{"file_id": 9, "body": ""}]
    )
    load_files(spark, feed, None, str(tmp_path / "store"))
    merged = load_files(
        spark, f"{archive}/feed_files.parquet", None, str(tmp_path / "store")
    )
    assert rows(merged[REJECTED_FILES], "commit_no", "verdict") == [
        (1, "malformed"),
        (2, "blank"),
    ]


def test_stage_is_retried_after_first_failure(spark, feed, monkeypatch):
    rebuild = daily.rebuild
    pending_errors = [OSError("storage hiccup")]

    def flaky_rebuild(*args):
        if pending_errors:
            raise pending_errors.pop()
        return rebuild(*args)

    monkeypatch.setattr(daily, "rebuild", flaky_rebuild)
    assert daily.refresh(spark, feed, None, None).tables.row_count("tag_analysis") == 1


def test_second_failure_raises_with_stage_name_and_alerts(spark, tmp_path, caplog):
    alerts = []
    with pytest.raises(daily.StageFailed, match="stage 'load' failed") as exc_info:
        daily.refresh(
            spark, str(tmp_path / "missing"), None, None, on_failure=alerts.append
        )
    assert alerts == [exc_info.value]
    assert caplog.text.count("will be tried again") == 1


def test_failed_check_fails_run_after_marts_are_written(spark, feed, tmp_path):
    staging = write_tables(
        tmp_path / "staging", stg_users=[{"user_id": 5}, {"user_id": 5}]
    )
    output = str(tmp_path / "store")
    with pytest.raises(
        daily.StageFailed, match="'checks'.*stg_users.user_id fails unique"
    ):
        daily.refresh(spark, feed, staging, output)
    assert all(mart.name in TableStore(spark, output).latest() for mart in MARTS)


def test_daily_run_supports_text_ids(spark, tmp_path):
    feed_post = {
        "post_id": "p-1",
        "shares": 1,
        "tags": ["a"],
        "comments": [{"user_id": "u-2"}],
    }
    (tmp_path / "feed.json").write_text(
        json.dumps({"user_id": "u-1", "posts": [feed_post]})
    )
    run = daily.refresh(spark, str(tmp_path), None, None, id_type=schemas.TEXT_IDS)
    assert rows(run.tables["user_engagement"], "user_id", "total_engagement_score") == [
        ("u-1", 4)
    ]
    assert rows(run.tables[COMMENTS], "post_id", "comment_user_id") == [("p-1", "u-2")]


@pytest.mark.parametrize(
    "name",
    ["upsert_posts", "merge_comments", "breakout_posts", "mutual_comment_groups"],
)
def test_queries_support_store_with_text_ids(spark, tmp_path, name):
    table_rows = EdgeCaseTables(seed=4, as_id="id-{}".format).build()
    folder = write_tables(tmp_path, schemas.TEXT_IDS, **table_rows)
    source_tables = Tables(spark, folder, schemas.TEXT_IDS)
    TableStore(spark, folder).publish(
        {table: source_tables[table] for table in table_rows}
    )
    with connect_duckdb(folder) as conn:
        expected = conn.sql(definition(name)).fetchall()
    assert_same_rows(all_queries()[name](spark, folder).collect(), expected)


def test_replaying_old_batch_does_not_revert_tag_mart(spark):
    store = TableStore(spark)
    maintenance.init_tag_mart(
        store, make_dataframe(spark, POST_TAGS, []), make_dataframe(spark, POSTS, [])
    )
    for day, shares in ((DAY_1, "1"), (DAY_2, "2"), (DAY_1, "1")):
        feed_record = record(
            1, {"post_id": 7, "shares": shares, "tags": ["a"]}, day=day
        )
        snapshot = maintenance.apply_batch(
            store, make_dataframe(spark, FEED_RECORDS, [feed_record]), day
        )
    assert rows(snapshot["tag_analysis"], "tag", "total_shares") == [("a", 2)]


def test_tag_mart_applies_post_updates_idempotently(spark):
    store = TableStore(spark)
    maintenance.init_tag_mart(
        store,
        make_dataframe(
            spark, POST_TAGS, tags({1: ["dropped", "kept"], 2: ["kept"], 3: ["early"]})
        ),
        make_dataframe(spark, POSTS, [post(1, shares=5), post(2, shares=1)]),
    )
    updated_post = {"post_id": 1, "shares": "2", "tags": ["kept", "added"]}
    batch = make_dataframe(
        spark, FEED_RECORDS, [record(None, updated_post, {"post_id": 3, "shares": "7"})]
    )
    for _ in range(2):
        mart = maintenance.apply_batch(store, batch)["tag_analysis"]
        assert rows(mart, "tag", "total_posts", "total_shares") == [
            ("added", 1, 2),
            ("dropped", 1, 2),
            ("early", 1, 7),
            ("kept", 2, 3),
        ]


def test_only_late_arriving_batches_look_up_newer_counters(spark, monkeypatch):
    lookups = []
    read_near = MergeOnReadTable.read_near

    def spy_read_near(table, *args):
        lookups.append(table.name)
        return read_near(table, *args)

    monkeypatch.setattr(MergeOnReadTable, "read_near", spy_read_near)
    store = TableStore(spark)
    maintenance.init_tag_mart(
        store, make_dataframe(spark, POST_TAGS, []), make_dataframe(spark, POSTS, [])
    )
    for day, expected_shares, expected_lookups in (
        (DAY_1, 1, 0),
        (DAY_3, 3, 0),
        (DAY_2, 3, 1),
    ):
        feed_record = record(
            1, {"post_id": 7, "shares": str(day.day), "tags": ["a"]}, day=day
        )
        snapshot = maintenance.apply_batch(
            store, make_dataframe(spark, FEED_RECORDS, [feed_record]), day
        )
        assert rows(snapshot["tag_analysis"], "tag", "total_shares") == [
            ("a", expected_shares)
        ]
        assert lookups.count("delivered_post_totals") == expected_lookups
