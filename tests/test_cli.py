"""CLI tests, run in-process on the shared test SparkSession."""

import json
import shlex
from pathlib import Path

import pytest

from feedmart import cli
from feedmart.catalog import all_queries
from feedmart.schemas import STAGING_TABLES
from feedmart.sources.tables import Tables
from tests.helpers import DAY_2, post, record, rows, write_tables


@pytest.fixture
def feedmart(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns (exit code, output)."""

    def run(command: str) -> tuple[int, str]:
        exit_code = cli.main(
            [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
        )
        return exit_code, "".join(capsys.readouterr())

    return run


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "inbox" / "feed_files"
    feed_dir.mkdir(parents=True)
    feed_post = {"post_id": 7, "shares": 2, "tags": ["sunrise"]}
    (feed_dir / "day.json").write_text(
        json.dumps([{"user_id": 1, "age": 30, "posts": [feed_post]}])
    )
    return feed_dir


def test_query_accepts_gender_and_age_filters(spark, feedmart, tmp_path):
    profiles = [(1, "male", 20), (2, None, 30), (3, "male", 31), (4, "female", 25)]
    write_tables(
        tmp_path,
        stg_users=[dict(zip(("user_id", "gender", "age"), p)) for p in profiles],
    )
    feedmart(
        "query filter_users --data ~ --genders male null --ages 20 30 --save ~/chosen"
    )
    assert rows(spark.read.parquet(str(tmp_path / "chosen")), "user_id") == [(1,), (2,)]


def test_export_feed_excludes_erased_accounts(feedmart, tmp_path):
    write_tables(tmp_path, stg_users=[{"user_id": 1}, {"user_id": 2}])
    write_tables(tmp_path / "leavers", stg_users=[{"user_id": 1}])
    feedmart(
        "erase --accounts ~/leavers/stg_users.parquet --staging ~ --output ~/store"
    )
    feedmart("export-feed --staging ~/store --folder ~/feed")
    (file,) = (tmp_path / "feed").glob("part-*")
    assert [user["user_id"] for user in json.loads(file.read_text())] == [2]


def test_pipeline_stages_run_individually(feedmart, feed):
    (feed / "empty.json").touch()
    assert "blank" in feedmart(f"validate --feed {feed} --rows 1")[1]
    assert "posts[].tags[]" in feedmart(f"schema --feed {feed}")[1]
    for _ in range(2):
        assert "refused_files" in feedmart(f"load --feed {feed} --output ~/store")[1]
    assert (
        "time_of_day_activity"
        in feedmart("marts --staging ~/store --output ~/store")[1]
    )
    assert feedmart("check --staging ~/store") == (0, "6 of 6 checks passed\n")
    status = feedmart("status --data ~/store")[1]
    assert "commit 3" in status
    assert "stg_posts/00000001-" in status


def test_check_fails_on_staging_violations_but_not_feed_violations(feedmart, tmp_path):
    write_tables(tmp_path / "clean", feed_records=[record(None)])
    write_tables(tmp_path / "dirty", stg_posts=[post(1), post(1)])
    exit_code, output = feedmart(
        "check --staging ~/clean --records ~/clean/feed_records.parquet"
    )
    assert (exit_code, output) == (0, "11 of 12 checks passed\n")
    exit_code, output = feedmart("check --staging ~/dirty")
    assert exit_code == 1
    assert "stg_posts.post_id fails unique" in output


def test_refresh_reports_failed_stage(feedmart):
    exit_code, output = feedmart("refresh --feed ~/missing --output ~/store")
    assert exit_code == 1
    assert "stage 'load' failed" in output


def test_catch_up(spark, feedmart, tmp_path):
    records = [record(1), record(2, day=DAY_2)]
    write_tables(tmp_path, stg_users=[{"user_id": 9}], feed_records=records)
    feedmart("catch-up --records ~/feed_records.parquet --staging ~ --output ~/store")
    assert rows(Tables(spark, str(tmp_path / "store")).users, "user_id") == [
        (1,),
        (2,),
        (9,),
    ]


def test_stream(spark, feedmart, feed, tmp_path):
    feedmart("stream load-documents --inbox ~/inbox --output ~/store")
    assert rows(Tables(spark, str(tmp_path / "store")).post_tags) == [(7, "sunrise")]


def test_list_describes_every_query(feedmart):
    listed_queries = [
        line.split()[0] for line in feedmart("list")[1].splitlines() if line[0] == " "
    ]
    assert listed_queries == list(all_queries())


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []


def test_query_rejects_unsupported_option(feedmart):
    with pytest.raises(SystemExit, match="top_posts takes no output"):
        feedmart("query top_posts --data ~ --output ~/store")
