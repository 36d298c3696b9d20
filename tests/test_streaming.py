"""Tests for streaming jobs with late data, restarts and crashes."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmart.definitions import definition
from feedmart.ingest.staging import REJECTED_FILES, StagingArea
from feedmart.schemas import COMMENTS, FEED_FILES, FEED_RECORDS, POSTS, USERS
from feedmart.sources.store import Transaction
from feedmart.streaming import queries
from feedmart.streaming.inbox import JOBS, Inbox
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    arrow_table,
    parse_timestamp,
    comment,
    make_dataframe,
    sort_rows,
    post,
    record,
    rows,
    connect_duckdb,
    tags,
    write_tables,
)


class StreamHarness:
    """Write input files to an inbox and run streaming jobs, reopening the output on each run."""

    def __init__(self, spark, folder):
        self._spark, self._numbers = spark, count()
        self.folder = folder
        self.seed = None
        self.file_format = "parquet"
        for table_name in (FEED_FILES, FEED_RECORDS, POSTS, COMMENTS):
            (folder / table_name).mkdir()

    def deliver(self, table_name, *records):
        temp_file = self.folder / f"{next(self._numbers)}.parquet"
        pq.write_table(arrow_table(table_name, list(records)), temp_file)
        temp_file.rename(self.folder / table_name / temp_file.name)

    def area(self):
        return StagingArea(self._spark, str(self.folder / "output"), seed=self.seed)

    def job(self, name):
        return JOBS[name](
            Inbox(self._spark, str(self.folder), self.file_format), self.area()
        )

    def run(self, name, *columns):
        return rows(self.job(name).catch_up(self.area().store), *columns)


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def timestamp_at(time_of_day: str):
    return parse_timestamp(f"2024-03-10T{time_of_day}")


def test_restart_loads_only_new_deliveries(site):
    site.deliver(FEED_RECORDS, record(1, {"post_id": 7, "shares": "5", "tags": ["a"]}))
    assert site.run("load-records", "user_id", "shares", "stored_tags") == [(1, 5, 1)]
    site.run("load-records")
    assert site.area().store.latest().version == 1
    site.deliver(FEED_RECORDS, record(3, {"post_id": 7, "shares": "1"}, day=DAY_3))
    site.deliver(
        FEED_RECORDS, record(2, {"post_id": 7, "shares": "9", "tags": ["b"]}, day=DAY_2)
    )
    assert site.run("load-records", "user_id", "shares", "stored_tags") == [(1, 1, 2)]


def test_out_of_order_delivery_is_backfilled_and_loaded_dates_are_not_pending(
    spark, site, caplog
):
    for day in (DAY_2, DAY_1):
        post_data = {"post_id": 7, "shares": str(day.day), "tags": [str(day)]}
        site.deliver(FEED_RECORDS, record(day.day, post_data, day=day))
        merged_rows = site.run("load-records", "user_id", "shares", "stored_tags")
    assert merged_rows == [(1, 2, 2)]
    assert "the delivery of 2024-04-01 came after later ones" in caplog.text
    backlog_df = make_dataframe(
        spark, FEED_RECORDS, [record(1, day=day) for day in (DAY_1, DAY_2, DAY_3)]
    )
    assert site.area().pending_dates(backlog_df) == [DAY_3]


def test_loads_valid_documents_and_rejects_malformed_files(site):
    (site.folder / FEED_FILES / "1.json").write_text('[\n{"user_id": 1, "age": 40}\n]')
    site.run("load-documents")
    (site.folder / FEED_FILES / "2.json").write_text('{"user_id": 1, "age": 30}')
    # Simulate receiving an HTML error page instead of a JSON export.
    (site.folder / FEED_FILES / "3.json").write_text("<html>Bad gateway</html>")
    site.run("load-documents")
    assert rows(site.area()[USERS], "user_id", "age") == [(1, 30)]
    assert rows(site.area()[REJECTED_FILES], "verdict") == [("malformed",)]


def test_malformed_json_line_fails_stream_and_loads_nothing(site):
    site.file_format = "json"
    # The second line is intentionally truncated.
    (site.folder / FEED_RECORDS / "1.json").write_text('{"user_id": 1}\n{"user_id": ')
    with pytest.raises(StreamingQueryException):
        site.run("load-records")
    assert site.area()[USERS].isEmpty()


def test_creator_totals_handle_out_of_order_updates(site):
    def ingest_and_get_totals(*records):
        site.deliver(FEED_RECORDS, *records)
        return site.run("creator-totals", "user_id", "total_posts", "total_shares")

    def make_revision(author_id, shares, day):
        return record(author_id, {"post_id": 7, "shares": str(shares)}, day=day)

    assert ingest_and_get_totals(make_revision(2, 5, DAY_2)) == [(2, 1, 5)]
    assert ingest_and_get_totals(make_revision(1, 9, DAY_1)) == [(1, 1, 5)]
    assert ingest_and_get_totals(
        make_revision(3, 2, DAY_3), make_revision(2, 5, DAY_2)
    ) == [(1, 1, 2)]
    assert ingest_and_get_totals(
        make_revision(3, 1, DAY_3), make_revision(4, 0, DAY_1)
    ) == [(4, 1, 2)]


def test_new_comments_in_sample_feed_are_emitted_once(spark, sample_dir):
    emitted_rows = rows(queries.stream_new_comments(spark, sample_dir))
    with connect_duckdb(sample_dir) as connection:
        delivered_rows, added_rows = (
            [row[1:] for row in connection.sql(definition(name)).fetchall()]
            for name in ("flatten_comments", "added_comments")
        )

    def get_sorted_keys(comments):
        return sort_rows(
            (post_id, user_id, timestamp) for post_id, user_id, _, timestamp in comments
        )

    assert get_sorted_keys(emitted_rows) == [
        key for key in get_sorted_keys(added_rows) if None not in key
    ]
    assert set(emitted_rows) <= set(delivered_rows)


def test_deduplicates_comments_with_equivalent_timestamps(site):
    for timestamp in ("2024-03-10T02:30:00", "2024-03-10 08:00:00+05:30"):
        comment_data = {"user_id": 2, "comment": "hello", "timestamp": timestamp}
        site.deliver(
            FEED_RECORDS,
            record(1, {"post_id": 7, "comments": [comment_data, comment_data, None]}),
        )
        assert site.run("new-comments") == [(7, 2, "hello", timestamp_at("02:30"))]


def test_very_late_post_is_counted_in_its_hourly_window(site):
    assert site.run("hourly-engagement") == []
    site.deliver(
        POSTS,
        post(1, time=timestamp_at("02:00"), shares=1),
        post(2, time="2030-01-01T00:00"),
    )
    site.run("hourly-engagement")
    late_post = post(
        3, time=timestamp_at("02:59:59.999999"), location="Unknown", like=1
    )
    site.deliver(POSTS, late_post, post(4, time=None))
    assert site.run("hourly-engagement")[0] == (
        timestamp_at("02:00"),
        "Unknown",
        2,
        1,
        1,
        5,
    )


def test_tag_is_published_when_post_count_reaches_threshold(site):
    static_tags = tags({1: ["a"], 2: ["a"], 3: ["a"]})
    site.seed = write_tables(site.folder / "seed", stg_post_tags=static_tags)
    site.deliver(
        POSTS, post(1, time=timestamp_at("06:00")), post(2, time=timestamp_at("23:59"))
    )
    assert site.run("busy-tags") == []
    site.deliver(POSTS, post(3, time=timestamp_at("00:00"), shares=1))
    assert site.run("busy-tags") == [(timestamp_at("00:00"), "a", 3, 3)]


def test_comments_are_buffered_until_matching_post_arrives(site):
    comment_times = ("01:59:59", "02:00", "03:00", "03:00:00.000001")
    site.deliver(
        COMMENTS,
        *(comment(7, None, timestamp_at(time)) for time in comment_times),
        comment(7, 2),
    )
    assert site.run("early-comments") == []
    site.deliver(POSTS, post(7, 1, timestamp_at("02:00")))
    assert site.run("early-comments", "delay_seconds") == [(0,), (3600,)]
    assert site.area().store.latest().row_count("waiting_comments") == 0
    site.deliver(COMMENTS, comment(7, None, timestamp_at("02:00")))
    assert site.run("early-comments", "delay_seconds") == [(0,), (0,), (3600,)]


def test_late_comment_merges_two_bursts(site):
    def ingest_and_get_bursts(*comment_times):
        site.deliver(
            COMMENTS, *(comment(7, None, timestamp_at(time)) for time in comment_times)
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", total)
            for _, start, end, total in site.run("comment-bursts")
        ]

    two_bursts = [("01:00", "01:30", 3), ("02:30", "02:40", 3)]
    assert (
        ingest_and_get_bursts("01:00", "01:00", "01:30", "02:30", "02:35", "02:40")
        == two_bursts
    )
    assert ingest_and_get_bursts("03:10:00.000001") == two_bursts
    assert ingest_and_get_bursts("02:00") == [("01:00", "02:40", 7)]


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    ("name", "counter"),
    [("hourly-engagement", "total_posts"), ("comment-bursts", "total_comments")],
)
def test_batch_is_applied_exactly_once_after_crash(
    site, monkeypatch, name, counter, after_commit
):
    def deliver_batch(first_id):
        ids = range(first_id, first_id + 3)
        site.deliver(
            POSTS, *(post(post_id, time=timestamp_at("02:00")) for post_id in ids)
        )
        site.deliver(
            COMMENTS, *(comment(7, user_id, timestamp_at("02:00")) for user_id in ids)
        )

    def simulate_crash(transaction, original_commit=Transaction.commit, **metadata):
        if after_commit:
            original_commit(transaction, **metadata)
        raise OSError("power cut")

    deliver_batch(0)
    with monkeypatch.context() as patch:
        patch.setattr(Transaction, "commit", simulate_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            site.run(name)
    deliver_batch(3)
    assert site.run(name, counter) == [(6,)]


def test_jobs_sharing_a_store_track_progress_independently(site):
    site.deliver(POSTS, post(7, 1, timestamp_at("02:00")))
    site.deliver(COMMENTS, *[comment(7, 2, timestamp_at("02:10"))] * 3)
    assert site.run("hourly-engagement", "total_posts") == [(1,)]
    assert site.run("comment-bursts", "total_comments") == [(3,)]


def test_running_job_publishes_as_files_arrive(site):
    job = site.job("hourly-engagement")
    store = site.area().store
    query = job.start(store, every="100 milliseconds")
    try:
        for n in (1, 2):
            site.deliver(POSTS, post(n, time=timestamp_at("02:00")))
            query.processAllAvailable()
            assert rows(job.read(store.latest()), "total_posts") == [(n,)]
    finally:
        query.stop()
