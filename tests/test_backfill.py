"""Detecting backfill changes does not shuffle rows that the late delivery does not reference."""

import pytest

from feedmart.ingest import accounting
from feedmart.ingest.staging import StagingArea
from feedmart.plans import queries as plans
from feedmart.schemas import POST_TAGS, POSTS
from feedmart.sources.tables import Tables
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    comment,
    sort_rows,
    post,
    record,
    rows,
    count_rows_read,
    tags,
    write_tables,
)


def test_backfill_joins_only_rows_related_to_missed_delivery(
    spark, tmp_path, monkeypatch
):
    join_row_counts = []
    lookup_join = accounting.lookup_join

    def spy_lookup_join(facts, *args):
        join_row_counts.append(facts.count())
        return lookup_join(facts, *args)

    monkeypatch.setattr(accounting, "lookup_join", spy_lookup_join)
    data_dir = write_tables(
        tmp_path,
        stg_posts=[post(n, 1) for n in range(100)],
        stg_post_tags=tags({n: ["old"] for n in range(100)}),
        feed_records=[
            record(
                1,
                {"post_id": 5, "shares": "2", "tags": ["new"]},
                {"post_id": 6},
                day=DAY_1,
            ),
            record(1, {"post_id": 7, "shares": "3"}, day=DAY_2),
        ],
    )
    result = plans.backfill_missed_delivery(spark, data_dir)
    assert result.count() == 1 + 100 + 101
    changed = rows(result.filter("backfilled"), "table_name", "post_id", "tag")
    assert changed == [(POST_TAGS, 5, "new"), (POSTS, 5, None)]
    assert sum(join_row_counts) == 1 + 2 + 3


def make_record_with_comments(day, *entries) -> dict:
    """Build a feed record for post 1. Each comment is a (user_id, timestamp, text) or None."""
    fields = ("user_id", "timestamp", "comment")
    comments = [entry and dict(zip(fields, entry)) for entry in entries]
    return record(1, {"post_id": 1, "comments": comments}, day=day)


def test_conflict_and_change_detection_skips_older_comments(spark, tmp_path):
    num_comments = 5000
    data_dir = write_tables(
        tmp_path,
        stg_comments=[comment(n % 10, n, "2024-03-01") for n in range(num_comments)],
        feed_records=[
            make_record_with_comments(day, (1, "2024-04-01", str(day)))
            for day in (DAY_1, DAY_2, DAY_3)
        ],
    )
    rows_read = count_rows_read(
        spark, lambda: plans.backfill_missed_delivery(spark, data_dir).collect()
    )
    # Both loads scan the stored comments to copy and to search them; the result adds one scan.
    assert rows_read // num_comments == 2 + 2 + 1


@pytest.mark.parametrize(("deliveries", "missed"), [(1, DAY_1), (3, DAY_2)])
def test_null_and_duplicate_comments_are_flagged_only_if_new(
    spark, tmp_path, deliveries, missed
):
    timestamp = "2024-04-01"
    stored = [
        comment(1, 1, timestamp, "stored"),
        comment(1, None, timestamp),
        comment(None),
    ]
    duplicates = [
        (3, timestamp, "alike"),
        (None, None, "anonymous"),
        (None, timestamp, None),
        None,
    ]
    late = [
        (1, timestamp, "late"),
        (2, timestamp, "late"),
        (4, timestamp, None),
        (5, None, "late"),
        *duplicates,
    ]
    records = [
        make_record_with_comments(
            DAY_1, (2, timestamp, "early"), (1, timestamp, "early")
        ),
        make_record_with_comments(DAY_2, *late, *late),
        make_record_with_comments(
            DAY_3,
            (4, timestamp, "newer"),
            (5, None, "newer"),
            (6, timestamp, "newer"),
            *duplicates
        ),
    ]
    data_dir = write_tables(
        tmp_path, stg_comments=stored * 2, feed_records=records[:deliveries]
    )
    feed = Tables(spark, data_dir).records

    def load_staging_rows(records_df) -> list[tuple]:
        return rows(
            accounting.union_staging_tables(
                StagingArea(spark, seed=data_dir).load(records_df)
            )
        )

    before = load_staging_rows(feed.filter(feed.feed_date != missed))
    expected = sort_rows((*row, row not in before) for row in load_staging_rows(feed))
    assert rows(plans.backfill_missed_delivery(spark, data_dir)) == expected
