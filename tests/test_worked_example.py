"""End-to-end tests of two synthetic deliveries, from JSON to dashboard, with hand-computed results."""

import json

import pytest

from feedmart.dashboard import queries as dashboard
from feedmart.plans.daily import refresh
from tests.helpers import parse_timestamp, rows

MORNING = "2024-03-04T11:00:00"
NOON = "2024-03-04T12:00:00"
HELLO_POST = {
    "post_id": 101,
    "post_text": "hello",
    "timestamp": "2024-03-04T10:15:00",
    "location": "Oslo",
    "shares": 2,
    "reactions": {"like": 5, "love": 3, "haha": 1, "wow": 0, "sad": 0, "angry": 1},
    "tags": ["a", "a", "B", None],
    "comments": [
        {"user_id": 2, "comment": "x", "timestamp": MORNING},
        {"user_id": 2, "comment": "y", "timestamp": MORNING},
        {"user_id": None, "comment": "z", "timestamp": NOON},
    ],
}
POST_WITHOUT_TEXT = {
    "post_id": 102,
    "timestamp": "2024-03-06T10:45:00",
    "reactions": {"love": 2},
}
UNDATED_POST = {
    "post_id": 103,
    "post_text": "",
    "timestamp": "junk",
    "location": "Unknown",
}
ORPHAN_POST = {
    "post_id": 104,
    "post_text": "orphan",
    "timestamp": "2024-03-04T12:59:59+02:00",
    "location": "Oslo",
    "reactions": {"angry": 4},
    "tags": ["a"],
}
FIRST_DELIVERY_RECORDS = [
    {
        "user_id": 1,
        "age": 30,
        "gender": "female",
        "posts": [HELLO_POST, POST_WITHOUT_TEXT | {"tags": ["a", "b"]}],
    },
    {
        "user_id": 2,
        "age": "n/a",
        "gender": "male",
        "posts": [UNDATED_POST | {"shares": "1"}],
    },
    {
        "user_id": 3,
        "age": "25.7",
        "date_created": "2023-06-01",
        "posts": [{"tags": ["c"]}],
    },
    {"user_id": 3, "age": 44, "date_created": "2022-06-01"},
    {"user_id": None, "posts": [ORPHAN_POST]},
]
EDITED_POST = {
    "post_id": 101,
    "post_text": "edited",
    "timestamp": "2025-01-01T00:00:00",
    "shares": 9,
    "tags": ["a", "d"],
    "comments": [
        {"user_id": 2, "comment": "zzz", "timestamp": MORNING},
        {"user_id": None, "comment": "z", "timestamp": NOON},
        {"user_id": None, "comment": "another", "timestamp": NOON},
    ],
}
SECOND_DELIVERY_RECORD = {
    "user_id": 2,
    "age": 41,
    "posts": [
        EDITED_POST,
        {"post_id": 103, "timestamp": "2025-01-01"},
        {"post_id": 105},
    ],
}


def run(spark, work_dir, delivery, staging):
    feed_path = work_dir / "feed.json"
    feed_path.write_text(json.dumps(delivery, indent=2))
    return refresh(spark, str(feed_path), staging, str(work_dir / "store")).tables


@pytest.fixture(scope="module")
def first_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("first")


@pytest.fixture(scope="module")
def first(spark, first_folder):
    return run(spark, first_folder, FIRST_DELIVERY_RECORDS, staging=None)


@pytest.fixture(scope="module")
def first_store(first, first_folder):
    return str(first_folder / "store")


@pytest.fixture(scope="module")
def second(spark, first_store, tmp_path_factory):
    return run(
        spark,
        tmp_path_factory.mktemp("second"),
        SECOND_DELIVERY_RECORD,
        staging=first_store,
    )


def test_staging_after_first_delivery(first):
    assert rows(first["stg_users"], "user_id", "age") == [(1, 30), (2, None), (3, 25)]
    assert rows(
        first["stg_posts"], "post_id", "user_id", "total_reactions", "comments_count"
    ) == [
        (101, 1, 10, 3),
        (102, 1, 2, 0),
        (103, 2, 0, 0),
        (104, None, 4, 0),
    ]
    assert rows(first["stg_post_tags"]) == [
        (101, "B"),
        (101, "a"),
        (102, "a"),
        (102, "b"),
        (104, "a"),
    ]
    assert rows(first["stg_comments"], "comment_text") == [("y",), ("z",)]


def test_marts_after_first_delivery(first):
    metric_columns = (
        "total_engagement_score",
        "avg_engagement_per_post",
        "dominant_reaction_type",
    )
    assert rows(
        first["user_engagement"], "user_id", "total_posts", *metric_columns
    ) == [
        (1, 2, 33, 16.5, "Love"),
        (2, 1, 3, 3.0, "None"),
        (3, 0, 0, 0.0, "None"),
    ]
    content_df = first["content_performance"]
    assert rows(content_df, "post_id", "post_length_chars", "engagement_score") == [
        (101, 5, 29),
        (102, None, 4),
        (103, 0, 3),
        (104, 6, 8),
    ]
    assert rows(first["tag_analysis"]) == [
        ("B", 1, 2, 10, 3, 29.0),
        ("a", 3, 2, 16, 3, 13.67),
        ("b", 1, 0, 2, 0, 4.0),
    ]
    assert rows(first["location_analysis"]) == [
        ("Oslo", 1, 2, 2, 14, 3, 18.5),
        ("Unknown", 2, 2, 1, 2, 0, 3.5),
    ]
    assert rows(first["time_of_day_activity"]) == [
        (10, "Monday   ", 2, 9.0),
        (10, "Wednesday", 1, 2.0),
        (None, None, 1, 2.0),
    ]


def test_dashboard_reads_stored_marts(spark, first_store):
    kpis_df = dashboard.user_kpis(spark, first_store)
    assert rows(kpis_df) == [(2, 2, 33, 1.0)]
    assert all("/user_engagement/" in path for path in kpis_df.inputFiles())
    assert dashboard.hourly_engagement(spark, first_store).collect() == [
        (10, 3, 2, 16, 13.67),
        (None, 1, 1, 0, 3.0),
    ]


def test_user_upsert_overwrites_existing_values_even_with_nulls(second):
    assert rows(second["stg_users"], "user_id", "age", "gender") == [
        (1, 30, "female"),
        (2, 41, None),
        (3, 25, None),
    ]


def test_post_upsert_preserves_author_and_timestamp_even_if_null(second):
    posts_df = second["stg_posts"]
    assert rows(
        posts_df, "post_id", "user_id", "post_timestamp", "location", "shares"
    ) == [
        (101, 1, parse_timestamp("2024-03-04T10:15"), None, 9),
        (102, 1, parse_timestamp("2024-03-06T10:45"), None, 0),
        (103, 2, None, None, 0),
        (104, None, parse_timestamp("2024-03-04T10:59:59"), "Oslo", 0),
        (105, 2, None, None, 0),
    ]


def test_tags_and_comments_are_append_only(second):
    assert rows(second["stg_post_tags"].filter("post_id = 101"), "tag") == [
        ("B",),
        ("a",),
        ("d",),
    ]
    assert rows(second["stg_comments"], "comment_text") == [
        ("another",),
        ("y",),
        ("z",),
    ]
