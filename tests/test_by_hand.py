"""Compare queries with hand-computed results on synthetic nulls, ties and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from feedmart.catalog import all_queries
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, USERS
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    parse_timestamp,
    comment,
    post,
    record,
    rows,
    tags,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
PROFILE_COLUMNS = ("user_id", "username", "email", "age", "gender", "date_created")
PROFILES = [
    (1, "ada", "ada@example.com", 30, "female", parse_timestamp("2024-01-15")),
    (2, "bob", " ADA@example.com", 39, "male", parse_timestamp("2024-01-31T23:59:59")),
    (3, "Bob", "", -1, None, parse_timestamp("2024-02-01")),
    (4, "dee", "", None, "", None),
    (5, "eve", None, 40, "female", None),
]
# Engagement scores: 9, 9, 1, 18, -3, 2. Post 1 falls on a Sunday, other dated posts on Mondays.
STORED_POSTS = [
    post(
        1,
        1,
        "2024-01-28T23:59:59",
        location="Oslo",
        post_text="x" * 49,
        love=1,
        sad=1,
        shares=1,
    )
    | {"comments_count": 2},
    post(2, 1, "2024-01-29T00:00", location="Oslo", post_text="x" * 50, shares=3),
    post(3, 1, "2024-03-04T10:00", post_text="😀" * 150, comments_count=1),
    post(4, 2, "2024-01-29T00:30", location="Unknown", post_text="x" * 151, haha=9),
    post(5, location="Oslo", shares=-1),
    post(6, 9, "2024-03-04T11:00", location="", post_text="", angry=1),
]
STORED_TAGS = {
    1: ["a", "B"],
    2: ["a", "#A"],
    3: ["a"],
    4: ["a", ""],
    5: ["B"],
    7: ["a", "gone"],
}
STORED_COMMENTS = [
    *[comment(1, 2, "2024-02-03T12:00", "hi")] * 2,
    comment(2, 3, "2024-01-28T00:00", "early"),
    comment(2, 1, None, "own"),
    comment(3, 3, "2024-03-04T10:05", "again"),
    comment(7, 8, "2024-02-04T00:00"),
    comment(7, None, "2024-02-25T00:00"),
]

ADA_PROFILE = dict(
    zip(PROFILE_COLUMNS[1:], ("ada", "ada@example.com", "30", "female", "2024-01-15"))
)
RESENT_POST = {
    "post_id": 1,
    "post_text": "x" * 49,
    "location": "Oslo",
    "shares": "1",
    "tags": ["a"],
} | {
    "reactions": {"love": 1, "sad": 1},
    "comments": [None, {"timestamp": "2024-02-30"}],
}
POST_WITHOUT_ID = {
    "post_text": "lost",
    "tags": ["t", None],
    "comments": [{"comment": "c"}],
}
NEW_POST = {"post_id": 8, "timestamp": "2024-03-30"}
RECORDS = [
    record(1, RESENT_POST, **ADA_PROFILE),
    record(
        None,
        None,
        POST_WITHOUT_ID,
        NEW_POST | {"shares": "1.2k", "tags": ["old"]},
        username="who",
        age="",
    ),
    record(6, NEW_POST | {"shares": "2"}, age="3000000000"),
    record(6, age=" 25.7 "),
    record(1, NEW_POST | {"shares": "1", "tags": []}, username="ada", day=DAY_2),
    record(
        1,
        {"post_id": 9, "shares": "5", "tags": ["n"], "comments": [{}]},
        day=DAY_3,
        **ADA_PROFILE,
    ),
]

FUNNY, NONE = "Funny / Sarcasm", "No Engagement"
NO_ENGAGEMENT_TOTALS = (1, 0, 0, 0, 0)
CONVERTED_FIELDS = ("age", "date_created", "posts[].shares", "posts[].timestamp")
CONVERSION_LOSSES = {
    DAY_1: [(4, 0, 2), (4, 3, 0), (5, 2, 1), (5, 3, 0), (3, 2, 1)],
    DAY_2: [(1, 1, 0), (1, 1, 0), (1, 0, 0), (1, 0, 0), (0, 0, 0)],
    DAY_3: [(1, 0, 0), (1, 0, 0), (1, 0, 0), (1, 1, 0), (1, 1, 0)],
}
INTERRUPTED_TOTALS = [
    (USERS, 6, None),
    (POSTS, 7, 4),
    (POST_TAGS, 11, None),
    (COMMENTS, 8, None),
]
LOADED_TOTALS = [
    (USERS, 6, None),
    (POSTS, 8, 9),
    (POST_TAGS, 12, None),
    (COMMENTS, 9, None),
]

# Each key is a query name, optionally followed by the subset of columns to compare.
EXPECTED = {
    "check_unique": [(DAY_1, "post_id", 8, 2), (DAY_1, "user_id", 6, 2)],
    "check_not_null": [
        (DAY_1, USERS, None, "who"),
        *((DAY_1, POSTS, None, text) for text in ("lost", None)),
        *((DAY_1, POST_TAGS, None, text) for text in ("t", None)),
        (DAY_1, COMMENTS, None, "c"),
    ],
    "post_change_log": [
        (DAY_1, 1, "unchanged", 0, 0, 0, False, True),
        (DAY_1, 8, "insert", 0, 2, 0, False, False),
        (DAY_2, 8, "update", 0, -1, 0, True, False),
        (DAY_3, 9, "insert", 0, 5, 1, False, False),
    ],
    "user_profile_history user_id age version_no valid_from valid_to": [
        (1, 30, 1, None, DAY_2),
        (1, None, 2, DAY_2, DAY_3),
        (1, 30, 3, DAY_3, None),
        *(
            (user, age, 1, None, None)
            for user, age in [(2, 39), (3, -1), (4, None), (5, 40)]
        ),
        (6, 25, 1, DAY_1, None),
    ],
    "resume_failed_load": [
        *(("after_stop", *table) for table in INTERRUPTED_TOTALS),
        *(
            (stage, *table)
            for stage in ("after_retry", "after_replay")
            for table in LOADED_TOTALS
        ),
    ],
    "materialize_marts": [
        ("user_engagement", 5, 4, 18, False),
        ("content_performance", 6, 6, 18, False),
        ("tag_analysis", 4, 8, 18, False),
        ("location_analysis", 3, 6, 9.5, False),
        ("time_of_day_activity", 5, 6, 7.5, False),
    ],
    "feed_conversion_losses": [
        (day, field, *counts)
        for day, by_field in CONVERSION_LOSSES.items()
        for field, counts in zip(
            [*CONVERTED_FIELDS, "posts[].comments[].timestamp"], by_field
        )
    ],
    "check_relationships": [
        ("post_author", 9, 1),
        ("tag_post", 7, 2),
        ("comment_post", 7, 2),
        ("comment_author", 8, 1),
    ],
    "reconcile_comment_counts": [(1, 2, 2, 1, 0), (2, 0, 2, 2, 2)],
    "stale_post_tags": [(1, "B", DAY_1), (8, "old", DAY_2)],
    "filter_options": [(gender, -1, 40) for gender in ("", "female", "male", None)],
    "sentiment_distribution": [(NONE, 2, 0.5), ("Positive", 1, 0.25), (FUNNY, 1, 0.25)],
    "age_vs_engagement": [
        (1, "ada", None, 30, "female", 3, 6.33),
        (2, "bob", None, 39, "male", 1, 18),
    ],
    "engagement_by_length": [
        ("Short (< 50 chars)", 2, 5.5),
        ("Medium (50-150 chars)", 2, 5),
        ("Long (> 150 chars)", 2, 7.5),
    ],
    "interaction_totals": [
        *((f"{kind}_reactions", 1) for kind in ("love", "sad", "angry")),
        *((f"{kind}_reactions", 0) for kind in ("like", "wow")),
        ("haha_reactions", 9),
        ("shares", 3),
        ("comments_count", 3),
    ],
    "top_creators": [
        (1, 1, "ada", 3, 19),
        (2, 2, "bob", 1, 18),
        (3, 3, "Bob", 0, 0),
        (4, 5, "eve", 0, 0),
    ],
    "top_posts rank_no post_id engagement_score": [
        (1, 4, 18),
        (2, 1, 9),
        (3, 2, 9),
        (4, 6, 2),
        (5, 3, 1),
        (6, 5, -3),
    ],
    "tag_leaderboard rank_no tag total_posts avg_engagement_per_post": [
        (1, "a", 4, 9.25),
        (2, "B", 2, 3),
        (3, "", 1, 18),
        (4, "#A", 1, 9),
    ],
    "top_tags_by_volume rank_no tag total_posts": [
        (1, "a", 4),
        (2, "B", 2),
        (3, "", 1),
        (4, "#A", 1),
    ],
    "top_tags_by_engagement rank_no tag avg_engagement_per_post": [
        (1, "", 18),
        (2, "a", 9.25),
        (3, "#A", 9),
        (4, "B", 3),
    ],
    "location_leaderboard rank_no location active_users total_posts avg_engagement_per_post": [
        (1, "Oslo", 1, 3, 5),
        (2, "Unknown", 2, 2, 9.5),
        (3, "", 1, 1, 2),
    ],
    "best_posting_slots rank_no posting_hour total_posts avg_engagement": [
        (1, 0, 2, 7.5),
        (2, 23, 1, 4),
        (3, 11, 1, 1),
        (4, 10, 1, 0),
        (5, None, 1, -2),
    ],
    "trending_tags": [
        (date(2024, 1, 22), 1, "B", 1, 0, 1),
        (date(2024, 1, 22), 2, "a", 1, 0, 1),
        (date(2024, 1, 29), 1, "", 1, 0, 1),
        (date(2024, 1, 29), 2, "#A", 1, 0, 1),
        (date(2024, 1, 29), 3, "a", 2, 1, 1),
        (date(2024, 3, 4), 1, "a", 1, 0, 1),
    ],
    "tag_sentiment": [
        ("", 1, 0, 0, 9, 0, 0, 0, FUNNY),
        ("#A", 1, 0, 0, 0, 0, 0, 0, NONE),
        ("B", 2, 1, 0, 0, 0, 1, 0, "Positive"),
        ("a", 4, 1, 0, 9, 0, 1, 0, FUNNY),
    ],
    "top_posts_per_tag": [
        ("", 1, 4, 2, "bob", 18),
        ("#A", 1, 2, 1, "ada", 9),
        ("B", 1, 1, 1, "ada", 9),
        ("B", 2, 5, None, None, -3),
        ("a", 1, 4, 2, "bob", 18),
        ("a", 2, 1, 1, "ada", 9),
        ("a", 3, 2, 1, "ada", 9),
        ("a", 4, 3, 1, "ada", 1),
    ],
    "top_tags_per_location": [
        ("Oslo", 1, "B", 2, 2 / 3),
        ("Oslo", 2, "a", 2, 2 / 3),
        ("Oslo", 3, "#A", 1, 1 / 3),
        ("Unknown", 1, "a", 2, 1),
        ("Unknown", 2, "", 1, 0.5),
    ],
    "best_hour_per_location": [
        ("", 11, 1, 2, 2),
        ("Oslo", 0, 1, 9, 9),
        ("Unknown", 0, 1, 18, 9.5),
    ],
    "demographic_engagement": [
        ("gender_age", "female", 30, 1, 1, 3, 19, 6.33),
        ("gender_age", "male", 30, 1, 1, 1, 18, 18),
        *(
            ("gender_age", *group, *NO_ENGAGEMENT_TOTALS)
            for group in [("female", 40), (None, -10), ("", None)]
        ),
        ("gender", "female", None, 2, 1, 3, 19, 6.33),
        ("gender", "male", None, 1, 1, 1, 18, 18),
        *(("gender", gender, None, *NO_ENGAGEMENT_TOTALS) for gender in ("", None)),
        ("age", None, 30, 2, 2, 4, 37, 9.25),
        *(("age", None, band, *NO_ENGAGEMENT_TOTALS) for band in (-10, 40, None)),
        ("all", None, None, 5, 2, 4, 37, 9.25),
    ],
    "creator_monthly_trend": [
        (1, JANUARY, 2, 18, 18, 18, 1),
        (2, JANUARY, 1, 18, 18, 18, 1),
        (1, MARCH, 1, 1, 1, 19, 2),
        (9, MARCH, 1, 2, 2, 2, 1),
    ],
    "rolling_active_users": [
        (date(2024, 1, 28), 2, 2, 2),
        (date(2024, 1, 29), 2, 3, 3),
        (date(2024, 2, 3), 1, 3, 3),
        (date(2024, 2, 4), 1, 3, 4),
        (date(2024, 3, 4), 3, 3, 3),
    ],
    "signup_cohort_retention": [
        (JANUARY, 0, 2, 2, 1),
        (JANUARY, 1, 2, 1, 0.5),
        (JANUARY, 2, 2, 1, 0.5),
        (FEBRUARY, 1, 1, 1, 1),
    ],
    "creator_audience": [(1, 4, 2, 1, 2, 2)],
    "empty_tables is_empty": [(False,)] * 5,
    "post_scorecards post_id engagement_score slot_score day_of_week dominant_reaction_type": [
        (1, 9, 4, "Sunday   ", "Love"),
        (2, 9, 6, "Monday   ", "None"),
        (3, 1, 0, "Monday   ", "None"),
        (4, 18, 9, "Monday   ", "Haha"),
        (5, -3, -2, None, "None"),
        (6, 2, 1, "Monday   ", "Angry"),
    ],
    "conflicting_copies": [
        (DAY_1, USERS, 6, "age"),
        (DAY_1, POSTS, 8, "user_id"),
        (DAY_1, POSTS, 8, "shares"),
    ],
    "delivery_lateness": [(DAY_1, 2, 1), (DAY_3, None, 1)],
    "implausible_values": [
        ("age_is_credible", 4, 1),
        ("shares_not_negative", 6, 1),
        ("reactions_add_up", 6, 0),
        ("post_follows_signup", 4, 1),
        ("comment_follows_signup", 4, 1),
        ("comment_follows_post", 4, 1),
    ],
    "spelling_variants": [("tag", "#A", 1, "a")],
    "duplicate_accounts": [(user, 1, 3) for user in (1, 2, 3)],
    "engagement_concentration": [
        (34, 1, 19, 19 / 39),
        (67, 1, 18, 37 / 39),
        (100, 1, 2, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        stg_users=[dict(zip(PROFILE_COLUMNS, values)) for values in PROFILES],
        stg_posts=STORED_POSTS,
        stg_post_tags=tags(STORED_TAGS),
        stg_comments=STORED_COMMENTS,
        feed_records=RECORDS,
    )

    def run_query(name, *columns):
        return rows(all_queries()[name](spark, data_dir), *columns)

    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_query, *case.split()) for case in EXPECTED}


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case])
