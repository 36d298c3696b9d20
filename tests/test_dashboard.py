"""Dashboard behavior the reference SQL cannot cover: ordering, custom filters, warnings, plans."""

import pytest

from feedmart.dashboard import queries, users
from feedmart.dashboard.users import UserFilter
from feedmart.schemas import USERS
from tests.helpers import (
    make_dataframe,
    get_physical_plan,
    post,
    rows,
    tags,
    write_tables,
)


@pytest.mark.parametrize(
    "query",
    [
        queries.top_creators,
        queries.top_posts,
        queries.top_tags_by_volume,
        queries.top_tags_by_engagement,
        queries.tag_leaderboard,
        queries.location_leaderboard,
        queries.best_posting_slots,
    ],
)
def test_rankings_are_sorted_by_rank(spark, as_if_large, sample_dir, query):
    ranks = [row.rank_no for row in query(spark, sample_dir).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_hours_are_sorted_with_nulls_last(spark, as_if_large, sample_dir):
    hours = [
        row.posting_hour
        for row in queries.hourly_engagement(spark, sample_dir).collect()
    ]
    assert hours == [*range(24), None]


@pytest.mark.parametrize(
    ("user_filter", "chosen"),
    [
        (UserFilter(), [1, 2, 3]),
        (UserFilter(genders=[None]), [3]),
        (UserFilter(genders=["female", "Male"]), [1]),
        (UserFilter(genders=[]), []),
        (UserFilter(ages=(20, 30)), [1, 2]),
    ],
)
def test_user_filters(spark, user_filter, chosen):
    profiles = [(1, "female", 20), (2, "male", 30), (3, None, 31), (4, "female", None)]
    users_df = make_dataframe(
        spark, USERS, [dict(zip(("user_id", "gender", "age"), p)) for p in profiles]
    )
    assert [
        user_id for (user_id,) in rows(user_filter.apply(users_df), "user_id")
    ] == chosen


@pytest.mark.parametrize(("posts", "mean"), [(5, 0.2), (7, 0.4)])
def test_posts_per_user_rounds_half_to_even(spark, posts, mean):
    mart = spark.range(20).selectExpr(
        f"bigint(id < {posts}) AS total_posts", "0 AS total_engagement_score"
    )
    assert users.kpis(mart).first().avg_posts_per_user == mean


def test_snapshot_warns_on_empty_inputs(spark, tmp_path, caplog):
    queries.dashboard_snapshot(spark, write_tables(tmp_path, stg_posts=[post(1)]))
    flagged = {
        message.split()[0] for message in caplog.messages if "has no rows" in message
    }
    assert flagged == {"user_engagement", "tag_analysis"}


@pytest.mark.parametrize("post_id", [0, 2999, 3000])
def test_tag_mart_is_empty_only_if_all_tags_are_orphaned(spark, tmp_path, post_id):
    tag_rows = tags(dict.fromkeys(range(3000), "a"))
    data_dir = write_tables(tmp_path, stg_posts=[post(post_id)], stg_post_tags=tag_rows)
    assert dict(rows(queries.empty_tables(spark, data_dir)))["tag_analysis"] == (
        post_id == 3000
    )


def test_filters_are_pushed_down_and_top_n_avoids_global_sort(
    spark, settings, sample_dir
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            queries.top_creators(spark, sample_dir, UserFilter(ages=(25, 44)))
        )
    assert "GreaterThanOrEqual(age,25)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    assert "post_text" not in plan
    assert "love_reactions" not in plan
