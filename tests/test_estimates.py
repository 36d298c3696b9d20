"""Compare sketch estimates with exact results on tables large enough to force approximation."""

from bisect import bisect_left, bisect_right

import duckdb
import pytest

from feedmart.insights import estimates, queries
from feedmart.sources.store import TableStore
from tests.helpers import rows, connect_duckdb, write_tables

LARGE_TABLES = {
    "stg_posts": """
        SELECT n AS post_id, (hash(n) % 90000)::BIGINT AS user_id,
               TIMESTAMP '2024-01-01' + to_minutes(n // 2) AS post_timestamp,
               ['Oslo', 'Oslo', NULL, 'Lima', 'town ' || n % 40][n % 5 + 1] AS location,
               (n % 7)::INTEGER AS shares, 0 AS comments_count,
               (1e6 / (1 + hash(-n) % 50000))::BIGINT AS total_reactions
    """,
    "stg_post_tags": """
        SELECT n AS post_id, (1e3 / (1 + hash(n) % 900))::INT || if(n % 2, '', '-' || n) AS tag
    """,
    "stg_comments": """
        SELECT n // 3 AS post_id, nullif(hash(n) % 70000, 1)::BIGINT AS comment_user_id
    """,
}


@pytest.fixture(scope="module", params=["sample", "large"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    large_dir = write_tables(tmp_path_factory.mktemp("large"))
    for name, select_clause in LARGE_TABLES.items():
        duckdb.sql(
            f"COPY ({select_clause} FROM range(200000) t(n)) TO '{large_dir}/{name}.parquet'"
        )
    return large_dir


def run_exact_query(data_dir, sql) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_close_counts(estimated, exact):
    """Assert that rows match, allowing an error of 5% or 2 in the last column."""
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert len(estimated) == len(exact_counts)
    for row in estimated:
        assert row[-1] == pytest.approx(exact_counts[row[:-1]], rel=0.05, abs=2)


def test_active_author_estimates_use_stored_sketches_of_bounded_size(
    spark, data_dir, tmp_path
):
    estimated = rows(
        queries.approx_location_active_users(spark, data_dir, str(tmp_path))
    )
    sql = """
        SELECT ifnull(location, 'Unknown') AS place,
               date_trunc('month', post_timestamp)::DATE AS month,
               count(*), count(DISTINCT user_id)
        FROM stg_posts WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL
        GROUP BY place, ROLLUP (month)
    """
    assert_close_counts(estimated, run_exact_query(data_dir, sql))
    sketches = TableStore(spark, str(tmp_path)).latest()["location_author_sketches"]
    assert rows(estimates.estimate_active_authors(sketches)) == estimated
    assert sketches.filter("length(authors) > 17000").isEmpty()


def test_tag_audiences(spark, data_dir):
    sql = """
        SELECT tag, count(*), count(DISTINCT comment_user_id)
        FROM stg_post_tags JOIN stg_comments USING (post_id)
        WHERE comment_user_id IS NOT NULL GROUP BY tag
    """
    assert_close_counts(
        rows(queries.approx_tag_audience(spark, data_dir)),
        run_exact_query(data_dir, sql),
    )


def test_percentiles_are_observed_scores_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT ifnull(location, 'Unknown'),
               list_sort(list(2 * total_reactions + 3 * shares::BIGINT + comments_count))
        FROM stg_posts GROUP BY ALL
    """
    scores = dict(run_exact_query(data_dir, sql))
    estimated = rows(queries.approx_engagement_percentiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (location, len(v)) for location, v in scores.items()
    }
    for location, num_posts, *percentiles in estimated:
        for quantile, score in zip((0.5, 0.9, 0.99), percentiles):
            lower_rank = bisect_left(scores[location], score)
            upper_rank = bisect_right(scores[location], score)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * num_posts
            assert upper_rank >= (quantile - 0.002) * num_posts


def test_frequent_tags(spark, data_dir):
    counts = dict(
        run_exact_query(
            data_dir, "SELECT tag, count(*) FROM stg_post_tags GROUP BY tag"
        )
    )
    total = sum(counts.values())
    reported = dict(rows(queries.approx_frequent_tags(spark, data_dir)))
    assert reported.keys() >= {
        tag for tag, count in counts.items() if count >= 0.005 * total
    }
    for tag, estimate in reported.items():
        assert counts[tag] >= 0.003 * total
        assert abs(estimate - counts[tag]) <= 0.001 * total
