"""Metrics for all dashboard panels in one long-format table, ready for a front end to render."""

import logging
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from feedmart.dashboard import content, rankings, users
from feedmart.marts.catalog import (
    CONTENT_MART,
    LOCATION_MART,
    TAG_MART,
    USER_MART,
    Mart,
    rebuild,
)
from feedmart.operators.frames import literal_dataframe, alias_columns, union_all
from feedmart.schemas import POSTS
from feedmart.session import run_concurrently
from feedmart.sources.store import TableStore, Transaction
from feedmart.sources.tables import Tables, TableSource

DASHBOARD_MARTS = (USER_MART, CONTENT_MART, TAG_MART, LOCATION_MART)
INPUT_TABLES = (*(mart.name for mart in DASHBOARD_MARTS), POSTS)

_TAG_PROBE_LIMIT = 1000

log = logging.getLogger(__name__)


def materialize_inputs(tables: Tables) -> dict[str, DataFrame]:
    """Return the five input tables, rebuilding missing or stale marts in a temporary store."""
    stale_marts = [mart for mart in DASHBOARD_MARTS if not mart.is_current(tables)]
    rebuilt = (
        rebuild(tables, TableStore(tables.spark), stale_marts) if stale_marts else {}
    )
    return {
        name: rebuilt[name] if name in rebuilt else tables[name]
        for name in INPUT_TABLES
    }


def input_status(tables: Tables) -> DataFrame:
    """Return ``table_name`` and ``is_empty`` for each input without materializing any marts."""
    empty_flags = run_concurrently(
        tables.spark, lambda mart: _is_empty(mart, tables), DASHBOARD_MARTS
    )
    rows = zip(INPUT_TABLES, [*empty_flags, tables.posts.isEmpty()])
    return literal_dataframe(tables.spark, rows, "table_name string, is_empty boolean")


def figures(
    inputs: TableSource,
    user_filter: users.UserFilter = users.DEFAULT_FILTER,
    summed_posts: DataFrame | None = None,
    best_posts: DataFrame | None = None,
) -> DataFrame:
    """Return all dashboard metrics as rows of ``panel``, ``label`` and ``figure``.

    Logs a warning for each empty input, which could otherwise be mistaken for a low-activity day.

    To avoid full scans of the posts, pass the output of :func:`content.summed` as ``summed_posts``
    and any subset of the content mart that includes its top posts as ``best_posts``.
    """
    for name in _empty_inputs(inputs):
        log.warning("%s has no rows; its dashboard panels are blank", name)

    filtered_users = user_filter.apply(inputs[USER_MART.name])
    posts = inputs[CONTENT_MART.name]
    tags = inputs[TAG_MART.name]
    post_metrics = posts if summed_posts is None else summed_posts
    top_candidates = posts if best_posts is None else best_posts
    hourly_metrics = content.engagement_by_hour(
        inputs[POSTS] if summed_posts is None else summed_posts
    )
    avg_column = "avg_engagement_per_post"
    panels = {
        "user_kpis": users.kpis(filtered_users).unpivot([], None, "kpi", "value"),
        "sentiment_distribution": users.sentiment_shares(filtered_users).drop(
            "user_share"
        ),
        "top_creators": users.top_creators(filtered_users).select(
            "user_id", "total_engagement_score"
        ),
        "age_vs_engagement": users.age_engagement_points(filtered_users).select(
            "user_id", avg_column
        ),
        "engagement_by_length": content.by_length(post_metrics).drop("total_posts"),
        "interaction_totals": content.interaction_totals(post_metrics),
        "top_posts": content.top_posts(top_candidates).select(
            "post_id", "engagement_score"
        ),
        "top_tags_by_volume": rankings.most_used_tags(tags).select(
            "tag", "total_posts"
        ),
        "top_tags_by_engagement": rankings.most_engaging_tags(tags).select(
            "tag", avg_column
        ),
        "location_leaderboard": inputs[LOCATION_MART.name].select(
            "location", "total_posts"
        ),
        "hourly_engagement": hourly_metrics.select("posting_hour", "avg_engagement"),
    }
    return union_all(_to_metric_rows(panel, df) for panel, df in panels.items())


def _empty_inputs(inputs: TableSource) -> list[str]:
    if isinstance(inputs, Transaction):
        return [name for name in INPUT_TABLES if not inputs.row_count(name)]
    empty_flags = run_concurrently(
        inputs[POSTS].sparkSession, lambda x: inputs[x].isEmpty(), INPUT_TABLES
    )
    return list(compress(INPUT_TABLES, empty_flags))


def _is_empty(mart: Mart, tables: Tables) -> bool:
    if mart.is_current(tables):
        return not tables.committed.row_count(mart.name)
    if mart is not TAG_MART:
        # The other marts are empty if and only if their first input is empty.
        return tables[mart.inputs[0]].isEmpty()
    # Orphaned tags are rare, so joining a small sample almost always avoids computing the mart.
    tag_sample = broadcast(tables.post_tags.limit(_TAG_PROBE_LIMIT))
    matched_posts = tables.posts.join(tag_sample, "post_id", "left_semi")
    return matched_posts.isEmpty() and mart.compute(tables).isEmpty()


def _to_metric_rows(panel: str, df: DataFrame) -> DataFrame:
    label, value = map(col, df.columns)
    return df.select(
        alias_columns(
            panel=lit(panel), label=label.cast("string"), figure=value.cast("double")
        )
    )
