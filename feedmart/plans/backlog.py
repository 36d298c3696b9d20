"""Incremental loading of pending deliveries, updating the dashboard marts after each one.

Most stored posts are settled: they appear in no pending delivery. These posts and their tags are
written and aggregated once, and all commits share their files. Each delivery then reads only the
remaining, active posts.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from feedmart.dashboard import content, snapshot
from feedmart.dashboard.users import UserFilter
from feedmart.functions.engagement import POST_TOTALS
from feedmart.ingest import flatten
from feedmart.ingest.deliveries import delivered_on
from feedmart.ingest.open_rows import ActiveRows
from feedmart.ingest.staging import StagingArea
from feedmart.marts import build, subtotals
from feedmart.marts.catalog import (
    CONTENT_MART,
    LOCATION_MART,
    TAG_MART,
    USER_MART,
    write_marts,
)
from feedmart.operators.keyed import sum_per_key
from feedmart.schemas import POST_TAGS, POSTS, USERS
from feedmart.session import run_actions_concurrently
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Transaction

Summary = Callable[[DataFrame], DataFrame]


class Backlog:
    """Pending ``records`` for a staging area, which must have no other writer until all are loaded."""

    def __init__(self, staging_area: StagingArea, records: DataFrame, scratch: Scratch):
        self._records, self._scratch = records, scratch
        post_ids = scratch.save(flatten.explode_posts(records).select("post_id"))
        self._open = ActiveRows(staging_area, post_ids, scratch)
        self._open_content: DataFrame | None = None
        self._settled = self._open.settled
        self._summaries: dict[str, DataFrame] = {}

    def load(self, change: Transaction, day: date) -> None:
        """Merge one delivery and update the marts. Commit ``change`` before loading the next."""
        self._open.merge(change, delivered_on(self._records, day), days=[day])
        run_actions_concurrently(
            change.spark,
            lambda: change.replace(TAG_MART.name, self._tag_mart(change[POST_TAGS])),
            lambda: change.replace(USER_MART.name, self._user_mart(change[USERS])),
            lambda: self._write_content_mart(change),
            lambda: self._write_location_mart(change),
        )

    def figures(self, change: Transaction, user_filter: UserFilter) -> DataFrame:
        """Compute the dashboard metrics as of the delivery just loaded into ``change``."""
        settled_totals = self._of_settled("content", content.summed, CONTENT_MART.name)
        settled_top_posts = self._of_settled(
            "top posts", content.top_posts, CONTENT_MART.name
        )
        return snapshot.figures(
            change,
            user_filter,
            summed_posts=subtotals.with_posts(settled_totals, self._open_content),
            best_posts=settled_top_posts.drop("rank_no").unionByName(
                self._open_content
            ),
        )

    def _write_content_mart(self, change: Transaction) -> None:
        if self._open_content is None:
            write_marts(self._settled, self._settled, [CONTENT_MART])
        write_marts(self._open, change, [CONTENT_MART])
        self._open_content = change[CONTENT_MART.name]
        change.include(CONTENT_MART.name, self._settled)

    def _write_location_mart(self, change: Transaction) -> None:
        settled_totals = self._of_settled(
            "location", build.summed_by_location_and_author
        )
        posts = subtotals.with_posts(settled_totals, self._open[POSTS])
        write_marts({POSTS: posts}, change, [LOCATION_MART])

    def _user_mart(self, users: DataFrame) -> DataFrame:
        active_totals = build.author_totals(self._open[POSTS])
        totals = self._totals("user_id", active_totals, build.author_totals)
        return build.join_user_totals(users, totals)

    def _tag_mart(self, post_tags: DataFrame) -> DataFrame:
        def aggregate_by_tag(
            posts: DataFrame, tags: DataFrame = post_tags
        ) -> DataFrame:
            return build.tag_analysis(tags, posts).select("tag", *POST_TOTALS)

        totals = self._totals(
            "tag",
            aggregate_by_tag(self._open[POSTS], self._open[POST_TAGS]),
            aggregate_by_tag,
        )
        return build.with_mean_score(totals)

    def _totals(
        self, key: str, active_totals: DataFrame, summarize: Summary
    ) -> DataFrame:
        """Aggregate the settled posts with ``summarize`` and add ``active_totals`` per key."""
        return sum_per_key(
            self._of_settled(key, summarize).unionByName(active_totals), key
        )

    def _of_settled(
        self, cache_key: str, summarize: Summary, table: str = POSTS
    ) -> DataFrame:
        """Apply ``summarize`` to a table's settled rows, caching the result on first use."""
        if cache_key not in self._summaries:
            self._summaries[cache_key] = self._scratch.save(
                summarize(self._settled[table])
            )
        return self._summaries[cache_key]
