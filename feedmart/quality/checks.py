"""Uniqueness and not-null checks, and the quality gate that enforces them."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from feedmart.functions.conversions import coalesce_zero
from feedmart.operators.frames import alias_columns, union_all
from feedmart.quality.feed_audit import raw_tables
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, USERS
from feedmart.sources.tables import TableSource

log = logging.getLogger(__name__)


class Check(NamedTuple):
    """A data quality rule for a single table column."""

    table: str
    column: str
    rule: Literal["unique", "not_null"]


STAGING_CHECKS = (
    Check(USERS, "user_id", "unique"),
    Check(USERS, "user_id", "not_null"),
    Check(POSTS, "post_id", "unique"),
    Check(POSTS, "post_id", "not_null"),
    Check(POST_TAGS, "post_id", "not_null"),
    Check(COMMENTS, "post_id", "not_null"),
)


class QualityError(RuntimeError):
    """Raised when stored tables fail their data quality checks."""

    def __init__(self, failed: Sequence[Row]):
        super().__init__("; ".join(map(_format_failure, failed)))
        self.failed = failed


def run_checks(
    tables: TableSource,
    checks: Sequence[Check] = STAGING_CHECKS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per check with ``rows_checked``, ``failures`` and ``passed``.

    ``not_null`` counts rows with a null value. ``unique`` counts the non-null values that are
    duplicated in each group of the ``within`` columns. Checks on the same column share one scan.
    """
    rules_by_column = defaultdict(list)
    for check in checks:
        rules_by_column[check.table, check.column].append(check.rule)
    return union_all(
        _check_column(tables[table], column, rules, within).select(
            *alias_columns(table_name=lit(table), column_name=lit(column)), "*"
        )
        for (table, column), rules in rules_by_column.items()
    ).withColumn("passed", col("failures") == 0)


def build_report(staging: TableSource, records: DataFrame | None = None) -> DataFrame:
    """Return check results for the ``stored`` stage and, given records, the raw ``feed`` stage."""
    stages = {"stored": run_checks(staging)}
    if records is not None:
        stages["feed"] = run_checks(raw_tables(records), within=["feed_date"])
    return union_all(
        results.select(lit(stage).alias("stage"), "*")
        for stage, results in stages.items()
    )


def enforce_checks(report: DataFrame) -> list[Row]:
    """Collect :func:`build_report` results and raise :class:`QualityError` if a stored table fails.

    Feed failures are only logged, because the feed is expected to be dirty and is cleaned on load.
    """
    outcomes = report.collect()
    failed = [outcome for outcome in outcomes if not outcome.passed]
    for outcome in failed:
        log.log(
            logging.WARNING if outcome.stage == "feed" else logging.ERROR,
            _format_failure(outcome),
        )
    if fatal := [outcome for outcome in failed if outcome.stage == "stored"]:
        raise QualityError(fatal)
    return outcomes


def _check_column(
    df: DataFrame, column: str, rules: Sequence[str], within: Sequence[str]
) -> DataFrame:
    row_count = lit(1)
    if "unique" in rules:
        df = df.groupBy(*within, column).count()
        row_count = col("count")
    failures = {
        "unique": count_if(isnotnull(column) & (row_count > 1)),
        "not_null": coalesce_zero(F.sum(when(isnull(column), row_count))),
    }
    totals = df.agg(
        coalesce_zero(F.sum(row_count)).alias("rows_checked"),
        *(failures[r].alias(r) for r in rules),
    )
    results = totals.unpivot("rows_checked", list(rules), "check_name", "failures")
    return results.select("check_name", "rows_checked", "failures")


def _format_failure(outcome: Row) -> str:
    return (
        f"{outcome.stage} {outcome.table_name}.{outcome.column_name} fails "
        f"{outcome.check_name} {outcome.failures} times"
    )
