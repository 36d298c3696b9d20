"""Tests for data quality checks on tables that violate them."""

import pytest

from feedmart.quality import checks
from feedmart.sources.tables import Tables
from tests.helpers import comment, record, rows, write_tables


def test_unique_counts_duplicated_values_and_not_null_counts_null_rows(spark, tmp_path):
    users = [{"user_id": user_id} for user_id in (1, 1, 1, 2, None, None)]
    tables = Tables(
        spark, write_tables(tmp_path, stg_users=users, stg_comments=[comment(None)])
    )
    assert rows(checks.run_checks(tables).filter("NOT passed")) == [
        ("stg_comments", "post_id", "not_null", 1, 1, False),
        ("stg_users", "user_id", "not_null", 6, 2, False),
        ("stg_users", "user_id", "unique", 6, 1, False),
    ]
    with pytest.raises(checks.QualityError) as exc_info:
        checks.enforce_checks(checks.build_report(tables))
    assert len(exc_info.value.failed) == 3


def test_supports_custom_checks(spark, tmp_path):
    users = [{"user_id": n, "email": "same@example.com"} for n in (1, 2)]
    tables = Tables(spark, write_tables(tmp_path, stg_users=users))
    results = checks.run_checks(tables, [checks.Check("stg_users", "email", "unique")])
    assert rows(results) == [("stg_users", "email", "unique", 2, 1, False)]


def test_feed_violations_are_logged_without_failing_run(spark, tmp_path, caplog):
    tables = Tables(
        spark, write_tables(tmp_path, feed_records=[record(1), record(1), record(None)])
    )
    results = checks.enforce_checks(checks.build_report(tables, tables.records))
    assert sum(not result.passed for result in results) == 2
    assert "feed stg_users.user_id fails unique" in caplog.text
