"""The nested export preserves text fields, and reading it back does not materialize them again."""

import json

from pyspark.sql import DataFrameWriter

from feedmart.plans import feed_export
from feedmart.sources.tables import Tables
from tests.helpers import parse_timestamp, comment, post, rows, tags, write_tables

# Synthetic text that mimics the surrounding JSON syntax.
JSON_LIKE_TEXT = '"]},{"comments":[}}'


def test_totals_are_computed_from_export_without_intermediate_writes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        stg_users=[{"user_id": 1, "username": JSON_LIKE_TEXT}, {"user_id": 2}],
        stg_posts=[post(7, 1, post_text=JSON_LIKE_TEXT, shares=3, love=2), post(8)],
        stg_post_tags=tags({7: [JSON_LIKE_TEXT, "a"], 9: ["orphan"]}),
        stg_comments=[comment(7, 2, "2024-01-01", JSON_LIKE_TEXT)] * 9,
    )
    feed_dir = tmp_path / "feed"
    feed_export.write_feed(Tables(spark, data_dir), str(feed_dir), record_entries=3)
    records = [
        record
        for file in feed_dir.glob("part-*")
        for record in json.loads(file.read_text())
    ]
    comments = [
        feed_comment
        for record in records
        for feed_post in record["posts"]
        for feed_comment in feed_post["comments"]
    ]
    assert [feed_comment["comment"] for feed_comment in comments] == [
        JSON_LIKE_TEXT
    ] * 9

    written_columns = []

    def spy_parquet(writer, *args, parquet=DataFrameWriter.parquet, **kwargs):
        written_columns.extend(writer._df.columns)
        parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    totals = feed_export.account_totals(spark, str(feed_dir))
    assert rows(totals) == [
        (
            1,
            JSON_LIKE_TEXT,
            None,
            None,
            1,
            3,
            2,
            2,
            9,
            10 * len(JSON_LIKE_TEXT),
            parse_timestamp("2024-01-01"),
        ),
        (2, None, None, None, 0, 0, 0, 0, 0, 0, None),
        (None, None, None, None, 1, 0, 0, 0, 0, 0, None),
    ]
    assert written_columns == totals.columns
