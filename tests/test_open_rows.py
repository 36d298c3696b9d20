"""Tests that a multi-batch load reads rows unaffected by any batch only at the start."""

import pytest

from feedmart.ingest import queries
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, STAGING_TABLES
from tests.awkward_tables import EdgeCaseTables
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    comment,
    post,
    record,
    rows,
    count_rows_read,
    tags,
    write_tables,
)

DAYS = (DAY_1, DAY_2, DAY_3)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case tables with added null post IDs and duplicate rows."""
    table_rows = EdgeCaseTables(seed=3).build()
    for name in (POSTS, POST_TAGS, COMMENTS):
        table_rows[name] += [
            *table_rows[name][::4],
            {"post_id": None},
            {"post_id": None},
        ]
    return write_tables(tmp_path_factory.mktemp("data"), **table_rows)


def collect_staging_tables(tables) -> dict:
    return {name: rows(tables[name]) for name in STAGING_TABLES}


def test_additional_batch_does_not_rescan_unaffected_rows(spark, tmp_path):
    size = 5000

    def measure_rows_read(days) -> int:
        feed_post = {"post_id": 1, "tags": ["new"], "comments": [{"user_id": 1}]}
        data_dir = write_tables(
            tmp_path / str(len(days)),
            stg_posts=[post(n) for n in range(size)],
            stg_post_tags=tags({n: ["old"] for n in range(size)}),
            stg_comments=[comment(n) for n in range(size)],
            feed_records=[record(1, feed_post, day=day) for day in days],
        )
        return count_rows_read(spark, lambda: queries.incremental_load(spark, data_dir))

    assert 0 < measure_rows_read(DAYS) - measure_rows_read(DAYS[:2]) < size
