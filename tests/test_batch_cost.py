"""The bytes read by a small micro-batch must not grow with the amount of unrelated history."""

import pytest

from feedmart.marts import maintenance
from feedmart.schemas import FEED_RECORDS
from feedmart.sources.scratch import Scratch, materialize
from feedmart.sources.store import TableStore
from feedmart.streaming import comments, feed, posts
from tests.helpers import DAY_1, make_dataframe, record

# Simulate tables that are too large to broadcast and have many Parquet pages per file.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "parquet.page.row.count.limit": "5000",
}
SECONDS_EXPR = "id * 60 + pmod(hash(id), 60000) / 1e3"
TIMESTAMP_EXPR = (
    f"TIMESTAMP_NTZ'2020-01-01' + make_dt_interval(0, 0, 0, {SECONDS_EXPR})"
)
COUNTER_EXPRS = [
    f"pmod(hash(id, '{x}'), 99999) AS {x}" for x in ("shares", "comments_count")
]


def generate_history(spark, start: int, stop: int) -> dict:
    """Generate synthetic tables with one post per minute, each with one tag and one comment."""
    ids = spark.range(start, stop, numPartitions=1)
    author_expr = "xxhash64(id) AS user_id"
    reactions_expr = "id AS total_reactions"
    (posts_dtype,) = make_dataframe(spark, FEED_RECORDS, []).select("posts").dtypes
    posts_json_expr = """format_string('[{"post_id": %d, "post_text": "%s", "tags": ["a"], "comments":
        [{"user_id": 1, "timestamp": "2024-04-01"}]}]', id, md5(string(id)))"""
    return {
        "posts": ids.selectExpr(
            "id AS post_id",
            author_expr,
            f"{TIMESTAMP_EXPR} AS post_timestamp",
            *COUNTER_EXPRS,
            reactions_expr,
        ),
        "tags": ids.selectExpr("id AS post_id", "string(id % 500) AS tag"),
        "comments": ids.selectExpr(
            "id AS post_id",
            "xxhash64(id) AS comment_user_id",
            "'' AS comment_text",
            f"{TIMESTAMP_EXPR} AS comment_timestamp",
        ),
        "records": ids.selectExpr(
            "id AS user_id",
            f"from_json({posts_json_expr}, '{posts_dtype[1]}') AS posts",
            f"DATE'{DAY_1}' AS feed_date",
        ),
    }


JOBS = {
    "new comments": lambda batch, history: feed.new_comments(
        batch["records"], history["comments"]
    ),
    "creator totals": lambda batch, _: feed.creator_totals(batch["records"]),
    "busy tags": lambda batch, history: posts.busy_tags(
        batch["posts"], history["tags"]
    ),
    "early comments": lambda batch, _: comments.early_comments(
        batch["posts"].filter("post_id % 2 = 0"), batch["comments"]
    ),
    "bursts": lambda batch, _: comments.bursts(batch["comments"]),
}


def bytes_read(spark) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def measure_small_batch_bytes(spark, name: str, history_size: int) -> int:
    store = TableStore(spark)
    history = generate_history(spark, 0, history_size)
    batch = generate_history(spark, history_size - 5, history_size + 5)
    static_tables = {
        table: materialize(history[table]) for table in ("comments", "tags")
    }

    def commit_batch(tables):
        job = JOBS[name](tables, static_tables)
        transaction = store.begin()
        with Scratch(spark, "test") as scratch:
            job.write(transaction, scratch.save(job.rows), scratch)
        transaction.commit()

    if name in JOBS:
        commit_batch(history)
        bytes_before = bytes_read(spark)
        commit_batch(batch)
    else:
        maintenance.init_tag_mart(store, history["tags"], history["posts"])
        bytes_before = bytes_read(spark)
        maintenance.apply_batch(store, batch["records"], DAY_1)
    return bytes_read(spark) - bytes_before


@pytest.mark.parametrize("name", [*JOBS, "tag mart"])
def test_bytes_read_stay_bounded_with_10x_history(spark, name):
    session = spark.newSession()
    # Vectored reads would bypass the Hadoop FileSystem bytes-read counter.
    for key, value in (
        SETTINGS | {"parquet.hadoop.vectored.io.enabled": "false"}
    ).items():
        session.conf.set(key, value)
    small, large = (
        measure_small_batch_bytes(session, name, size) for size in (10_000, 100_000)
    )
    assert large < 2 * small + 100_000
