"""Erasure of user accounts and all their content, which regular loads never delete."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmart.ingest.deliveries import Ledger
from feedmart.marts.catalog import write_marts
from feedmart.operators.skew import lookup_join
from feedmart.schemas import COMMENTS, POST_TAGS, POSTS, USERS
from feedmart.session import run_concurrently
from feedmart.sources.folders import Folder
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Snapshot, TableStore, StoreStateError
from feedmart.sources.tables import Tables


def erase(accounts: DataFrame, staging: Tables, output: str | None) -> Snapshot:
    """Copy the staging tables to a new store, excluding ``accounts``, and rebuild the marts.

    Removes the users' profiles, posts and comments, and all tags and comments on their posts. Other
    rows are unchanged. The delivery ledger is carried over, so a catch-up load does not restore
    the accounts.

    ``output`` must be empty: the library does not delete files, and existing ones could still
    contain the erased rows. Point readers and loads at the new store, then delete the old location.
    """
    spark = staging.spark
    store = TableStore(staging.spark, output)
    if Folder(spark, store.location).names():
        raise StoreStateError(
            f"{store.location} is not empty, so erased rows might remain there"
        )

    transaction = store.begin()
    with Scratch(spark, "erasure") as scratch:
        user_ids = scratch.save(accounts.select("user_id").distinct())
        post_authors = staging.posts.select("post_id", "user_id")
        post_ids = scratch.save(
            lookup_join(post_authors, user_ids, "user_id", "left_semi").select(
                "post_id"
            )
        )
        delete_keys = {
            USERS: {"user_id": user_ids},
            POSTS: {"post_id": post_ids},
            POST_TAGS: {"post_id": post_ids},
            COMMENTS: {"post_id": post_ids, "comment_user_id": user_ids},
        }

        def write_retained_rows(table: str) -> None:
            retained = original = staging.with_bookkeeping(table)
            for column, ids in delete_keys[table].items():
                retained = lookup_join(retained, ids.toDF(column), column, "left_anti")
            transaction.replace(table, retained.select(original.columns))
            Ledger(table).record(transaction, Ledger(table).dates(staging.committed))

        run_concurrently(spark, write_retained_rows, delete_keys)
    write_marts(transaction, transaction)
    return transaction.commit()


def find_minors(users: DataFrame, adult_age: int = 18) -> DataFrame:
    """Return the IDs of users whose reported age is below ``adult_age``, even if implausible."""
    return users.filter(col("age") < adult_age).select("user_id")
