"""Persistent staging tables with atomic multi-table loads."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import DataType

from feedmart import schemas
from feedmart.ingest import merge, parsing
from feedmart.ingest.deliveries import Ledger, delivery_dates
from feedmart.ingest.flatten import Batch
from feedmart.operators.frames import empty_dataframe
from feedmart.session import run_concurrently, run_actions_concurrently
from feedmart.sources.documents import read_documents
from feedmart.sources.folders import Folder
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Snapshot, TableStore, Transaction, StoreStateError
from feedmart.sources.tables import Tables

REJECTED_FILES = "refused_files"

log = logging.getLogger(__name__)


class SeedMismatchError(StoreStateError):
    """The given seed would be ignored because the existing tables were not initialized from it."""


class StagingArea:
    """Incrementally loaded staging tables, stored at ``location`` or in a temporary store.

    The first load starts from the read-only tables at ``seed``, or from empty tables. Later loads
    start from the latest commit. All state is persisted, so a new instance can resume after a
    failed run. ``tables`` selects which tables to maintain and defaults to all four.

    Each table tracks its loaded batches, and each row tracks the batches that wrote it. Batches can
    therefore arrive out of order and give the same result as loading them by date. An undated batch
    is treated as the latest so far. The first load deduplicates the seed's (post, tag) pairs; set
    ``keep_seed_repeats`` to skip that shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        seed: str | None = None,
        tables: Sequence[str] = schemas.STAGING_TABLES,
        id_type: DataType = schemas.NUMERIC_IDS,
        keep_seed_repeats: bool = False,
    ):
        self.spark = spark
        self.store = TableStore(spark, location)
        self.tables = tuple(tables)
        self.id_type = id_type
        self.seed = self._checked_seed(seed)
        self._keep_seed_repeats = keep_seed_repeats

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table as of the latest commit."""
        return self._as_of(self.store.latest(), name)

    def row_count(self, name: str, change: Transaction | None = None) -> int:
        """Return the row count at the latest commit or in ``change``. Only seeds need a scan."""
        snapshot = self.store.latest() if change is None else change
        return (
            snapshot.row_count(name)
            if name in snapshot
            else self._as_of(snapshot, name).count()
        )

    def pending_dates(self, records: DataFrame) -> list[date]:
        """Return the batch dates not yet loaded into every table, oldest first."""
        latest = self.store.latest()
        loaded = set.intersection(
            *(set(Ledger(name).dates(latest)) for name in self.tables)
        )
        return [day for day in delivery_dates(records) if day not in loaded]

    def last_day(self, snapshot: Snapshot) -> date | None:
        """Return the latest batch date loaded into any table as of ``snapshot``."""
        return max(
            (day for name in self.tables for day in Ledger(name).dates(snapshot)),
            default=None,
        )

    def dated(self, snapshot: Snapshot, name: str) -> DataFrame:
        """Return the table as of ``snapshot``, including its batch date audit columns."""
        stored = (
            snapshot.with_bookkeeping(name)
            if name in snapshot
            else self._as_of(snapshot, name)
        )
        missing = [
            column
            for column in merge.DATE_COLUMNS[name]
            if column not in stored.columns
        ]
        return stored.withColumns(dict.fromkeys(missing, lit(None).cast("date")))

    def merge(
        self,
        change: Transaction,
        records: DataFrame,
        tables: Iterable[str] | None = None,
        days: Sequence[date] | None = None,
        flattened: Mapping[str, DataFrame] | None = None,
        onto: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Merge ``records`` into the given tables concurrently, defaulting to all tables.

        Pass the records' ``days`` or ``flattened`` rows, if available, to avoid recomputing them.
        Pass ``onto`` to merge into only the :meth:`dated` rows that the records can affect. The
        caller must then add the remaining rows back if the table is rewritten.
        """
        days = delivery_dates(records) if days is None else days
        if latest_date := self.last_day(change.base):
            records = records.withColumn(
                "feed_date", coalesce("feed_date", lit(latest_date))
            )
        batch = Batch(records, flattened or {})

        def merge_table(name: str) -> None:
            stored = (
                onto[name] if onto and name in onto else self.dated(change.base, name)
            )
            self._merge_table(change, name, stored, batch, min(days, default=date.max))
            Ledger(name).record(change, days)

        change.notes.setdefault("seed", self.seed)
        run_concurrently(
            self.spark, merge_table, self.tables if tables is None else tables
        )

    def carry_over(self, change: Transaction, name: str, df: DataFrame) -> None:
        """Write stored rows that no batch affects, deduplicating them if a load would."""
        should_deduplicate = self.folds_repeats(change.base, name)
        change.replace(
            name, _sort_by_post_id(df.distinct()) if should_deduplicate else df
        )

    def folds_repeats(self, snapshot: Snapshot, name: str) -> bool:
        """Return whether the next load after ``snapshot`` deduplicates the stored table."""
        return name == schemas.POST_TAGS and not (
            name in snapshot or self._keep_seed_repeats
        )

    def merge_documents(self, change: Transaction, documents: DataFrame) -> None:
        """Merge JSON documents as one batch and quarantine rejected ones in ``refused_files``.

        Documents are parsed once into a scratch table, which is deleted before returning.
        """
        with Scratch(self.spark, "delivery") as scratch:
            parsed = parsing.parse_documents(documents, self.id_type)
            parsed, row_count = scratch.save_measured(parsed, count("*"))
            if not row_count:
                log.warning("the delivery holds no documents")
            run_actions_concurrently(
                self.spark,
                lambda: self.merge(change, parsing.accepted_records(parsed), days=[]),
                lambda: quarantine_documents(
                    change, parsing.rejected_documents(parsed)
                ),
            )

    def load(self, records: DataFrame, days: Sequence[date] | None = None) -> Snapshot:
        """Merge ``records`` in one commit, including any batches that are already loaded."""
        change = self.store.begin()
        self.merge(change, records, days=days)
        return change.commit()

    def catch_up(self, records: DataFrame) -> Snapshot:
        """Merge all pending batches, including late ones, in one commit. No-op if none exist."""
        if days := self.pending_dates(records):
            return self.load(records.filter(col("feed_date").isin(days)), days)
        return self.store.latest()

    def load_documents(self, documents: DataFrame) -> Snapshot:
        """Merge JSON documents as a single batch in one commit."""
        change = self.store.begin()
        self.merge_documents(change, documents)
        return change.commit()

    def _merge_table(
        self,
        change: Transaction,
        name: str,
        stored: DataFrame,
        batch: Batch,
        first_day: date,
    ) -> None:
        base = change.base
        if name == schemas.USERS:
            change.replace(name, merge.merged_users(stored, batch))
        elif name == schemas.POSTS:
            change.replace(name, merge.merged_posts(stored, batch))
        elif self.folds_repeats(base, name):
            change.replace(
                name, _sort_by_post_id(merge.merged_post_tags(stored, batch))
            )
        elif name == schemas.COMMENTS and any(
            day > first_day for day in Ledger(name).dates(base)
        ):
            log.warning(
                "the delivery of %s came after later ones and is backfilled", first_day
            )
            change.replace(name, merge.backfilled_comments(stored, batch, first_day))
        else:
            # Tags and comments are most of the data and are append-only, so avoid rewriting them.
            find_new = (
                merge.new_comments if name == schemas.COMMENTS else merge.new_post_tags
            )
            new_rows = _sort_by_post_id(find_new(stored, batch))
            if (
                name in change
                and change.with_bookkeeping(name).columns == stored.columns
            ):
                change.append(name, new_rows)
            else:
                change.replace(name, stored.unionByName(new_rows))

    def _as_of(self, snapshot: Snapshot | Transaction, name: str) -> DataFrame:
        if name in snapshot:
            return snapshot[name]
        if self.seed:
            return Tables(self.spark, self.seed, self.id_type)[name]
        return empty_dataframe(self.spark, schemas.table_schemas(self.id_type)[name])

    def _checked_seed(self, seed: str | None) -> str | None:
        seed = seed and Folder(self.spark, seed).location
        if not seed or seed == self.store.location:
            return None
        latest = self.store.latest()
        if (
            any(name in latest for name in self.tables)
            and latest.notes.get("seed") != seed
        ):
            raise SeedMismatchError(
                f"{self.store.location} holds tables that did not start from {seed}"
            )
        return seed


def load_files(
    spark: SparkSession,
    feed_path: str,
    seed: str | None,
    output: str | None,
    *,
    lines: bool = False,
    id_type: DataType = schemas.NUMERIC_IDS,
) -> Snapshot:
    """Merge the JSON batch at ``feed_path`` into the four tables at ``output`` in one commit.

    The first load starts from the tables at ``seed``, or from empty tables.
    """
    area = StagingArea(spark, output, seed=seed, id_type=id_type)
    return area.load_documents(read_documents(spark, feed_path, lines))


def quarantine_documents(change: Transaction, rejected: DataFrame) -> None:
    """Quarantine rejected documents with the commit number and log a warning if there are any."""
    audit_columns = {
        "file_id": col("file_id").cast("string"),
        "commit_no": lit(change.version),
    }
    if row_count := change.append(REJECTED_FILES, rejected.withColumns(audit_columns)):
        log.warning(
            "%d delivered files were refused and are kept in %s",
            row_count,
            REJECTED_FILES,
        )


def _sort_by_post_id(df: DataFrame) -> DataFrame:
    """Sort each partition by ``post_id`` to enable data skipping for selective lookups."""
    return df.sortWithinPartitions("post_id")
