"""A merge-on-read table that supports upserts by key, writing only the changed rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank

from feedmart.operators.frames import empty_dataframe
from feedmart.operators.keyed import sum_per_key
from feedmart.operators.prefilter import prefilter_stored_rows
from feedmart.sources.store import Snapshot, Transaction

# A point lookup reads one data page and one dictionary page per column, so keep both small.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "500",
    "parquet.dictionary.page.size": "16384",
}


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends revisions with their commit number and reads the latest per key.

    If ``looked_up`` is true, each write is sorted by the first key, which must be non-null, so a
    batch lookup reads only the pages near its keys. Compaction removes superseded rows once
    ``max_revisions`` appends have accumulated and the table has doubled in size, so it costs no
    more than the appends themselves.
    """

    name: str
    keys: tuple[str, ...]
    max_revisions: int = 16
    looked_up: bool = True

    def revise(self, change: Transaction, df: DataFrame) -> None:
        """Upsert ``df``, superseding all existing rows with the same keys."""
        df = df.withColumn("commit_no", lit(change.version))
        base = change.base
        row_count_key = f"compact_rows_of_{self.name}"
        output_df = df.orderBy(self.keys[0]) if self.looked_up else df
        if self.name not in base:
            change.notes[row_count_key] = change.replace(
                self.name, output_df, **_SMALL_PAGE_OPTIONS
            )
            return
        has_doubled = base.row_count(self.name) >= 2 * base.notes.get(row_count_key, 0)
        if has_doubled and len(base.folders(self.name)) >= self.max_revisions:
            compacted = self._latest(base[self.name].unionByName(df)).orderBy(
                self.keys[0]
            )
            change.notes[row_count_key] = change.replace(
                self.name, compacted, **_SMALL_PAGE_OPTIONS
            )
        else:
            change.append(self.name, output_df, **_SMALL_PAGE_OPTIONS)

    def read(self, snapshot: Snapshot, lasting: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by the ``lasting`` predicate.

        The filter runs before the merge, so once true for a key it must hold in later revisions.
        """
        df = (
            snapshot[self.name]
            if lasting is None
            else snapshot[self.name].filter(lasting)
        )
        return self._latest(df).drop("commit_no")

    def read_near(self, snapshot: Snapshot, batch: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching ``batch`` on the key columns it contains.

        Each returned key includes all of its rows, so upserting the extra keys leaves them
        unchanged. Before the first write, returns an empty DataFrame with the schema of ``batch``.
        """
        if self.name not in snapshot:
            return empty_dataframe(batch.sparkSession, batch.schema)
        keys = [key for key in self.keys if key in batch.columns]
        return self._latest(
            prefilter_stored_rows(snapshot[self.name], batch, keys)
        ).drop("commit_no")

    def add(self, change: Transaction, deltas: DataFrame) -> None:
        """Increment the per-key totals. ``deltas`` must match the table schema and is read twice."""
        combined = deltas.unionByName(self.read_near(change.base, deltas))
        self.revise(change, sum_per_key(combined, *self.keys))

    def _latest(self, df: DataFrame) -> DataFrame:
        revision_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit_no"))
        )
        return (
            df.withColumn("_age", revision_rank).filter(col("_age") == 1).drop("_age")
        )
