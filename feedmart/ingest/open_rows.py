"""Load several batches sequentially without a full table scan for each one.

A load only affects the posts it references, along with their tags and comments. The tables are
split once into active rows, which a pending batch may affect, and inactive rows. Each batch is
then merged into the active rows from the previous commit, and all commits share the data files of
the inactive rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedmart.ingest.staging import StagingArea
from feedmart.operators.prefilter import split_possible_matches
from feedmart.schemas import POSTS, USERS
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Transaction


@dataclass(frozen=True)
class _TableSplit:
    """The ``folders`` of a table that later loads can skip.

    Until the inactive rows are written to separate files, these folders or the seed contain both
    the active rows (``near``) and the inactive rows (``far``).
    """

    folders: set[str]
    near: DataFrame | None = None
    far: DataFrame | None = None


class ActiveRows:
    """The post, tag and comment rows that may match the pending ``post_ids``, by table name.

    There must be no other writers to the staging area until the pending batches are loaded.
    """

    def __init__(self, area: StagingArea, post_ids: DataFrame, scratch: Scratch):
        self._area = area
        self._post_ids = post_ids
        self._scratch = scratch
        self._open: dict[str, DataFrame] = {}
        self._splits: dict[str, _TableSplit] = {}
        # This transaction is never committed; its files are published by commits that include them.
        # Until the first merge, the tables it holds are complete.
        self.settled = area.store.begin()
        base = self.settled.base
        stored = {name: area.dated(base, name) for name in area.tables if name != USERS}
        for name, df in stored.items():
            is_append_only = name != POSTS and not area.folds_repeats(base, name)
            if is_append_only and name not in base:
                area.carry_over(self.settled, name, df)
        self._split(self.settled, stored)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open[name]

    def merge(
        self,
        change: Transaction,
        records: DataFrame,
        days: Sequence[date],
        flattened: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Run :meth:`StagingArea.merge` on active rows. Commit ``change`` before the next call."""
        for name in self._open:
            if name in self.settled and name not in change:
                change.include(name, self.settled)
        previous_folders = {name: _table_folders(change, name) for name in self._open}
        self._area.merge(
            change, records, days=days, flattened=flattened, onto=self._open
        )
        for name, folders in previous_folders.items():
            if folders.isdisjoint(change.folders(name)):
                self._add_settled_rows(change, name)
            self._find_open_rows(change, name)

    def _split(self, change: Transaction, tables: dict[str, DataFrame]) -> None:
        parts = {
            name: split_possible_matches(df, self._post_ids, ["post_id"])
            for name, df in tables.items()
        }
        # With too many posts to prefilter, all rows are active and materializing saves nothing.
        filtered = {
            name: active
            for name, (active, _) in parts.items()
            if active is not tables[name]
        }
        self._open |= tables | _materialize_tables(filtered, self._scratch)
        for name, (_, inactive) in parts.items():
            self._splits[name] = _TableSplit(
                _table_folders(change, name), self._open[name], inactive
            )

    def _add_settled_rows(self, change: Transaction, name: str) -> None:
        """Add the inactive rows back to a rewritten table, writing them only the first time."""
        if (unwritten := self._splits[name].far) is not None:
            self._area.carry_over(self.settled, name, unwritten)
            self._splits[name] = _TableSplit(_table_folders(self.settled, name))
        change.include(name, self.settled)

    def _find_open_rows(self, change: Transaction, name: str) -> None:
        split = self._splits[name]
        folders = _table_folders(change, name)
        if split.folders <= folders:
            written = change.rows_in(name, folders - split.folders)
            self._open[name] = (
                written if split.near is None else split.near.unionByName(written)
            )
        else:
            # Compaction of small folders has mixed inactive and active rows, so split again.
            self._split(change, {name: change.with_bookkeeping(name)})


def _table_folders(change: Transaction, name: str) -> set[str]:
    return set(change.folders(name)) if name in change else set()


def _materialize_tables(
    tables: dict[str, DataFrame], scratch: Scratch
) -> dict[str, DataFrame]:
    """Materialize the tables in one job so that their shared prefilter is built only once."""
    if not tables:
        return {}
    labelled = (df.withColumn("table_name", lit(name)) for name, df in tables.items())
    materialized = scratch.save(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
    )
    return {
        name: materialized.filter(col("table_name") == name).select(df.columns)
        for name, df in tables.items()
    }
