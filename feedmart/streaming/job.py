"""Run streaming queries with a table store as the sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmart.operators.frames import empty_dataframe
from feedmart.session import unless_configured
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import Snapshot, TableStore, Transaction

# Without a watermark Spark never evicts window state, so keep it off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream Parquet or JSON Lines files from ``folder`` and its subfolders.

    Files are read regardless of age, and an unreadable file fails the stream. ``options`` are
    passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit the micro-batch size.
    """
    defaults = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        "mode": "FAILFAST",
    }
    return spark.readStream.load(folder, file_format, schema, **defaults | options)


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``rows`` with callbacks to ``write`` each micro-batch and ``read`` the result.

    The checkpoint is kept inside the store so the two stay in sync. A batch that Spark replays
    after a crash is detected by its committed batch ID and skipped. Unless ``write`` reads its
    batch only once, the batch is first materialized in scratch space.
    """

    name: str
    rows: DataFrame
    write: Callable[[Transaction, DataFrame, Scratch], object]
    read: Callable[[Snapshot], DataFrame]
    rereads_batch: bool = True

    def start(self, store: TableStore, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            change = store.begin()
            if batch_id > change.notes.get(self._last_batch, -1):
                self._commit(change, batch, batch_id, store.spark)
            else:
                # Spark only updates its state store if the batch is evaluated.
                batch.write.save(format="noop", mode="overwrite")

        trigger = {"processingTime": every} if every else {"availableNow": True}
        with unless_configured(self.rows.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return (
                self.rows.writeStream.outputMode("update")
                .option(
                    "checkpointLocation", f"{store.location}/_checkpoints/{self.name}"
                )
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def catch_up(self, store: TableStore) -> DataFrame:
        """Process the files added since the last run, stop, and return the current result."""
        self.start(store).awaitTermination()
        change = store.begin()
        if self._last_batch in change.notes:
            return self.read(change.base)
        empty_batch = empty_dataframe(store.spark, self.rows.schema)
        return self.read(self._commit(change, empty_batch, -1, store.spark))

    @property
    def _last_batch(self) -> str:
        return f"last_batch_of_{self.name}"

    def _commit(
        self, change: Transaction, batch: DataFrame, batch_id: int, spark: SparkSession
    ) -> Snapshot:
        with Scratch(spark, "batch") as scratch:
            self.write(
                change, scratch.save(batch) if self.rereads_batch else batch, scratch
            )
        return change.commit(**{self._last_batch: batch_id})
