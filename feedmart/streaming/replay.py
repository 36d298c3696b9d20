"""Replay stored tables through a streaming job to test it on historical data before deployment."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from feedmart.sources.folders import Folder
from feedmart.sources.scratch import Scratch
from feedmart.sources.store import TableStore
from feedmart.streaming.job import StreamJob, read_file_stream


class Replay(Scratch):
    """Replays all rows of the given tables, unchanged, as partitioned files arriving in batches."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "replay")
        self._routes: list[tuple[Folder, Folder]] = []

    def stream(self, df: DataFrame, partition_key: Column | None = None) -> DataFrame:
        """Stream ``df`` in ``partition_key`` order, or split by row hash, ignoring event time."""
        pending, inbox = (Folder(self.spark, self / uuid4().hex) for _ in range(2))
        if partition_key is None:
            partition_key = xxhash64(*df.columns) >= 0
        df.withColumn("instalment", partition_key).write.parquet(
            pending.location, partitionBy="instalment"
        )
        self._routes.append((pending, inbox))
        return read_file_stream(self.spark, inbox.create().location, df.schema)

    def run(self, job: StreamJob, store: TableStore | None = None) -> DataFrame:
        """Run the job on the first half of the partitions, then restart it for the rest."""
        store = store or TableStore(self.spark)
        self._deliver(share=0.5)
        job.start(store).awaitTermination()
        self._deliver(share=1)
        return job.catch_up(store)

    def _deliver(self, share: float) -> None:
        for pending, inbox in self._routes:
            partitions = [
                name for name in pending.names() if name.startswith("instalment=")
            ]
            for name in partitions[: int(share * len(partitions))]:
                inbox.move_in(pending / name, name)
