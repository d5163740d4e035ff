"""Shared streaming utilities: deduplication and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.columns import quoted
from smeltery.session import applied
from smeltery.sources.scratch import staged
from smeltery.sources.table import ProgressMarkers, Table

STREAM_DEFAULTS = {
    # Let a restarted query reuse previously generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # State is never evicted, so store it on the executors' disks instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences have the same batch
    timestamp, which Spark checkpoints and reuses when it replays a batch.
    """
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(
        *map(quoted, stream_df.columns)
    )
    return (
        grouped.agg(F.expr("min(_batch) = max(_batch) AS _new"))
        .where("_new")
        .drop("_new")
    )


@dataclass(frozen=True)
class MicroBatch:
    """A materialized micro-batch whose rows can be read multiple times."""

    rows: DataFrame
    number: int

    def once(self, table: Table, write: Callable[[ProgressMarkers], object]) -> None:
        """Call ``write`` unless this batch is already committed to the table.

        ``write`` must commit the progress markers it receives.
        """
        if self.number > table.mark("stream_batch", -1):
            write({"stream_batch": self.number})


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: an input stream, a micro-batch handler and a reader for the output table.

    The checkpoint folder and the job's output tables must be kept or reset together.
    """

    stream: DataFrame
    handle: Callable[[MicroBatch], object]
    result: Callable[[], DataFrame]

    def start(
        self, checkpoint: str, num_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``num_partitions`` sets the number of state partitions, which is fixed on the first start.
        It defaults to ``spark.sql.shuffle.partitions``.
        """
        spark = self.stream.sparkSession
        settings = {
            name: spark.conf.get(name, value) for name, value in STREAM_DEFAULTS.items()
        }
        if num_partitions:
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._on_batch
        )
        writer = writer.trigger(**trigger) if trigger else writer
        # A streaming query keeps the settings that it starts with.
        with applied(spark, settings):
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, checkpoint: str, num_partitions: int | None = None) -> None:
        """Process all data that has arrived since the checkpoint, then stop."""
        self.start(checkpoint, num_partitions, availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run only once. Read it back through the main
        # session, because adaptive query execution is disabled in the streaming session.
        with staged(batch_df, reader=self.stream.sparkSession) as staged_df:
            self.handle(MicroBatch(staged_df, batch_id))
