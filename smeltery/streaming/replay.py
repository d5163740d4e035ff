"""Replay stored rows through a streaming job for testing or comparison with batch results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.session import get_shuffle_partitions
from smeltery.sources.files import restore_csv_files
from smeltery.sources.scratch import create_scratch_folder
from smeltery.sources.storage import Storage, literal_path
from smeltery.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3
# Each state store partition writes a few files per batch, so small replays use fewer partitions.
MIN_ROWS_PER_PARTITION = 10_000


class ReplaySource:
    """A file source that splits rows into out-of-order batches and moves each to ``inbox`` in turn."""

    def __init__(self, rows: DataFrame, together: str):
        """Stage the batches, keeping rows with the same value in column ``together`` in one batch."""
        folder = create_scratch_folder(rows.sparkSession, "feed")
        self.inbox = f"{folder}/inbox"
        self._waiting = f"{folder}/waiting"
        self.rows = rows
        self._storage = Storage(rows.sparkSession, folder)
        self._storage.make_folder(self.inbox)
        self._write(
            rows.withColumn(
                "delivery", F.pmod(F.xxhash64(together), F.lit(NUM_REPLAY_BATCHES))
            )
        )

    def stream(self) -> DataFrame:
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema)
        return reader.parquet(literal_path(self.inbox), recursiveFileLookup=True)

    def deliver(self, batch_id: int) -> None:
        staging_path = f"{self._waiting}/delivery={batch_id}"
        if self._storage.exists(staging_path):
            self._storage.move(staging_path, f"{self.inbox}/{batch_id}")

    def _write(self, batched_df: DataFrame) -> None:
        batched_df.write.partitionBy("delivery").parquet(self._waiting)


class CsvReplaySource(ReplaySource):
    """A replay source that reconstructs the original CSV files from archived lines."""

    def __init__(self, lines_df: DataFrame):
        super().__init__(lines_df, together="file_path")

    def _write(self, batched_df: DataFrame) -> None:
        restore_csv_files(batched_df, self._waiting, "delivery")


def replay_feeds(job: StreamJob, *sources: ReplaySource) -> DataFrame:
    """Replay all batches, restarting the job from its checkpoint between them, and return its result."""
    spark = job.stream.sparkSession
    checkpoint_dir = create_scratch_folder(spark, "checkpoint")
    target_partitions = (
        1 + sum(source.rows.count() for source in sources) // MIN_ROWS_PER_PARTITION
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))
    for batch_id in range(NUM_REPLAY_BATCHES):
        for source in sources:
            source.deliver(batch_id)
        job.catch_up(checkpoint_dir, num_partitions)
    return job.result()
