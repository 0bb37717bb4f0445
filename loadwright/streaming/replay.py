"""Replay stored tables as streams to seed a streaming load or test restart recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from loadwright.files import FileSystem
from loadwright.scratch import new_scratch_path

NUM_MICRO_BATCHES = 3


class ReplayStream:
    """A file stream that replays `rows` in several micro-batches.

    Adjacent rows go to different batches, so record versions and duplicates arrive out of order.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark, "replay")
        self._files = FileSystem(spark, self._folder)
        batch_id = pmod(monotonically_increasing_id(), lit(NUM_MICRO_BATCHES))
        rows.withColumn("delivery", batch_id).write.parquet(
            f"{self._folder}/waiting", partitionBy="delivery"
        )
        self._files.make_folder(f"{self._folder}/landed")
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(f"{self._folder}/landed")

    def deliver(self, batch_id: int) -> None:
        """Move one micro-batch's files into the stream's source directory."""
        pending_dir = f"{self._folder}/waiting/delivery={batch_id}"
        if self._files.exists(pending_dir):
            if not self._files.rename(pending_dir, f"{self._folder}/landed/{batch_id}"):
                raise OSError(f"could not move {pending_dir}")


def run_replays(
    replays: Sequence[ReplayStream], start_query: Callable[[], StreamingQuery]
) -> None:
    """Process `replays` one micro-batch at a time, stopping and restarting the query once midway.

    `start_query` must use the same checkpoint on every call.
    """
    restart_batch_id = (NUM_MICRO_BATCHES + 1) // 2
    for batch_ids in (
        range(restart_batch_id),
        range(restart_batch_id, NUM_MICRO_BATCHES),
    ):
        query = None
        try:
            for batch_id in batch_ids:
                for replay in replays:
                    replay.deliver(batch_id)
                query = query or start_query()
                query.processAllAvailable()
        finally:
            if query:
                query.stop()
