"""Exactly-once micro-batch processing with `foreachBatch`."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwright.files import FileSystem
from loadwright.targets.versions import Step


@dataclass(frozen=True)
class Checkpoint:
    """Checkpoint location and trigger settings for a streaming load.

    `trigger` holds the keyword arguments for `DataStreamWriter.trigger`.
    """

    folder: str
    trigger: dict[str, Any] = field(
        default_factory=lambda: {"processingTime": "0 seconds"}
    )

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Step], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start `stream`, calling `process_batch` with each micro-batch and its `Step`."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID survives restarts. A new checkpoint gets a new ID and restarts at batch 0.
            metadata = FileSystem(batch.sparkSession, self.folder).read_text(
                f"{self.folder}/metadata"
            )
            process_batch(batch, Step(f"stream {json.loads(metadata)['id']}", batch_id))

        return (
            stream.writeStream.foreachBatch(on_batch)
            .outputMode(mode)
            .option("checkpointLocation", self.folder)
            .trigger(**self.trigger)
            .start()
        )
