"""Resumable backfills that load a long time range in chunks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadwright.frames import create_small_df
from loadwright.functions.rows import select_non_null_keys, resolve_column_names
from loadwright.operators.increments import filter_changed_since, with_load_timestamp
from loadwright.targets.base import LoadReport
from loadwright.targets.table import Table
from loadwright.targets.versions import Step

PROGRESS_SCHEMA = (
    "chunk_no int, chunk_from timestamp_ntz, rows_loaded bigint, rows_deleted bigint, "
    "target_rows bigint"
)


@dataclass(frozen=True)
class Backfill:
    """A chunked upsert of all rows changed at or after `starts[0]`.

    Chunk n runs from `starts[n - 1]` up to the next start, and the last chunk is open-ended. After
    each chunk, the target matches the result of upserting all chunks so far as one batch, and a
    row is appended to `progress`. That table must be dedicated to this backfill.
    """

    source: DataFrame
    target: Table
    progress: Table
    keys: Sequence[str]
    change_column: str
    starts: Sequence[datetime]
    clock: datetime

    def run(self, max_chunks: int | None = None) -> int:
        """Load pending chunks, up to `max_chunks` if given, and return the number loaded."""
        chunk_numbers = range(1, len(self.starts) + 1)
        progress_version = self.progress.version()
        pending_chunks = [
            chunk_no
            for chunk_no in chunk_numbers
            if not progress_version.includes(self._step(chunk_no))
        ]
        selected_chunks = pending_chunks[:max_chunks]
        for chunk_no in selected_chunks:
            report = self.target.published(self._step(chunk_no)) or self._load(chunk_no)
            metrics = (report.rows_loaded, report.rows_deleted, self.target.count())
            row = (chunk_no, self.starts[chunk_no - 1], *metrics)
            self.progress.append(
                create_small_df(self.target.spark, [row], PROGRESS_SCHEMA),
                self._step(chunk_no),
            )
        if selected_chunks == pending_chunks:
            for chunk_no in chunk_numbers:
                self.target.staging.release(self._step(chunk_no))
        return len(selected_chunks)

    def _step(self, chunk_no: int) -> Step:
        return Step(f"backfill {self.progress.path}", chunk_no)

    def _staged(self, chunk_no: int) -> DataFrame:
        """Return a chunk's staged rows, reading the source only once, even across restarts."""
        step = self._step(chunk_no)
        if (staged_df := self.target.staging.kept(step)) is not None:
            return staged_df
        start, end = [*self.starts, None][chunk_no - 1 : chunk_no + 1]
        chunk_df = filter_changed_since(self.source, self.change_column, start, end)
        return self.target.staging.keep(step, with_load_timestamp(chunk_df, self.clock))

    def _load(self, chunk_no: int) -> LoadReport:
        chunk_df = self._staged(chunk_no)
        step = self._step(chunk_no)
        self.target.arrange(self.keys)
        keys_df = select_non_null_keys(
            chunk_df, resolve_column_names(chunk_df, self.keys)
        ).distinct()
        # Target rows with an earlier chunk's key came from this backfill and must be kept. Loaded
        # keys use the same layout as a target, so each chunk reads only overlapping key ranges.
        loaded_keys = Table(self.target.spark, f"{self.progress.path}/keys")
        loaded_keys.arrange(self.keys)
        loaded_keys.append(keys_df.withColumn("_chunk_no", lit(chunk_no)), step)
        if chunk_no > 1:
            matches = loaded_keys.find(keys_df)
            earlier_keys_df = loaded_keys.read(matches.base, matches.parts).where(
                col("_chunk_no") < chunk_no
            )
            keys_df = keys_df.join(earlier_keys_df, keys_df.columns, "left_anti")
        return self.target.replace_keys(keys_df, chunk_df, step)
