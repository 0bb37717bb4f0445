"""Stage batches before they are committed so the source is read only once."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.files import FileSystem
from loadwright.frames import MaterializedFrame, store
from loadwright.targets.versions import Step

# Paths this process created and may therefore delete, keyed by step directory.
_made_here: dict[str, list[str]] = {}


class StagingArea:
    """A target's staging directory. Each load is isolated in its own subdirectory."""

    def __init__(self, spark: SparkSession, files: FileSystem, folder: str):
        self._spark = spark
        self._files = files
        self.folder = folder

    @contextmanager
    def temporary(
        self, rows: DataFrame, **metrics: Column
    ) -> Iterator[MaterializedFrame]:
        """Stage `rows` for the duration of a `with` block."""
        temp_dir = f"{self.folder}/{uuid.uuid4().hex}"
        try:
            yield store(rows, temp_dir, **metrics)
        finally:
            self._files.remove(temp_dir)

    def keep(self, step: Step, rows: DataFrame) -> DataFrame:
        """Stage `rows` durably so they can be recovered if `step` restarts."""
        step_dir = self._folder_of(step)
        attempt_id = uuid.uuid4().hex
        created_path = (
            f"{step_dir}/{attempt_id}" if self._files.exists(step_dir) else step_dir
        )
        _made_here.setdefault(step_dir, []).append(created_path)
        staged = store(rows, f"{step_dir}/{attempt_id}")
        manifest = {"attempt": attempt_id, "schema": rows.schema.jsonValue()}
        self._files.write_text(self._note_of(step), json.dumps(manifest))
        return staged.rows

    def kept(self, step: Step) -> DataFrame | None:
        """Return the batch staged for `step`, or None if it is missing, incomplete or released."""
        manifest = self._read_note(step)
        if manifest is None or self._files.exists(self._receipt_of(step, manifest)):
            return None
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(f"{self._folder_of(step)}/{manifest['attempt']}")

    def release(self, step: Step) -> None:
        """Release the data staged for `step` once it has been committed.

        Only paths created by this process are deleted. A batch from an earlier process is left in
        place, with an `<attempt_id>.released` marker file written next to it.
        """
        for path in _made_here.pop(self._folder_of(step), []):
            self._files.remove(path)
        if manifest := self._read_note(step):
            self._files.write_text(self._receipt_of(step, manifest), "")

    def _read_note(self, step: Step) -> dict | None:
        if not self._files.exists(self._note_of(step)):
            return None
        try:
            return json.loads(self._files.read_text(self._note_of(step)))
        except json.JSONDecodeError:
            return None

    def _receipt_of(self, step: Step, manifest: dict) -> str:
        return f"{self._folder_of(step)}/{manifest['attempt']}.released"

    def _folder_of(self, step: Step) -> str:
        writer_hash = hashlib.sha256(step.writer.encode()).hexdigest()[:16]
        return f"{self.folder}/step-{writer_hash}-{step.number}"

    def _note_of(self, step: Step) -> str:
        return f"{self._folder_of(step)}/staged.json"
