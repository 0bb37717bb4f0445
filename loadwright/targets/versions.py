"""The transaction log that tracks which directories make up a Parquet table.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Loads therefore
write new files alongside the old ones, then commit by adding one small numbered log entry.
"""

import json
import random
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql.types import StructType

from loadwright.files import FileSystem
from loadwright.targets.layout import Layout

T = TypeVar("T")

MAX_ATTEMPTS = 20


class ConflictError(RuntimeError):
    """A concurrent load modified the table after this load read it."""


@dataclass(frozen=True)
class Step:
    """An idempotency key for one load in a sequence, so rerunning it after a restart is a no-op.

    A table tracks each writer's highest step number, so a writer's numbers must increase.
    """

    writer: str
    number: int

    @classmethod
    def at(cls, writer: str, timestamp: datetime) -> "Step":
        """Create a step for a writer that numbers its loads by timestamp."""
        return cls(writer, (timestamp - datetime.min) // timedelta(microseconds=1))


@dataclass(frozen=True)
class Version:
    """A table snapshot after one load. Version 0 means the table does not exist yet.

    Each entry in `parts` is a directory that a load wrote for one range. `progress` holds each
    writer's highest committed step.
    """

    number: int = 0
    schema_json: dict | None = None
    layout_json: dict = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    n_rows: int = 0
    progress: dict[str, int] = field(default_factory=dict)
    writer: str | None = None
    step: int | None = None
    rows_loaded: int = 0
    rows_deleted: int = 0
    token: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def schema(self) -> StructType | None:
        return (
            None if self.schema_json is None else StructType.fromJson(self.schema_json)
        )

    @property
    def layout(self) -> Layout:
        return Layout(**self.layout_json)

    def dtypes(self, columns: Collection[str]) -> list[tuple[str, str]]:
        """Return (name, type) pairs for the `columns` that exist in the schema."""
        fields = [column for column in self.schema or [] if column.name in columns]
        return [(column.name, column.dataType.simpleString()) for column in fields]

    def shaped(self, schema: StructType, layout: Layout) -> "Version":
        return replace(
            self, schema_json=schema.toNullable().jsonValue(), layout_json=vars(layout)
        )

    def swapped(
        self, old_parts: Collection[str], new_parts: Collection[str]
    ) -> "Version":
        return replace(
            self, parts=sorted(set(self.parts).difference(old_parts).union(new_parts))
        )

    def includes(self, step: Step | None) -> bool:
        return step is not None and step.number <= self.progress.get(
            step.writer, step.number - 1
        )


class VersionLog:
    """The numbered versions of one table, each stored as `<folder>/<number>/version.json`."""

    def __init__(self, files: FileSystem, folder: str):
        self._files = files
        self.folder = folder

    def get(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(**json.loads(self._files.read_text(self._record(number))))

    def latest(self) -> Version:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while self._exists(high):
            low, high = high, high * 2
        candidates = range(low + 1, high)
        return self.get(
            low + bisect_left(candidates, True, key=lambda n: not self._exists(n))
        )

    def add(self, version: Version) -> None:
        """Commit `version` under its number, or raise `ConflictError` if that number exists.

        A rename never replaces a non-empty directory, so when two loads race for the same number,
        exactly one reads back its own token.
        """
        temp_dir = f"{self.folder}/_{version.token}"
        version_dir = f"{self.folder}/{version.number}"
        self._files.write_text(f"{temp_dir}/version.json", json.dumps(asdict(version)))
        self._files.rename(temp_dir, version_dir)
        if self.get(version.number).token != version.token:
            self._files.remove(temp_dir)
            self._files.remove(f"{version_dir}/_{version.token}")
            raise ConflictError(f"{version_dir} was written by another load")

    def _record(self, number: int) -> str:
        return f"{self.folder}/{number}/version.json"

    def _exists(self, number: int) -> bool:
        return self._files.exists(self._record(number))


def retry_on_conflict(operation: Callable[[], T]) -> T:
    """Run a read-modify-write `operation`, retrying on conflict with jittered backoff."""
    for attempt in range(1, MAX_ATTEMPTS):
        try:
            return operation()
        except ConflictError:
            time.sleep(random.uniform(0, 0.05 * attempt))
    return operation()
