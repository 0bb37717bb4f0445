"""Distributed directory listing on the executors.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, and collect
the whole listing on the driver, so they cannot inventory a large file share.
"""

import os
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from loadwright.files import for_tasks
from loadwright.frames import create_small_df, union_all
from loadwright.functions.text import file_name
from loadwright.scratch import materialize
from loadwright.session import get_task_count

MAX_FOLDERS_PER_VISIT = 100

_LISTING_SCHEMA = (
    "path string, length bigint, modification_time timestamp_ntz, is_pending boolean"
)

Batches = Iterator[pa.RecordBatch]


def _make_folder_lister(
    filesystem: arrow_fs.FileSystem,
) -> Callable[[str, bool], Iterator[arrow_fs.FileInfo]]:
    """Return an executor-side function that yields the entries of a directory.

    A missing directory raises only if `must_exist` is set. Locally mounted directories are
    streamed, so they can be of any size. Other filesystems return each listing as a single list.
    """

    def list_entries(folder: str, must_exist: bool) -> Iterator[arrow_fs.FileInfo]:
        try:
            if isinstance(filesystem, arrow_fs.LocalFileSystem):
                with os.scandir(folder) as entries:
                    yield from (
                        filesystem.get_file_info(entry.path) for entry in entries
                    )
            else:
                yield from filesystem.get_file_info(arrow_fs.FileSelector(folder))
        except FileNotFoundError:
            if must_exist:
                raise

    return list_entries


def _make_listing_task(
    filesystem: arrow_fs.FileSystem,
    root: str,
    pattern: str,
    recursive: bool,
    max_folders: int,
) -> Callable[[Batches], Batches]:
    """Return a `mapInArrow` function that lists up to `max_folders` directories per input path.

    The function yields the matching files, plus any directories over the limit marked as pending.
    """
    prefix = root.rstrip("/") + "/"
    list_entries = _make_folder_lister(filesystem)
    arrow_schema = pa.schema(
        {
            "path": pa.string(),
            "length": pa.int64(),
            "modification_time": pa.timestamp("us"),
            "is_pending": pa.bool_(),
        }
    )

    def walk(start_path: str) -> Iterator[tuple]:
        queue = [start_path]
        for index, folder in enumerate(queue):
            if index >= max_folders:
                yield folder, None, None, True
                continue
            # A subdirectory may be deleted during the listing; only the root must exist.
            for entry in list_entries(prefix + folder, folder == ""):
                path = f"{folder}/{entry.base_name}" if folder else entry.base_name
                if entry.is_file and fnmatchcase(entry.base_name, pattern):
                    yield path, entry.size, entry.mtime_ns // 1000, False
                elif recursive and entry.type == arrow_fs.FileType.Directory:
                    queue.append(path)

    def list_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start_path in batch["path"].to_pylist():
                entries = walk(start_path)
                while chunk := list(islice(entries, 10_000)):
                    yield pa.record_batch(
                        [list(values) for values in zip(*chunk)], schema=arrow_schema
                    )

    return list_partition


def list_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    recursive: bool = True,
    folders_per_visit: int = MAX_FOLDERS_PER_VISIT,
) -> DataFrame:
    """List the files under `root` whose names match the case-sensitive glob `pattern`.

    The result has `path` (relative to `root`), `file_name`, `length` and `modification_time` (UTC).
    No files are opened. Unvisited directories are repartitioned for the next pass, so even a
    subtree that holds most of the files is spread across all executors.
    """
    list_partition = _make_listing_task(
        *for_tasks(spark, root), pattern, recursive, folders_per_visit
    )
    pending = create_small_df(spark, [("",)], "path string")
    pass_results = []
    while True:
        listing = materialize(
            pending.mapInArrow(list_partition, _LISTING_SCHEMA),
            pending=count_if("is_pending"),
        )
        pass_results.append(listing.rows.where(~col("is_pending")))
        if not listing.metrics["pending"]:
            break
        n_partitions = min(listing.metrics["pending"], get_task_count(spark))
        pending = (
            listing.rows.where("is_pending")
            .select("path")
            .repartition(n_partitions, "path")
        )
    return union_all(*pass_results).select(
        "path", file_name(col("path")).alias("file_name"), "length", "modification_time"
    )
