"""Write and copy plain files in parallel on the executors."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.files import for_tasks
from loadwright.scratch import materialize
from loadwright.session import get_task_count

_COPY_BUFFER_BYTES = 1 << 20


def make_file_writer(
    spark: SparkSession, root: str
) -> Callable[[str, Iterable[bytes]], int]:
    """Build an executor-side function that writes chunks to a file and returns its size.

    Each file is written to a temporary path and then renamed, so readers never see partial output
    and task retries are idempotent. Paths are relative to `root`; escaping it raises `ValueError`.
    """
    fs, root_dir = for_tasks(spark, root)
    created_dirs = set()

    def write_file(path: str, chunks: Iterable[bytes]) -> int:
        if {"", ".", ".."} & set(path.replace("\\", "/").split("/")):
            raise ValueError(f"{path!r} is not a path below the output folder")
        destination = f"{root_dir}/{path}"
        parent = destination.rpartition("/")[0]
        if parent not in created_dirs:
            fs.create_dir(parent)
            created_dirs.add(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
        try:
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                stream.writelines(chunks)
            fs.move(temp_path, destination)
        except Exception:
            with suppress(OSError):
                fs.delete_file(temp_path)
            raise
        return fs.get_file_info(destination).size

    return write_file


def stream_each_group(
    df: DataFrame,
    process_group: Callable[[object, Iterator], object],
    result_ddl: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Call `process_group` with each key (first column) and an iterator of its values (last column).

    Values are sorted by the columns in between. Groups are never collected, so they can be any
    size. Returns the key column and the callback's result in the column defined by `result_ddl`.
    """
    key_col, *sort_cols, value_col = df.columns
    schema = StructType(
        [df.schema[key_col], *StructType.fromDDL(result_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key_col].to_pylist(), batch[value_col])
        )
        results = (
            (key, process_group(key, (value.as_py() for _, value in group)))
            for key, group in groupby(rows, itemgetter(0))
        )
        while output_rows := list(islice(results, 10_000)):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    # Set the partition count explicitly: cost scales with group count, but Spark sizes by bytes.
    partitioned_df = df.repartition(
        num_partitions or get_task_count(df.sparkSession), key_col
    )
    return partitioned_df.sortWithinPartitions(key_col, *sort_cols).mapInArrow(
        process_partition, schema
    )


def write_files(files_df: DataFrame, root: str, order: Sequence[str] = ()) -> DataFrame:
    """Write each row's `content` to its relative `path` under `root`, encoding strings as UTF-8.

    Rows with the same path are streamed into one file, sorted by `order`. Returns `path` and
    `file_bytes`, the size reported by the file system.
    """
    chunks_df = files_df.select("path", *order, col("content").cast("binary"))
    write_file = make_file_writer(files_df.sparkSession, root)
    return materialize(
        stream_each_group(chunks_df, write_file, "file_bytes bigint")
    ).rows


def copy_files(files_df: DataFrame, source_root: str, root: str) -> DataFrame:
    """Copy each row's `source` file under `source_root` to its unique `path` under `root`.

    Files are streamed, so they can be any size. Returns `path` and `file_bytes`.
    """
    fs, source_dir = for_tasks(files_df.sparkSession, source_root)
    write_file = make_file_writer(files_df.sparkSession, root)

    def copy_file(path: str, sources: Iterator[str]) -> int:
        source = next(sources)
        if ".." in source.replace("\\", "/").split("/"):
            raise ValueError(f"{source!r} is not a path below the source folder")
        with fs.open_input_stream(f"{source_dir}/{source}", compression=None) as stream:
            return write_file(path, iter(partial(stream.read, _COPY_BUFFER_BYTES), b""))

    copied_df = stream_each_group(
        files_df.select("path", "source"), copy_file, "file_bytes bigint"
    )
    return materialize(copied_df).rows
