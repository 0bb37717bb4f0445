"""Running Python over texts and over groups of rows, in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
_OUTPUTS_PER_BATCH = 2048

# The values of some result rows: one list or array for each column.
Columns = Sequence[Sequence]


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most BLOCK_BYTES of text, besides their last text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        blocks = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
        _, starts, lengths = np.unique(blocks, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a task that yields plain columns. Small outputs are sent together."""
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for values in task(batches):
            held.append(pa.record_batch(list(values), schema=layout))
            size += held[-1].get_total_buffer_size()
            if size >= BLOCK_BYTES or len(held) == _OUTPUTS_PER_BATCH:
                yield pa.concat_batches(held)
                held, size = [], 0
        if held:
            yield pa.concat_batches(held)

    return rows.mapInArrow(run, fields)


def map_texts(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Give `task` each partition's rows in blocks of a few megabytes of whole `text` values.

    Bytes that are not UTF-8 arrive as the replacement character.
    """
    valid = rows.withColumn("text", make_valid_utf8("text"))
    return map_batches(valid, lambda batches: task(_split_into_blocks(batches)), schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the batches, converted a few megabytes at a time."""
    for batch in batches:
        step = max(1, batch.num_rows * BLOCK_BYTES // max(batch.nbytes, BLOCK_BYTES))
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pylist()


def map_groups(
    rows: DataFrame,
    by: Sequence[str],
    task: Callable[[Iterator[dict]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
    n_groups: int | None = None,
) -> DataFrame:
    """Stream the rows of each group through `task`, sorted by `order`.

    Unlike `applyInPandas`, this holds no group in memory and costs little for each tiny group.
    If one column numbers `n_groups` heavy groups from 0, each of them gets a task of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(iter_rows(batches), itemgetter(*by)):
            yield from task(group)

    number = col(by[0]).cast("int")
    dealt = (
        rows.repartitionById(n_groups, number) if n_groups else rows.repartition(*by)
    )
    return map_batches(dealt.sortWithinPartitions(*by, *order), run, schema)
