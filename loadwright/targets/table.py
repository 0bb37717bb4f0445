"""A versioned Parquet table with atomic commits."""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructField, StructType

from loadwright.files import FileSystem
from loadwright.frames import create_empty_df
from loadwright.functions.rows import (
    ColumnError,
    select_non_null_keys,
    resolve_column_names,
)
from loadwright.operators.joins import lookup_join
from loadwright.session import RANGE_ROWS, get_size_limit
from loadwright.targets.base import LoadReport, conform_to_schema
from loadwright.targets.layout import RANGE_COLUMN, Layout
from loadwright.targets.positions import (
    MAX_BROADCAST_BLOCKS,
    POSITION_COLUMNS,
    get_files_by_hash,
    locate_rows,
    build_position_bitmaps,
    mark_positions,
)
from loadwright.targets.staging import StagingArea
from loadwright.targets.versions import (
    ConflictError,
    Step,
    Version,
    VersionLog,
    retry_on_conflict,
)

log = logging.getLogger(__name__)

HISTORY_SCHEMA = (
    "number int, writer string, step bigint, rows_loaded bigint, rows_deleted bigint"
)
_LOADED, _DELETED = "loaded", "deleted"
# A rewrite compacts a range's files below this size, so small files do not accumulate.
SMALL_FILE_BYTES = 1 << 20
# Suffix for parts holding rows copied unchanged from large files. These are stored separately from
# newly loaded rows, which a restart or an overlapping lookback window will replace.
_CARRIED_SUFFIX = "c"


class RefusedError(RuntimeError):
    """A load's result failed the table's validation and was not committed."""


@dataclass(frozen=True)
class KeyMatches:
    """Distinct `keys` and the candidate `parts` that may contain them in one table version.

    Inside `Table.fetched`, `found` holds the matching rows and their file positions.
    """

    base: Version
    keys: DataFrame
    parts: list[str]
    found: DataFrame | None = None


class Table:
    """A target table stored in the `data`, `staging` and `versions` directories under `path`.

    Each load writes a new directory (a part) for each `Layout` range partition it touches. A load
    that deletes rows rewrites only the parts in its keys' ranges, skipping one large part per range
    if that part has no deletes. Old parts are retained for readers that still use them.

    Methods that take a `step` are no-ops if that step is already committed. Methods that take a
    `base` raise `ConflictError` if it is no longer the latest version.

    `accepts` validates the table's full post-load contents, after they are written but before they
    are visible to readers. If it returns false, the load raises `RefusedError`. `on_commit` is
    called after each load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        accepts: Callable[[DataFrame], bool] | None = None,
        on_commit: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_folder = f"{self.path}/data"
        self._accepts, self._announce = accepts, on_commit
        self._system = FileSystem(spark, self.path)
        self._versions = VersionLog(self._system, f"{self.path}/versions")
        self.staging = StagingArea(spark, self._system, f"{self.path}/staging")

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the latest by default."""
        return self._versions.latest() if number is None else self._versions.get(number)

    def exists(self) -> bool:
        return self.version().number > 0

    def read(
        self, version: Version | None = None, parts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of `version` (the latest by default), optionally limited to `parts`.

        Later loads do not affect the result.
        """
        version = version or self.version()
        if version.number == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if not (parts := version.parts if parts is None else parts):
            return create_empty_df(self.spark, version.schema)
        reader = self.spark.read.schema(version.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[f"{self.data_folder}/{part}" for part in parts])

    def count(self) -> int:
        return self.version().n_rows

    def history(self) -> DataFrame:
        """Return one row per load with its version number, step and row counts."""
        log_glob = f"{self._versions.folder}/[0-9]*/version.json"
        return self.spark.read.schema(HISTORY_SCHEMA).json(log_glob)

    def published(self, step: Step | None) -> LoadReport | None:
        """Return the report for `step`, or None if uncommitted. Raise if the step was skipped."""
        version = self.version() if step else Version()
        if not version.includes(step):
            return None
        while version.includes(step):
            if (version.writer, version.step) == (step.writer, step.number):
                return LoadReport(version.rows_loaded, version.rows_deleted)
            version = self.version(version.number - 1)
        raise ValueError(
            f"{step} comes too late: {self.path} has a later step of its writer"
        )

    def create(self, schema: StructType, layout: Layout = Layout()) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            with suppress(ConflictError):
                self._commit(Version().shaped(schema, layout), LoadReport(0))

    def add_columns(self, fields: Sequence[StructField], base: Version) -> None:
        """Add columns without rewriting data. The new columns are null in existing rows."""
        self._commit(
            base.shaped(StructType([*base.schema, *fields]), base.layout), LoadReport(0)
        )

    def truncate(self, base: Version) -> None:
        """Remove all rows from the table."""
        self._commit(replace(base, parts=[], n_rows=0), LoadReport(0))

    def replace(
        self, rows: DataFrame, step: Step | None = None, layout: Layout | None = None
    ) -> LoadReport:
        """Overwrite the table's data and schema with `rows`, using `layout` or the current one."""
        if report := self.published(step):
            return report
        if layout is None:
            current = self.version()
            is_compatible = all(
                field in rows.dtypes for field in current.dtypes(current.layout.widths)
            )
            layout = current.layout if is_compatible else Layout()
        with self._written(rows, layout) as (parts, report):

            def commit() -> LoadReport:
                pending = replace(self.version(), parts=parts, n_rows=0)
                return self._commit(pending.shaped(rows.schema, layout), report, step)

            return retry_on_conflict(commit)

    def rewrite(
        self,
        base: Version,
        parts: Sequence[str],
        layout: Layout,
        partitioned_df: DataFrame | None = None,
    ) -> LoadReport:
        """Rewrite the given parts, which must be all parts if `layout` changes.

        `partitioned_df` holds their rows if the caller has already repartitioned them. With an
        unchanged layout, a concurrent load conflicts only if it replaced one of these parts.
        """
        rows = self.read(base, parts) if partitioned_df is None else partitioned_df
        with self._written(rows, layout, deal=partitioned_df is None) as (
            new_parts,
            report,
        ):
            current = self.version() if layout.widths == base.layout.widths else base
            if current.layout.widths != base.layout.widths or set(parts) - set(
                current.parts
            ):
                raise ConflictError(f"another load has replaced parts of {self.path}")
            self._commit(
                current.swapped(parts, new_parts).shaped(current.schema, layout),
                LoadReport(0),
            )
        return report

    def arrange(self, keys: Sequence[str]) -> None:
        """Repartition the table by `keys` if it has outgrown its layout. Upserts call this too.

        This triggers each time the table grows fourfold, so write amplification is bounded.
        """
        base = self.version()
        rows_per_range = get_size_limit(self.spark, RANGE_ROWS)
        if base.layout.is_outgrown(base.n_rows, rows_per_range):
            target_df = self.read(base)
            layout = Layout.fit(
                target_df, resolve_column_names(target_df, keys), rows_per_range
            )
            parts_to_rewrite = [] if layout.widths == base.layout.widths else base.parts
            with suppress(ConflictError):
                self.rewrite(base, parts_to_rewrite, layout)

    def append(
        self, rows: DataFrame, step: Step | None = None, base: Version | None = None
    ) -> LoadReport:
        """Append `rows`, matching columns by name, without reading existing data files."""
        if report := self.published(step):
            return report
        snapshot = base or self.version()
        rows = conform_to_schema(rows, snapshot.schema or rows.schema)
        with self._written(rows, snapshot.layout) as (parts, report):

            def commit() -> LoadReport:
                current = base or self.version()
                current = current.shaped(current.schema or rows.schema, current.layout)
                if not set(rows.dtypes) <= set(current.dtypes(rows.columns)):
                    raise ColumnError(
                        f"the columns of {self.path} changed during the load"
                    )
                if current.layout.widths != snapshot.layout.widths:
                    return self.append(self.read(current, parts), step)
                return self._commit(current.swapped([], parts), report, step)

            return commit() if base else retry_on_conflict(commit)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], step: Step | None = None
    ) -> LoadReport:
        """Stage `rows`, delete existing rows matching on fully non-null keys, and insert the batch.

        With a `step`, the staged batch survives a failure and `resume_upsert` can finish the load.
        """
        keys = resolve_column_names(rows, keys)
        rows = conform_to_schema(rows, self.version().schema or rows.schema)
        if step is None:
            with self.staging.temporary(rows) as batch:
                if not batch.count:
                    return self.append(batch.rows)
                return self.upsert_staged(batch.rows, keys)
        if not self.published(step) and self.staging.kept(step) is None:
            self.staging.keep(step, rows)
        return self.resume_upsert(keys, step)

    def resume_upsert(self, keys: Sequence[str], step: Step) -> LoadReport:
        """Finish an upsert from its staged batch without rereading the source. Idempotent."""
        report = self.published(step)
        if report is None:
            staged_df = self.staging.kept(step)
            if staged_df is None:
                raise LookupError(f"{step} has staged nothing for {self.path}")
            report = self.upsert_staged(staged_df, keys, step)
        self.staging.release(step)
        return report

    def upsert_staged(
        self, staged_df: DataFrame, keys: Sequence[str], step: Step | None = None
    ) -> LoadReport:
        """Upsert `staged_df`, which must be safe to read more than once."""
        self.arrange(keys)
        return self.replace_keys(select_non_null_keys(staged_df, keys), staged_df, step)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame | None = None, step: Step | None = None
    ) -> LoadReport:
        """Delete existing rows that match `keys` on all of its columns, and insert `rows`.

        Matching is null-safe. Both DataFrames may be read more than once.
        """
        return self.published(step) or retry_on_conflict(
            lambda: self.swap(self.find(keys), rows, step)
        )

    def find(self, keys: DataFrame, base: Version | None = None) -> KeyMatches:
        """Find the parts that may contain rows matching `keys` on all of its columns (null-safe).

        If these include the layout's columns, parts are pruned by range without scanning the table.
        Otherwise only the key columns are scanned. `keys` is read more than once.
        """
        base = base or self.version()
        if base.schema:
            key_columns = resolve_column_names(self.read(base, []), keys.columns)
            keys = conform_to_schema(
                keys, StructType([base.schema[name] for name in key_columns])
            )
        parts, layout = base.parts, base.layout
        if parts and layout.widths and set(layout.widths) <= set(keys.columns):
            ranges = _values(keys.select(layout.range_of(keys.schema)))
            parts = [part for part in parts if parse_part_range(part) in ranges]
        elif len(parts) > 1:
            part_path = regexp_extract(
                "_metadata.file_path", rf"(\w+(/{RANGE_COLUMN}=[^/]*)?)/[^/]+$", 1
            )
            target_df = self.read(base).withColumn("_part", part_path)
            matched_df = lookup_join(
                target_df, keys.distinct(), keys.columns, "left_semi"
            )
            parts = sorted(_values(matched_df.select("_part")))
        return KeyMatches(base, keys.distinct(), parts)

    @contextmanager
    def fetched(self, matches: KeyMatches) -> Iterator[KeyMatches]:
        """Stage the matching rows for a load that both reads and replaces them.

        This lets `matching_rows` and `swap` share one join against the table. Nothing is staged for
        a single-range table, where the two already reuse the same shuffle.
        """
        if not (matches.parts and matches.base.layout.widths):
            yield matches
            return
        target_df = self.read(matches.base, matches.parts)
        with self.staging.temporary(locate_rows(target_df, matches.keys)) as batch:
            yield replace(matches, found=batch.rows)

    def matching_rows(self, matches: KeyMatches) -> DataFrame:
        """Return the existing rows that match the keys, reading only the candidate parts."""
        if matches.found is not None:
            return matches.found.drop(*POSITION_COLUMNS)
        target_df = self.read(matches.base, matches.parts)
        return lookup_join(target_df, matches.keys, matches.keys.columns, "left_semi")

    def swap(
        self,
        matches: KeyMatches,
        rows: DataFrame | None = None,
        step: Step | None = None,
    ) -> LoadReport:
        """Atomically delete the existing rows that match the keys and insert `rows`."""
        base = matches.base.shaped(
            matches.base.schema or rows.schema, matches.base.layout
        )
        insert_df = (
            create_empty_df(self.spark, base.schema)
            if rows is None
            else conform_to_schema(rows, base.schema)
        )
        with (
            self._judged(matches) as (parts_to_rewrite, existing_df, partitioned_df),
            self._written(insert_df, base.layout, existing_df, partitioned_df) as (
                parts,
                report,
            ),
        ):
            replaced_parts = [] if report == LoadReport(0) else parts_to_rewrite
            return self._commit(base.swapped(replaced_parts, parts), report, step)

    @contextmanager
    def _judged(
        self, matches: KeyMatches
    ) -> Iterator[tuple[list[str], DataFrame | None, DataFrame | None]]:
        """Yield the parts to rewrite, their rows to shuffle and their already partitioned rows.

        Deleted rows are flagged in `_fate`. In a multi-range table only the key columns are joined,
        to find the positions to delete. Rows from large files are then rewritten without a shuffle.
        """
        if not matches.parts:
            yield [], None, None
            return
        target_df, keys = self.read(matches.base, matches.parts), matches.keys
        if not matches.base.layout.widths:
            existing_df = lookup_join(
                target_df, keys.withColumn("_fate", lit(_DELETED)), keys.columns
            )
            yield matches.parts, existing_df, None
            return
        matched_df = (
            locate_rows(target_df, keys) if matches.found is None else matches.found
        )
        with self.staging.temporary(
            build_position_bitmaps(matched_df), files=collect_set("_at_file")
        ) as deletes:
            parts = self._to_rewrite(
                matches.parts, get_files_by_hash(target_df, deletes.metrics["files"])
            )
            target_df = self.read(matches.base, parts)
            if not parts:
                yield [], None, None
            elif deletes.count > MAX_BROADCAST_BLOCKS:
                yield parts, mark_positions(
                    target_df, deletes.rows, "_fate", _DELETED
                ), None
            else:
                is_small = col("_metadata.file_size") < SMALL_FILE_BYTES
                existing_df, partitioned_df = (
                    mark_positions(
                        target_df.where(size_filter),
                        broadcast(deletes.rows),
                        "_fate",
                        _DELETED,
                    )
                    for size_filter in (is_small, ~is_small)
                )
                yield parts, existing_df, partitioned_df

    def _to_rewrite(
        self, parts: Sequence[str], files_with_deletes: Sequence[str]
    ) -> list[str]:
        """Return `parts` excluding each range's largest part with no deletes, unless it is small.

        The rest are compacted even without deletes, leaving at most three parts per range.
        """
        unchanged_parts = set(parts) - {
            "/".join(path.split("/")[-3:-1]) for path in files_with_deletes
        }
        sizes = sorted(
            (self._system.size(f"{self.data_folder}/{part}"), part)
            for part in unchanged_parts
        )
        largest_by_range = {
            parse_part_range(part): part
            for size, part in sizes
            if size >= SMALL_FILE_BYTES
        }
        return sorted(set(parts) - set(largest_by_range.values()))

    @contextmanager
    def _written(
        self,
        rows: DataFrame,
        layout: Layout,
        existing_df: DataFrame | None = None,
        partitioned_df: DataFrame | None = None,
        deal: bool = True,
    ) -> Iterator[tuple[list[str], LoadReport]]:
        """Write `rows` and the `existing_df` rows with a null `_fate`. Yield new parts and counts.

        `partitioned_df` holds further existing rows, already grouped by range, which are written to
        separate parts without a shuffle. There are no new parts if no row is inserted or deleted.
        """
        load_id = uuid.uuid4().hex
        output_dir = f"{self.data_folder}/{load_id}"
        df = rows.withColumn("_fate", lit(_LOADED))
        df = df if existing_df is None else df.unionByName(existing_df)
        df = df.withColumn(RANGE_COLUMN, layout.range_of(rows.schema))
        if layout.widths and deal:
            # Rebalance so each range is written by one task, or by several if it is large.
            df = df.hint("rebalance", RANGE_COLUMN)
        if partitioned_df is not None:
            carried_range = concat(layout.range_of(rows.schema), lit(_CARRIED_SUFFIX))
            df = df.unionByName(partitioned_df.withColumn(RANGE_COLUMN, carried_range))
        observation = Observation()
        is_retained = ~col("_fate").eqNullSafe(_DELETED)
        counts = [
            count_if(col("_fate") == status).alias(status)
            for status in (_LOADED, _DELETED)
        ]
        non_empty_ranges = collect_set(when(is_retained, col(RANGE_COLUMN))).alias(
            "ranges"
        )
        output_df = (
            df.observe(observation, *counts, non_empty_ranges)
            .where(is_retained)
            .drop("_fate")
        )
        writer = (
            output_df.write.partitionBy(RANGE_COLUMN)
            if layout.widths
            else output_df.drop(RANGE_COLUMN).write
        )
        try:
            writer.parquet(output_dir)
        except Exception:
            self._system.remove(output_dir)
            raise
        report = LoadReport(observation.get[_LOADED], observation.get[_DELETED])
        ranges = [] if report == LoadReport(0) else sorted(observation.get["ranges"])
        if not ranges:
            self._system.remove(output_dir)
        try:
            yield [
                f"{load_id}/{RANGE_COLUMN}={name}" if name else load_id
                for name in ranges
            ], report
        except (ColumnError, ConflictError, RefusedError):
            # After any other error the commit may have succeeded, so the files must be retained.
            self._system.remove(output_dir)
            raise

    def _commit(
        self, pending: Version, report: LoadReport, step: Step | None = None
    ) -> LoadReport:
        """Commit `pending`, a modified copy of a version, under the next version number."""
        if pending.includes(step):
            return self.published(step)
        version = replace(
            pending,
            number=pending.number + 1,
            n_rows=pending.n_rows + report.rows_loaded - report.rows_deleted,
            progress=(
                {**pending.progress, step.writer: step.number}
                if step
                else pending.progress
            ),
            writer=step and step.writer,
            step=step and step.number,
            token=uuid.uuid4().hex,
            **asdict(report),
        )
        if self._accepts and not self._accepts(self.read(version)):
            raise RefusedError(f"the new content of {self.path} did not pass its check")
        self._versions.add(version)
        log.info("%s, version %d: %s", self.path, version.number, report)
        if self._announce:
            self._announce(self)
        return report


def parse_part_range(part: str) -> str:
    return part.partition(f"/{RANGE_COLUMN}=")[2].removesuffix(_CARRIED_SUFFIX)


def _values(rows: DataFrame) -> set[str]:
    """Collect the distinct range or part names from a single-column DataFrame."""
    return {value for (value,) in rows.distinct().collect()}
