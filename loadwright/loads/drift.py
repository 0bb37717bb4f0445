"""Schema drift detection and upserts with schema evolution."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from loadwright.functions.rows import resolve_column_names
from loadwright.operators.increments import filter_changed_since, with_load_timestamp
from loadwright.targets.base import LoadReport, conform_to_schema
from loadwright.targets.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Drift:
    """Schema differences between a source and a target.

    `added` holds source-only columns, lowercased, and `missing` holds target-only columns.
    `retyped` holds source columns that have a different type in the target.
    """

    added: list[StructField]
    missing: list[StructField]
    retyped: list[StructField]

    @classmethod
    def between(cls, source: StructType, target: StructType) -> "Drift":
        """Compare two schemas by column name, ignoring case and order."""
        source_names, target_names = (
            set(map(str.lower, schema.names)) for schema in (source, target)
        )
        added = [field for field in source if field.name.lower() not in target_names]
        target_dtypes = {
            (field.name.lower(), field.dataType.simpleString()) for field in target
        }
        return cls(
            added=[StructField(field.name.lower(), field.dataType) for field in added],
            missing=[
                field for field in target if field.name.lower() not in source_names
            ],
            retyped=[
                field
                for field in source
                if field not in added
                and (field.name.lower(), field.dataType.simpleString())
                not in target_dtypes
            ],
        )


def upsert_with_schema_evolution(
    source: DataFrame,
    target: Table,
    keys: Sequence[str],
    change_column: str,
    start: datetime,
    clock: datetime,
) -> tuple[Drift, LoadReport]:
    """Upsert the rows changed at or after `start`, matching columns by name.

    New source columns are added to the target and are null in existing rows. Columns dropped from
    the source stay in the target and are null in the batch. The load fails before any write if the
    source lacks a key or change column, or has a type that would lose precision in the target.
    """
    base_version = target.version()
    resolve_column_names(source, [*keys, change_column])
    batch = with_load_timestamp(
        filter_changed_since(source, change_column, start), clock
    )
    drift = Drift.between(batch.schema, target.read(base_version).schema)
    log.info(
        "%s: added columns %s, missing columns %s, other types %s",
        target.path,
        [field.name for field in drift.added],
        [field.name for field in drift.missing],
        [field.simpleString() for field in drift.retyped],
    )
    null_cols = {field.name: lit(None).cast(field.dataType) for field in drift.missing}
    batch = conform_to_schema(
        batch.withColumns(null_cols), StructType([*base_version.schema, *drift.added])
    )
    if drift.added:
        target.add_columns(drift.added, base_version)
    return drift, target.upsert(batch, keys)
