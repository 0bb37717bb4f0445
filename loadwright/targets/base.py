"""Common interface and schema checks for load targets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.functions.rows import ColumnError


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. `rows_deleted` counts deletes by key, not full-load overwrites."""

    rows_loaded: int
    rows_deleted: int = 0


class Target(Protocol):
    """A destination table, created on first load."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def count(self) -> int:
        """Return the table's row count."""

    def replace(self, rows: DataFrame) -> LoadReport:
        """Overwrite the table with `rows`. Existing data remains until the write completes."""

    def append(self, rows: DataFrame) -> LoadReport:
        """Append `rows` without checking for duplicates."""

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> LoadReport:
        """Delete existing rows that match `rows` on `keys`, then insert all of `rows`.

        Keys containing a null never match, and duplicates within `rows` are preserved.
        """


# Maps a target type to the other source types it accepts. Numeric overflow fails the load.
_INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_SAFE_SOURCE_TYPES = {
    **dict.fromkeys((*_INTEGRAL_TYPES, DecimalType), _INTEGRAL_TYPES),
    **dict.fromkeys(_TEMPORAL_TYPES[1:], _TEMPORAL_TYPES),
    FloatType: _INTEGRAL_TYPES[:2],
    DoubleType: (*_INTEGRAL_TYPES[:3], FloatType),
    StringType: (NumericType, BooleanType, StringType, *_TEMPORAL_TYPES),
}


def can_safely_cast(source: DataType, target: DataType) -> bool:
    """Return whether `source` can be cast to `target` without rounding or truncation."""
    match source, target:
        case StructType(), StructType():
            target_types = {field.name.lower(): field.dataType for field in target}
            return all(
                can_safely_cast(field.dataType, target_types.get(field.name.lower()))
                for field in source
            )
        case ArrayType(), ArrayType():
            return can_safely_cast(source.elementType, target.elementType)
        case MapType(), MapType():
            return can_safely_cast(source.keyType, target.keyType) and can_safely_cast(
                source.valueType, target.valueType
            )
        case DecimalType(), DecimalType() | IntegralType():
            return source.scale <= getattr(target, "scale", 0)
    return source == target or isinstance(
        source, (NullType, *_SAFE_SOURCE_TYPES.get(type(target), ()))
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of `rows` to match `schema`.

    Column names must match case-insensitively, and every type must pass `can_safely_cast`.
    """
    if sorted(name.lower() for name in rows.columns) != sorted(
        map(str.lower, schema.names)
    ):
        raise ColumnError(
            f"the batch has columns {rows.columns}, the target has {schema.names}"
        )
    target_types = {field.name.lower(): field.dataType for field in schema}
    for field in rows.schema:
        if not can_safely_cast(
            field.dataType, target_type := target_types[field.name.lower()]
        ):
            raise ColumnError(
                f"{field.simpleString()} would lose values as {target_type.simpleString()}"
            )
    return rows.to(schema.toNullable()).toDF(*schema.names)
