"""Column expressions and helpers for keys and rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, sha2, when, xxhash64
from pyspark.sql.types import StringType

LOAD_TIMESTAMP = "_load_timestamp"

_DIGEST_LENGTH = 64


class ColumnError(ValueError):
    """Raised when a table does not have the columns required by a load."""


def quoted_col(name: str) -> Column:
    """Return a column reference, quoting `name` so it can contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    return [quoted_col(name) for name in names]


def resolve_column_names(df: DataFrame, names: Iterable[str | None]) -> list[str]:
    """Resolve `names` to the column names of `df` case-insensitively, dropping duplicates."""
    name_lookup = {name.lower(): name for name in df.columns}
    names = list(names)
    missing = [
        name for name in names if name is None or name.lower() not in name_lookup
    ]
    if missing:
        raise ColumnError(
            f"no column {', '.join(map(repr, missing))} among {df.columns}"
        )
    return list(dict.fromkeys(name_lookup[name.lower()] for name in names))


def payload(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the column names of `df`, excluding the load timestamp and those in `without`."""
    excluded = {name.lower() for name in (LOAD_TIMESTAMP, *without)}
    return [name for name in df.columns if name.lower() not in excluded]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def is_non_null_key(keys: Sequence[str]) -> Column:
    """Check that all key columns are non-null. Keys containing a null never match in an upsert."""
    return all_of(key.isNotNull() for key in columns(keys))


def select_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns from rows where all of them are non-null, keeping duplicates."""
    return df.where(is_non_null_key(keys)).select(*columns(keys))


def row_hash(names: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since Spark's hash skips nulls."""
    return xxhash64(*columns(names), *[column.isNull() for column in columns(names)])


def comparison_key(df: DataFrame, name: str) -> Column:
    """Return a compact key for a column, to reduce shuffle size in equality comparisons.

    Long strings are replaced by the SHA-256 of the full value. The `#` prefix makes a digest longer
    than any unhashed string, so the two cannot collide.
    """
    column = quoted_col(name)
    if not isinstance(df.schema[name].dataType, StringType):
        return column
    digest = concat(lit("#"), sha2(column, 256))
    return when(octet_length(column) > _DIGEST_LENGTH, digest).otherwise(column)
