"""Column expressions for strings and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    replace,
    substring_index,
    trim,
    url_encode,
    when,
)

# Paths that file shares accept: plain directory names followed by a file name with an extension.
SAFE_PATH_PATTERN = r"([A-Za-z0-9_=-]+/)+[A-Za-z0-9_ -]+(\.[A-Za-z]+)+"
MAX_PATH_LENGTH = 200


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def percent_encode(text: Column) -> Column:
    """Percent-encode `text` as UTF-8, leaving only ASCII letters, digits and `.-_` unescaped."""
    encoded = replace(url_encode(text), lit("+"), lit("%20"))
    return replace(encoded, lit("*"), lit("%2A"))


def file_name(path: Column) -> Column:
    """Return the part of `path` after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def is_safe_path(path: Column) -> Column:
    """Check that `path` is relative, within its root and valid on any file share. Never null."""
    within_length_limit = length(path) <= MAX_PATH_LENGTH
    return when(within_length_limit, is_full_match(path, SAFE_PATH_PATTERN)).otherwise(
        False
    )
