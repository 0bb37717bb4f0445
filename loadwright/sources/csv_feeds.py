"""Strict parsing of small CSV feed files.

Spark's CSV reader honours quotes, accepts many number and date formats, and does not report line
numbers. Feed files have no quoting and one format per type, and each malformed line must be
traceable to its file and line number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    posexplode,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from loadwright.feeds.objects import deduplicate_objects
from loadwright.functions.rows import any_of
from loadwright.functions.text import is_full_match


def _try_cast(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    if isinstance(data_type, IntegralType):
        pattern = r"-?[0-9]+"
    elif isinstance(data_type, DecimalType):
        pattern = (
            rf"-?[0-9]+(\.[0-9]{{1,{data_type.scale}}})?"
            if data_type.scale
            else r"-?[0-9]+"
        )
    elif isinstance(data_type, DateType):
        pattern = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    else:
        raise TypeError(f"feed files cannot hold {data_type.simpleString()} values")
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def feed_files(objects: DataFrame) -> DataFrame:
    """Return the `.csv` objects with non-null content."""
    return objects.where(col("path").endswith(".csv") & col("content").isNotNull())


def parse_feed_files(objects: DataFrame, schema: str) -> DataFrame:
    """Parse the distinct feed files in `objects` into one row per data line.

    The result has `bucket_name`, `path`, `line_no`, the columns of the DDL `schema`, `problem` and
    `raw_line`. Line 1 is the header, and empty lines are skipped. For a malformed line, `problem`
    is 'field_count' or 'bad_value', the values are null and `raw_line` holds the original text.
    """
    fields = StructType.fromDDL(schema).fields
    files = deduplicate_objects(feed_files(objects))
    lines = (
        files.select("bucket_name", "path", posexplode(split("content", r"\r?\n")))
        .where((col("pos") > 0) & (col("col") != ""))
        .withColumn("pieces", split("col", ","))
    )
    raw_values = {
        field.name: get("pieces", index) for index, field in enumerate(fields)
    }
    typed_values = [
        _try_cast(raw_values[field.name], field.dataType).alias(field.name)
        for field in fields
    ]

    record = col("values")
    has_bad_value = any_of(
        (text != "") & record[name].isNull() for name, text in raw_values.items()
    )
    has_bad_field_count = size("pieces") != len(fields)
    problem = when(has_bad_field_count, "field_count").when(has_bad_value, "bad_value")
    validated = lines.withColumn("values", struct(*typed_values)).withColumn(
        "problem", problem
    )

    is_valid = col("problem").isNull()
    return validated.select(
        "bucket_name",
        "path",
        (col("pos") + 1).alias("line_no"),
        *[when(is_valid, record[name]).alias(name) for name in raw_values],
        "problem",
        when(~is_valid, col("col")).alias("raw_line"),
    )
