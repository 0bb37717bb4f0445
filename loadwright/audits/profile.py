"""Profile source columns to help choose change columns and keys, and to size targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, element_at, lit, stack, when
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from loadwright.frames import create_small_df, union_all
from loadwright.functions.rows import all_of, quoted_col, columns, comparison_key

_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, and max string length or time range.

    A single scan unpivots each cell into a narrow row with one value column per data type. Equal
    cells are counted before the shuffle, and all metrics are computed from the distinct values.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    slot_types = {
        f"slot_{index}": data_type for index, data_type in enumerate(data_types)
    }

    def build_stack_row(column_no: int, field: StructField) -> list[Column]:
        value = comparison_key(df, field.name)
        null = lit(None)
        is_string = isinstance(field.dataType, StringType)
        length = F.length(quoted_col(field.name)) if is_string else null.cast("int")
        slot_values = [
            value if data_type == field.dataType else null
            for data_type in slot_types.values()
        ]
        return [lit(column_no), length, *slot_values]

    stack_columns = ["column_no", "length", *slot_types]
    stack_exprs = [
        expr
        for column_no, field in enumerate(df.schema, 1)
        for expr in build_stack_row(column_no, field)
    ]
    unpivoted_df = df.select(
        stack(lit(len(df.columns)), *stack_exprs).alias(*stack_columns)
    )
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = [(index + 1, 0) for index in range(len(df.columns))]
    zero_counts_df = create_small_df(
        df.sparkSession, zero_counts, "column_no int, count bigint"
    )

    is_null = all_of(slot.isNull() for slot in columns(slot_types))
    time_slots = [
        name
        for name, data_type in slot_types.items()
        if isinstance(data_type, _TIME_TYPES)
    ]
    timestamp = coalesce(
        *[value.cast("timestamp_ntz") for value in (*columns(time_slots), lit(None))]
    )
    column_name = element_at(lit(df.columns), col("column_no")).alias("column_name")
    return (
        union_all(unpivoted_df.groupBy(*stack_columns).count(), zero_counts_df)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.max("length").alias("max_length"),
            F.min(timestamp).alias("min_time"),
            F.max(timestamp).alias("max_time"),
        )
        .select(column_name, "*")
    )
