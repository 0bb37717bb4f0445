"""Export feeds as CSV files with the exact names that email and file share deliveries expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, replace, when
from pyspark.sql.types import StructType

from loadwright.files import FileSystem
from loadwright.frames import create_empty_df
from loadwright.functions.rows import columns
from loadwright.functions.text import null_to_empty
from loadwright.scratch import materialize
from loadwright.targets.folders import write_files


def _record(values: list[Column]) -> Column:
    """Format `values` as a CSV record, with nulls as empty fields and minimal quoting."""

    def format_field(value: Column) -> Column:
        text = null_to_empty(value.cast("string"))
        quote = lit('"')
        quoted = concat(quote, replace(text, quote, lit('""')), quote)
        return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    return concat(concat_ws(",", *map(format_field, values)), lit("\n"))


def export_csv(df: DataFrame, path: Column, root: str) -> DataFrame:
    """Write each row to the UTF-8 CSV file given by the `path` expression, relative to `root`.

    Each file has a header row and replaces any existing file only once it is fully written. Spark
    formats the records, and a single task streams them into each file. Returns `path` and
    `file_bytes` for each file.
    """
    content = _record(columns(df.columns)).alias("content")
    records = materialize(
        df.select(path.alias("path"), lit(1).alias("rank"), content)
    ).rows
    header = _record([lit(name) for name in df.columns])
    headers = records.select("path").distinct().select("path", lit(0), header)
    return write_files(records.union(headers), root, order=["rank"])


def read_exported_csv(
    spark: SparkSession, root: str, folder: str, schema: StructType
) -> DataFrame:
    """Read the files that `export_csv` wrote to `<root>/<folder>`, with a leading `path` column."""
    if not FileSystem(spark, root).exists(f"{root}/{folder}"):
        return create_empty_df(spark, schema).select(lit(folder).alias("path"), "*")
    records = spark.read.csv(
        f"{root}/{folder}",
        schema,
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
    )
    return records.select(
        concat(lit(f"{folder}/"), "_metadata.file_name").alias("path"), "*"
    )
