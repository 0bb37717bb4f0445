"""Register a Parquet target in the Spark catalog so it can be queried by name.

The target is exposed as a view over its current parts, which are partitions of an external table
in a separate database. Altering the view switches all readers to a new version atomically.
"""

import hashlib
import re

from pyspark.sql import SparkSession

from loadwright.files import FileSystem
from loadwright.targets.table import Table
from loadwright.targets.versions import Version

STORAGE_DATABASE = "loadwright_storage"

# Double underscores are reserved as the separator between database and schema names.
_PLAIN_NAME_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")


def build_catalog_name(database: str, schema: str, name: str) -> str:
    """Return lowercase `<database>__<schema>.<name>` to fit the two-level session catalog."""
    for part in (database, schema, name):
        if not _PLAIN_NAME_PATTERN.fullmatch(part.lower()):
            raise ValueError(f"{part!r} cannot be part of a name in the catalog")
    return f"{database}__{schema}.{name}".lower()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def _point_view_at_version(
    spark: SparkSession, name: str, data_dir: str, version: Version
) -> None:
    database, view = name.split(".")
    storage_table = (
        f"{STORAGE_DATABASE}.{view}_{_short_hash(data_dir + version.schema.json())}"
    )
    for db_name in (database, STORAGE_DATABASE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db_name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {storage_table} ({version.schema.toDDL()}, _part string) "
        f"USING parquet PARTITIONED BY (_part) LOCATION {_quote_literal(data_dir)}"
    )
    locations = {
        _quote_literal(_short_hash(part)): _quote_literal(f"{data_dir}/{part}")
        for part in version.parts
    }
    if locations:
        partition_specs = " ".join(
            f"PARTITION (_part = {key}) LOCATION {path}"
            for key, path in locations.items()
        )
        spark.sql(f"ALTER TABLE {storage_table} ADD IF NOT EXISTS {partition_specs}")
    select_list = ", ".join(map(_quote_identifier, version.schema.names))
    query = f"SELECT {select_list} FROM {storage_table} WHERE _part IN ({', '.join(locations) or 'NULL'})"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
    spark.sql(f"ALTER VIEW {name} AS {query}")


def publish(table: Table, name: str) -> None:
    """Point the view `name` (from `build_catalog_name`) at the current version of `table`.

    If another load commits concurrently, the view shows its rows regardless of which finishes last.
    """
    data_dir = FileSystem(table.spark, table.path).absolute(table.data_folder)
    published_version = 0
    while (version := table.version()).number != published_version:
        _point_view_at_version(table.spark, name, data_dir, version)
        published_version = version.number
