"""Synthetic edge-case texts and brute-force test helpers."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support import to_multiset

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "a",
    "It's  they'RE  we'll'd 　 x\x1c\x85 \n\n  y  ",
    "é ́é İstanbul ΟΔΟΣ ǅ ß",
    "日本語のテキスト、한국어 ไทย عربى \U0001f600\U0001f1e9\U0001f1ea\U00020000",
    "\x00\x01\x7f﻿�\U0010ffff",
    "<|endoftext|> <s> </s> <0x41> ▁▁a▁",
    "1234567890 3.14 ½ ٣ -- !!! ...",
    "ab" * 700,
    " " * 1500 + "x",
]


def generate_random_texts(
    pieces: Sequence[str], count: int, longest: int = 12
) -> list[str]:
    """Generate `count` texts by concatenating randomly chosen `pieces`."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(pieces, k=rng.randint(1, longest))) for _ in range(count)
    ]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def smallest_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_equals_sql(actual_df: DataFrame, sql: str, data_dir: Path) -> None:
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())
