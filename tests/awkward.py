"""Small synthetic retail tables with nulls, ties, duplicates and boundary values."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from loadwright.retail.data import CLOCK, SCHEMAS
from tests.support import ENTRY_FIELDS, make_entry

ONE_MICROSECOND = timedelta(microseconds=1)
LAST_SUCCESS = datetime(2024, 2, 27, 6, 0, 26, 500000)
BOUNDARIES = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 15),
    datetime(2024, 2, 1),
    datetime(2024, 2, 12),
    datetime(2024, 2, 17),
    datetime(2024, 2, 24),
    datetime(2024, 2, 26),
    datetime(2024, 2, 27),
    LAST_SUCCESS.replace(microsecond=0),
    datetime(2024, 2, 27, 1, 0, 26),
    CLOCK,
    CLOCK + timedelta(hours=1),
]
# The last timestamp falls in New York's daylight saving gap, so it does not exist there.
TIMES = [
    boundary + offset
    for boundary in BOUNDARIES
    for offset in (-ONE_MICROSECOND, 0 * ONE_MICROSECOND, ONE_MICROSECOND)
] + [
    datetime(1969, 12, 31, 23, 59, 59, 250000),
    datetime(2024, 3, 10, 2, 30, 0, 999999),
]
LOAD_TIMESTAMPS = [datetime(2024, 2, day, 6, 4) for day in range(20, 28)] + [CLOCK]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    'x,"y"\r\n',
    "z" * 90 + "1",
    "z" * 90 + "2",
]
AMOUNTS = [Decimal("0.00"), Decimal("-1.50"), Decimal("9999999999.99")]
STATES = ["SUCCEEDED"] * 5 + [
    "FAILED",
    "ERROR",
    "TIMEOUT",
    "STOPPED",
    "RUNNING",
    "succeeded",
]
EDGE_CASE_JOBS = [
    "odd-names-",
    "odd-names-qa",
    "Odd-names-qa",
    "nodash",
    "-",
    "",
    "chain-x",
]
JOBS = ["hot-job"] * 6 + EDGE_CASE_JOBS
SENDERS = TEXTS[1::2] + ["a@example.invalid"] * 3 + ["É, a <a@example.invalid>"] * 2
PATH_PIECES = ["a", "A", "/", "/", "%", "_", " ", "é", "￿", "\U0001f600", ".csv"]
FEED_LINES = [
    "1,2024-02-29,SK 1,-2,3.5",
    ",,,,",
    "007,2024-01-01, ,-0,-0.00",
    "9223372036854775807,0001-01-01,x,2147483647,9999999999.99",
    "9223372036854775808,2024-01-01,x,1,1",
    "1,2023-02-29,x,1,1",
    "1,2024-1-01,x,1,1",
    "1,2024-01-01,x,2147483648,1",
    "1,2024-01-01,x,+1,1",
    "1,2024-01-01,x,1,1.234",
    "1,2024-01-01,x,1,10000000000",
    "1,2024-01-01,x,1,1.",
    "1,2024-01-01,x,1,1\r",
    "١,2024-01-01,x,1,1",
    '1,2024-01-01,"a,b",1,1',
    "1,2024-01-01",
    " ",
    "",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}
_NESTED_TYPES = {
    "size_mm": pa.struct({name: pa.int32() for name in ("width", "height", "depth")}),
    "table_list": pa.list_(
        pa.struct(
            {
                n: pa.int32() if n == "lookback_days" else pa.string()
                for n in ENTRY_FIELDS
            }
        )
    ),
}


def _to_arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        (
            field.name,
            _NESTED_TYPES.get(field.name)
            or _ARROW_TYPES[field.dataType.simpleString()],
        )
        for field in StructType.fromDDL(ddl)
    )


class _DataGenerator(random.Random):
    def maybe(self, values):
        """Return a random element of `values`, or None with 10% probability."""
        return None if self.random() < 0.1 else self.choice(values)

    def repeated(self, rows: list) -> list:
        """Return `rows` in random order, with some duplicated and one repeated heavily for skew."""
        rows = rows + self.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 3)
        self.shuffle(rows)
        return rows

    def copied(self, rows: list[tuple], row_factory) -> list[tuple]:
        """Simulate a warehouse copy of `rows` with missing, duplicate, modified and extra rows."""
        copies = []
        for row in rows:
            for _ in range(self.choice([0, 1, 1, 1, 2])):
                values = list(row)
                if self.random() < 0.3:
                    index = self.randrange(1, len(row))
                    values[index] = row_factory()[index]
                copies.append((*values, self.choice(LOAD_TIMESTAMPS)))
        return copies + [
            (*row_factory(), self.choice(LOAD_TIMESTAMPS)) for _ in range(20)
        ]

    def till_line(self) -> tuple:
        key = (
            self.maybe([1, 1, 2, -(2**40)]),
            self.maybe(range(12)),
            self.maybe([0, 1, 2]),
        )
        market = self.maybe(["east", "west", "europe", "asia", "web", "EAST"])
        day = self.maybe(
            [date(2024, 2, day) for day in (16, 17, 27, 28)] + [date(2023, 12, 31)]
        )
        sale = (self.maybe([0, 1, 99]), self.maybe([-1, 2]), self.maybe(AMOUNTS))
        texts = (self.maybe(TEXTS), self.maybe(TEXTS))
        timestamps = (self.maybe(TIMES[-20:]), self.maybe(TIMES[-8:]))
        if self.random() < 0.4:
            timestamps = (self.maybe(TIMES), self.maybe(TIMES))
        return (*key, market, day, self.maybe(TIMES), *sale, *texts, *timestamps)

    def shipment(self, shipment_id: int | None = None) -> tuple:
        shipment_id = self.randrange(100) if shipment_id is None else shipment_id
        store_id = self.maybe([1, 2, -(2**63), 2**63 - 1])
        texts = (self.maybe(TEXTS), self.maybe(TEXTS))
        timestamps = (self.maybe(TIMES), self.maybe(TIMES))
        return (
            shipment_id,
            store_id,
            *texts,
            self.maybe(AMOUNTS),
            *texts[::-1],
            *timestamps,
        )

    def stock_move(self) -> tuple:
        movement = (
            self.maybe([1, 2]),
            self.maybe([0, 1]),
            self.maybe(TEXTS),
            self.maybe([-1, 5]),
        )
        return (*movement, self.maybe(TEXTS[-2:]), self.maybe(TIMES), self.maybe(TIMES))

    def product(self, product_id: int) -> tuple:
        tags = self.maybe([[], ["b", "a"], [None, ""]])
        size = self.maybe([{}, {"width": 1, "height": 2, "depth": None}])
        texts = [self.maybe(TEXTS) for _ in range(3)]
        numbers = (
            self.maybe(AMOUNTS),
            self.maybe([0.25, 1e300]),
            self.maybe([True, False]),
        )
        return (
            product_id,
            *texts,
            *numbers,
            tags,
            size,
            self.maybe(TEXTS),
            self.maybe(TIMES),
        )

    def run(self, run_id: int, job_name: str) -> tuple:
        started = datetime(2024, 2, 10) + timedelta(hours=self.randrange(0, 400, 20))
        started = self.choice([started] * 5 + [started + ONE_MICROSECOND, *TIMES[-3:]])
        hours = self.maybe([-40, -20, 0, 0.001, 20, 20, 40, 160])
        completed = None if hours is None else started + timedelta(hours=hours)
        arguments = (self.maybe([0, 1]), "PROD", self.maybe(["N"] * 8 + ["Y", "y"]))
        override = self.maybe(["N"] * 8 + ["", "n", "2024-02-30 00:00:00"])
        message = self.maybe([*TEXTS, "lost node 7\n  in scan", "lost node 12"])
        scheduler_fields = [self.maybe(TEXTS) for _ in range(3)]
        run = (run_id, job_name, self.choice(STATES), started, completed, *arguments)
        return (*run, override, self.maybe([-1, 0, 2, 10]), message, *scheduler_fields)

    def path(self, max_pieces: int = 4) -> str:
        return "".join(self.choices(PATH_PIECES, k=self.randint(0, max_pieces)))

    def content(self) -> str:
        line_endings = self.choices(["\n", "\r\n"], k=self.randrange(8))
        lines = "".join(self.choice(FEED_LINES) + ending for ending in line_endings)
        return lines + self.choice(FEED_LINES)

    def request(self, request_id: int, paths: list[str]) -> tuple:
        keys = [
            self.maybe([*paths[:30], self.path(2)]) for _ in range(self.randrange(4))
        ]
        due_at = datetime(2024, 2, 1) + self.choice([0, 1, 24, 48]) * timedelta(hours=1)
        delivery = (
            self.choice(["f", "F", "g"]),
            self.choice(["mail", "share", "share", "Mail"]),
            due_at,
        )
        files = (self.maybe(["b", "b", "B"]), self.maybe([keys]))
        recipients = self.maybe(
            [[], [None], [SENDERS[5], None, "", SENDERS[9]], SENDERS[7:]]
        )
        email = (
            self.maybe(SENDERS),
            recipients,
            *[self.maybe(TEXTS) for _ in range(3)],
        )
        folder = self.maybe(["in", "in", "_in/x=1", "..", "in/", "a\\b", "d" * 190])
        filename = self.maybe(["a.csv", "a.csv", "_b c.tar.gz", "", "a.csv\n", "noext"])
        return (
            request_id,
            *delivery,
            *files,
            *email,
            self.maybe(["share"]),
            folder,
            filename,
        )


def _generate_manifests(gen: _DataGenerator) -> list[tuple]:
    core = [
        make_entry("products", "stg_products", load_type="full"),
        make_entry("shipments", "stg_shipments", "updated_at", None, "shipment_id"),
        make_entry(
            "shipments", "stg_shipments_copy", "updated_at", 30, "shipment_id", "paused"
        ),
        make_entry(
            "till_lines",
            "stg_till_lines",
            "modified_at",
            5,
            "store_id, receipt_no,line_no",
        ),
        make_entry("stock_moves", "stg_stock_moves", "moved_at", 0, " "),
    ]
    legacy = [
        make_entry("stock_moves", "old_stock_moves", "posted_at"),
        make_entry("products", "old_products", load_type="Full"),
        make_entry("till_lines", "old_till_lines", "business_date", 3),
        make_entry("shipments", "old_shipments", "last_change", None, "shipment_id"),
        make_entry("products", "old_catalog", load_type="full"),
    ]
    table_names = [f"t{i}" for i in range(25)] + ["T1", " t1", "", " ", "{{ENV}}"]

    def make_edge_case_entry() -> dict | None:
        entry = make_entry(
            gen.maybe(table_names),
            gen.maybe(table_names),
            gen.maybe(["at", " "]),
            gen.maybe(
                [
                    0,
                    1,
                    2,
                    7,
                    -3,
                    738946,
                    738947,
                    -2913112,
                    -2913113,
                    2**31 - 1,
                    -(2**31),
                ]
            ),
            gen.maybe(["a", " ", "a,", "a, A", " a ,b", ",", "\t"]),
            gen.maybe(["append"] * 4 + ["full", "FULL"]),
            gen.maybe(["LAKE_{{ENV}}", "lake_prod", "{{ENV}}{{ENV}}", "LAKE_{{env}}"]),
        )
        return gen.maybe([entry])

    chain = [make_entry(f"c{i}", f"c{i + 1}", "at") for i in range(40)]
    cycle = [
        make_entry("r1", "r2"),
        make_entry("r2", "r3"),
        make_entry("r3", "r1"),
        make_entry("r3", "after"),
    ]
    edge_case_names = ["hot", "odd-names", "nodash", "", "_a b+c%20/é.*"]
    return [
        ("retail-core", core),
        ("retail-legacy", legacy),
        (
            "chain",
            [*chain, make_entry("c3", "c30"), make_entry("self", "self"), *cycle],
        ),
        ("no-list", None),
        ("empty-list", []),
        *[
            (name, [make_edge_case_entry() for _ in range(14)])
            for name in edge_case_names
        ],
    ]


def _generate_runs(gen: _DataGenerator) -> list[tuple]:
    run_ids = gen.sample(range(1000), 330)
    runs = [gen.run(run_id, gen.choice(JOBS)) for run_id in run_ids[:300]]
    core_runs = [gen.run(run_id, "retail-core-prod") for run_id in run_ids[301:]]
    core_runs = [
        run for run in core_runs if run[2] != "SUCCEEDED" or run[3] < LAST_SUCCESS
    ]
    last_successful_run = (
        run_ids[300],
        "retail-core-prod",
        "SUCCEEDED",
        LAST_SUCCESS,
        *core_runs[0][4:],
    )
    return [*runs, *core_runs, last_successful_run]


def _generate_shipment_snapshots(
    gen: _DataGenerator, shipments: list[tuple]
) -> list[tuple]:
    """Generate a copy of shipments where rows with the same id and load timestamp are identical."""
    copies = gen.copied(shipments, gen.shipment)
    return gen.repeated(list({(row[0], row[-1]): row for row in copies}.values()))


def tables(seed: int) -> dict[str, list[tuple]]:
    gen = _DataGenerator(seed)
    till_lines = gen.repeated([gen.till_line() for _ in range(300)])
    stock_moves = gen.repeated([gen.stock_move() for _ in range(100)])
    shipments = [gen.shipment(shipment_id) for shipment_id in range(80)]

    paths = ["dir/a.csv", "dir/_b.csv", "dir/c.CSV", "_d/x=1/e f.csv", "dir/a.csv.tmp"]
    paths += [gen.path() + gen.choice(["", "", ".csv"]) for _ in range(120)]
    objects = {}
    for path in paths:
        for bucket in ("b", gen.choice(["b", "B", "other"])):
            modified = (
                datetime(2024, 2, 2) + gen.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
            )
            content = gen.maybe([gen.content()] * 6 + [""])
            objects[bucket, path] = (
                path,
                bucket,
                gen.choice([0, 7, 2**40]),
                modified,
                content,
            )

    return {
        "till_lines": till_lines,
        "stg_till_lines": gen.copied(till_lines, gen.till_line),
        "stock_moves": stock_moves,
        "stg_stock_moves": gen.copied(stock_moves, gen.stock_move),
        "shipments": shipments,
        "stg_shipments": _generate_shipment_snapshots(gen, shipments),
        "stg_shipments_tmp": _generate_shipment_snapshots(gen, shipments[20:] * 2),
        "products": [gen.product(product_id) for product_id in range(40)],
        "manifests": _generate_manifests(gen),
        "job_runs": _generate_runs(gen),
        "feed_requests": gen.repeated(
            [gen.request(request_id, paths) for request_id in range(200)]
        ),
        "bucket_objects": gen.repeated(list(objects.values())),
        "object_bytes": gen.repeated(
            [
                (path, bucket, gen.maybe([b"", b"\0\xff\n"]))
                for bucket, path in list(objects)[::2]
            ]
        ),
    }


def write_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every table to `output_dir`. Requires an active Spark session to parse the schemas."""
    for name, rows in tables(seed).items():
        schema = _to_arrow_schema(SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
