"""Small synthetic input tables for the tests, including deliberately corrupted text.

Values are sampled from short lists of edge cases to produce key collisions, duplicate rows and exact boundary values.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadledger.operators.metrics import COLLECTED_METRICS
from loadledger.operators.versions import OPEN_BATCH_ID
from loadledger.orders import FEED
from loadledger.sources.tables import SCHEMAS, table_path

# Daylight saving time starts in New York on this date, skipping an hour.
START = datetime(2024, 3, 10)
ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(30,4)": pa.decimal128(30, 4),
}

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    'say "x"',
    '"',
    "back\\",
    "\\N",
    "#1",
    "~",
    "1~",
    "null",
    "a\rb",
    "\t",
]
TEXTS += ["é", "é", "😀" * 64, "x" * 65, "é" * 128, "x" * 129, "a b", '{"a": 1,}']
INTEGERS = [
    None,
    "",
    " ",
    " 7 ",
    "+7",
    "007",
    "-0",
    "7.0",
    "1e2",
    "7\t",
    "٧",
    "n/a",
    "9" * 18,
    "9" * 19,
]
INTEGERS += [str(2**63 - 1)]
DECIMALS = [
    *INTEGERS,
    "12.50",
    "12.5",
    "0.00005",
    "-0.00005",
    "2.000049999",
    "1.",
    ".5",
    "1,5",
    "NaN",
    "Infinity",
]
DECIMALS += ["1d", "-0.0", "1e26", "9.9e25", "1E-7", "1e999", "0e99", "2e23"]
DOUBLES = [
    None,
    0.0,
    -0.0,
    1.50001,
    2.00005,
    -2.00005,
    5e-5,
    1e-9,
    2e23,
    9.999999999999999e25,
    1e26,
    3e30,
]
DOUBLES += [float("nan"), float("inf"), float("-inf")]
AMOUNTS = [None, *map(Decimal, ("0", "0.5", "-0.5", "-12", "2.4999", "25", "9" * 26))]
DATES = [
    None,
    "",
    "2/29/2024",
    "2/29/2023",
    "02/03/2024",
    "13/1/2024",
    "1/1/0000",
    "10/10/1582",
    "2024-02-03",
]
DATES += ["1/2/2024\n"]
JSON_VALUES = [
    "null",
    '"7"',
    "7",
    "-7",
    "7.0",
    "true",
    '""',
    "[1,2]",
    '{"~a":{"1~":"~"}}',
]
JSON_NUMBERS = [str(2**63), "1e+30", "-0.0", "2.00005"]
BROKEN_JSON = [
    "",
    "  ",
    "null",
    "7",
    '"x"',
    "[]",
    "{}",
    "[{},null]",
    "[[{}]]",
    '[{},"{}"]',
    "{'id':1}",
    '{"id":NaN}',
]
BROKEN_JSON += [
    "{} {}",
    "{},{}",
    '{"id":1,}',
    '[{"id":1},]',
    '{"id":01}',
    '{"id":1}]',
    '{"id":"a\tb"}',
    '{"id":"\\x"}',
]
BROKEN_JSON += ['{"id":1} x', '{"id":"a']
JOBS = [
    "load_a",
    "load_b",
    "Load_A",
    "load_gone",
    "metrics_collector_job",
    "performance_test_adhoc",
]
CODED_NAMES = ["id", "col1", "col2", "col3", "col4", "col5"]
LEGACY_NAMES = ["Column_1", "Column_2", "Column_3", "Column_4"]


def write_table(folder: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the input table's declared schema."""
    ddl_tokens = SCHEMAS[table_name].split()
    schema = pa.schema(
        zip(
            ddl_tokens[::2],
            (ARROW_TYPES[dtype.rstrip(",")] for dtype in ddl_tokens[1::2]),
            strict=True,
        )
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_path(str(folder), table_name))


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Generate every input table and write it to ``folder``."""
    generator = _TableGenerator(seed)
    for table_name in SCHEMAS:
        write_table(folder, table_name, getattr(generator, table_name)())
    return str(folder)


class _ValueGenerator(random.Random):
    """Generate random values, rows and file contents."""

    def mostly(self, default, edge_cases: list, share: float = 0.08):
        return self.choice(edge_cases) if self.random() < share else default

    def time(self, hours: int = 40) -> datetime:
        jitter = self.choice([0, 0, 1, -1, 20_000_000])
        return START + timedelta(
            seconds=self.randrange(0, hours * 3600, 1200), microseconds=jitter
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)

    def order_texts(self) -> list:
        choices_by_type = {
            "string": ("x", TEXTS),
            "long": ("2", INTEGERS),
            "double": ("12.5", DECIMALS),
        }
        values = [
            self.mostly(*choices_by_type[field.kind], share=0.04)
            for field in FEED.fields
        ]
        values[FEED.names.index("order_id")] = self.mostly(
            str(self.randrange(80)), INTEGERS
        )
        return values

    def order(self) -> tuple:
        strings = [self.mostly("x", TEXTS, 0.03) for _ in range(5)]
        order_date, ship_date = (self.mostly("2/3/2024", DATES, 0.06) for _ in range(2))
        amounts = [
            self.mostly(Decimal(default), AMOUNTS, 0.03)
            for default in ("12.5", "10", "25", "20", "5")
        ]
        order_id = self.mostly(self.randrange(150), [None, 0], 0.15)
        return (
            *strings,
            order_date,
            order_id,
            ship_date,
            self.mostly(2, [None, -2, 2**63 - 1], 0.03),
            *amounts,
        )

    def record_texts(self, type_codes: str) -> list:
        choices_by_type = {
            "l": ("1", INTEGERS),
            "s": ("x", TEXTS),
            "d": ("1.5", DECIMALS),
        }
        record_id = self.mostly(str(self.randrange(60)), INTEGERS)
        return [
            record_id,
            *(self.mostly(*choices_by_type[code], share=0.12) for code in type_codes),
        ]

    def csv_line(self, fields: list) -> str:
        def format_field(text: str) -> str:
            needs_quotes = "," in text or '"' in text or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(format_field(field or "") for field in fields)

    def csv_file(self, columns: list[str], make_row: Callable[[], list]) -> str:
        uppercase_header = [name.upper().replace("_", " ") for name in columns]
        headers = [
            uppercase_header,
            columns[::-1],
            columns[1:],
            [*columns, columns[0]],
            [*columns, None],
            make_row(),
        ]
        lines = [self.csv_line(self.mostly(columns, headers, 0.3))]
        for _ in range(self.randrange(25)):
            row = make_row()
            edge_cases = [
                "",
                " ",
                ",",
                self.csv_line(row[:-1]),
                self.csv_line([*row, "x"]),
                lines[0],
            ]
            lines.append(self.mostly(self.csv_line(row), edge_cases))
        newline = self.choice(["\n", "\r\n"])
        return self.mostly(
            self.choice(["", newline * 2])
            + newline.join(lines)
            + self.choice(["", newline]),
            ["", newline],
        )

    def json_object(self, fields: dict[str, str]) -> str:
        entries = [
            f'"{self.mostly(name, [name.upper()], 0.02)}": {value}'
            for name, value in fields.items()
        ]
        return "{" + ", ".join(entry for entry in entries if self.random() > 0.02) + "}"

    def json_record(self, columns: list[str], type_codes: str) -> str:
        string_edge_cases = JSON_VALUES + [
            json.dumps(text, ensure_ascii=self.random() < 0.5) for text in TEXTS
        ]
        numeric_edge_cases = string_edge_cases + JSON_NUMBERS
        choices_by_type = {
            "l": ("1", numeric_edge_cases),
            "s": ('"x"', string_edge_cases),
            "d": ("1.5", numeric_edge_cases),
        }
        values = [
            self.mostly(str(self.randrange(60)), numeric_edge_cases),
            *(self.mostly(*choices_by_type[code]) for code in type_codes),
        ]
        return self.json_object(dict(zip(columns, values, strict=True)))

    def json_order(self) -> str:
        values = [
            self.mostly(json.dumps(text), JSON_VALUES, 0.01)
            for text in self.order_texts()
        ]
        return self.json_object(dict(zip(FEED.names, values, strict=True)))

    def json_lines_file(self) -> str:
        records = [
            self.json_record(CODED_NAMES, "lssdd") for _ in range(self.randrange(25))
        ]
        return self.choice(["\n", "\r\n"]).join(
            self.mostly(record, BROKEN_JSON, 0.15) for record in records
        )

    def json_document(self, make_object: Callable[[], str]) -> str:
        document = (
            "[\n"
            + ",\r\n".join(make_object() for _ in range(self.randrange(15)))
            + "\n]\n"
        )
        return self.mostly(
            document, [make_object(), document[:-3], *self.sample(BROKEN_JSON, 6)], 0.4
        )

    def run_properties(self, run_index: int) -> str | None:
        edge_cases = [
            "null",
            '""',
            '"007"',
            "5",
            "5.5",
            '" 5"',
            '"5\\n"',
            '"0"',
            '"1234567890"',
            '"CSV"',
            '"l1000"',
            '"l0"',
        ]
        edge_cases += ['{"a":[1,"b"]}']
        defaults = {
            "TestName": "t",
            "TestRows": self.choice(["10", "30", "999999999"]),
            "TestColumns": "5",
            "TestSchema": self.choice(["l1s2d2", "s01b12l0"]),
            "TestPrimaryKeys": "1",
            "TestMaxStrLen": "064",
            "TestOutdir": f"fakedata/t{self.randrange(4)}/",
            "TestFormat": self.mostly("csv", ["json", "parquet"], 0.2),
            "TestSource": "files",
            "TestTarget": self.mostly("warehouse", ["files"], 0.2),
        } | {
            job: self.mostly(f"{job}{run_index}", ["load_a0", "purged"]) for job in JOBS
        }
        text = self.json_object(
            {
                name: self.mostly(json.dumps(value), edge_cases, 0.04)
                for name, value in defaults.items()
            }
        )
        duplicate_key_cases = [
            text[:-1] + ', "TestRows": null}',
            text[:-1] + ', "TestName": "u"}',
        ]
        return self.mostly(text, [None, text + "x", f"[{text}]", *duplicate_key_cases])


class _TableGenerator(_ValueGenerator):
    """Generate rows for the input tables, with one method per table."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.files = {
            "loose.csv": "a",
            "other/x.json": "{}",
            "sales/x.CSV": "a",
            "fakedata/t0/csv/baseline": "",
        }
        self.files["/x"] = "\r"
        for i in range(40):
            test_dir = f"fakedata/t{i % 3}"
            csv_text = self.csv_file(CODED_NAMES, lambda: self.record_texts("lssdd"))
            self.files |= {
                f"{test_dir}/json/baseline/{i}.json": self.json_lines_file(),
                f"{test_dir}/csv/baseline/baseline/{i}.csv": csv_text,
                f"plain/{i}.csv": self.csv_file(
                    CODED_NAMES[:5], lambda: self.record_texts("llss")
                ),
                f"sales/a b/{i}.csv": self.csv_file(FEED.names, self.order_texts),
                f"sales/{i}.json": self.json_document(self.json_order),
                f"legacy/{i}.json": self.json_document(
                    lambda: self.json_record(LEGACY_NAMES, "ssd")
                ),
            }

    def landing_files(self) -> list[tuple]:
        folders = ("sales", "fakedata", "legacy")
        empty_files = [
            (f"{folder}/empty.{ext}", 3, START, "")
            for folder in folders
            for ext in ("csv", "json")
        ]
        return empty_files + [
            (path, self.choice([-1, 2, 5, 9]), self.time(), text)
            for path, text in self.files.items()
        ]

    def repaired_files(self) -> list[tuple]:
        original_paths = [
            path
            for path in self.files
            if path.startswith("fakedata/t0/") and "." in path
        ]
        rows = []
        for repair_id in range(60):
            original_path = self.choice(original_paths)
            lines = self.files[original_path].split("\n")
            repaired_lines = [
                self.csv_line(self.record_texts("lssdd")) for _ in range(3)
            ]
            text = "\n".join(
                lines[:1] + self.choices(lines + repaired_lines, k=20)
            ).replace(",1.5,", ',"1.50",')
            referenced_path = self.mostly(original_path, [None, "fakedata/gone.csv"])
            rows.append(
                (
                    repair_id,
                    f"mended/{repair_id % 50}.csv",
                    referenced_path,
                    self.choice([2, 5, 9, 11]),
                    START,
                    text,
                )
            )
        return rows

    def file_notices(self) -> list[tuple]:
        paths = [
            self.mostly(self.choice(list(self.files)), [None, "", "fakedata/gone.csv"])
            for _ in range(250)
        ]
        return self.with_repeats(
            [(f"m{i}", path, None, self.time()) for i, path in enumerate(paths)]
        )

    def order_feed(self) -> list[tuple]:
        rows = [(*self.order_texts(), self.choice([1, 2, 5, 7])) for _ in range(500)]
        return self.with_repeats([*rows, (*[None] * 14, 8), (*["7\n"] * 14, 3)])

    def test_records(self) -> list[tuple]:
        rows = [(None, None, None, None, None, None, None, 4)]
        for _ in range(600):
            key = self.mostly(
                self.randrange(60), [None, 2**63 - 1, -(2**63)]
            ), self.mostly(1, [None, 2])
            strings = self.mostly("x", TEXTS), self.mostly("x", TEXTS)
            doubles = self.mostly(1.5, DOUBLES), self.mostly(0.0, DOUBLES)
            rows.append(
                (
                    *key,
                    *strings,
                    *doubles,
                    self.mostly(True, [None, False]),
                    self.randrange(1, 22, 2),
                )
            )
        return self.with_repeats(rows)

    def order_stage(self) -> list[tuple]:
        return self.with_repeats([self.order() for _ in range(200)])

    def order_history(self) -> list[tuple]:
        rows = []
        for _ in range(600):
            batch_in = self.choice([1, 10, 11, 12, 13, 14, 20, 21, 24])
            batch_out = self.choice(
                [
                    OPEN_BATCH_ID,
                    OPEN_BATCH_ID,
                    batch_in,
                    batch_in,
                    batch_in + 1,
                    batch_in + 7,
                    batch_in - 1,
                    batch_in - 3,
                ]
            )
            rows.append(
                (
                    batch_in,
                    batch_out,
                    *self.order(),
                    self.mostly(str(self.random()), [None, ""], 0.15),
                )
            )
        return self.with_repeats(rows)

    def batch_log(self) -> list[tuple]:
        rows = [("ORDER_HISTORY", 23, START, START, None, "INITIALIZED")]
        for _ in range(80):
            table_name = self.choice(
                [
                    "ORDER_HISTORY",
                    "order_history",
                    "FIRST_LOAD",
                    f"T{self.randrange(9)}",
                ]
            )
            start = self.time(20)
            duration = timedelta(minutes=self.choice([-20, 0, 20, 200]))
            end = self.mostly(start + duration, [None, datetime(2024, 4, 2)], 0.2)
            status = self.choice(["DONE", "DONE", "INITIALIZED", "done"])
            rows.append((table_name, self.randrange(1, 22), start, start, end, status))
        return self.with_repeats(rows)

    def workflow_nodes(self) -> list[tuple]:
        jobs = [(workflow, "JOB", job) for workflow in ("w1", "w2") for job in JOBS]
        return self.with_repeats(
            [*jobs, ("w1", "TRIGGER", "load_c"), ("w3", "job", "load_a")]
        )

    def job_defs(self) -> list[tuple]:
        arguments_by_job = {
            "load_a": '{"--job-language": "x", "--job-language": "scala"}',
            "load_b": None,
            "Load_A": '{"--job-language": ""}',
            "metrics_collector_job": "{",
            "performance_test_adhoc": '{"--job-language": null}',
        }
        return [
            (
                job,
                arguments_json,
                "3.0",
                self.choice([None, "small"]),
                self.choice([None, 2, 2**31 - 1]),
            )
            for job, arguments_json in arguments_by_job.items()
        ]

    def workflow_runs(self) -> list[tuple]:
        rows = []
        for i in range(120):
            workflow = self.choice(["w1", "w1", "w2", "w3"])
            collected_at = self.mostly(self.time(), [None])
            properties = self.run_properties(i)
            # Start the 30-row tests last, so the latest runs have neither the smallest nor the largest row count.
            started_at = START + timedelta(
                hours='"TestRows": "30"' in (properties or "")
            )
            rows.append((f"wr{i}", workflow, started_at, collected_at, properties))
        return rows

    def job_runs(self) -> list[tuple]:
        rows = [
            (f"loop{i}", "load_a", f"loop{(i + 1) % 5}", START, 1, "FAILED")
            for i in range(5)
        ]
        for job in JOBS:
            for i in range(120):
                run_id = f"{job}{i}"
                previous_run_id = self.mostly(
                    f"{job}{i - 1}",
                    [None, None, "purged", "loop0", run_id, "load_b7"],
                    0.06,
                )
                started_at = self.time(4) + timedelta(
                    days=self.choice([0, 0, 0, self.randrange(20)])
                )
                duration_seconds = self.mostly(
                    self.choice([10, 11, 15, 16, 40]), [None, 0, 2**31 - 1]
                )
                rows.append(
                    (
                        run_id,
                        job,
                        previous_run_id,
                        started_at,
                        duration_seconds,
                        self.mostly("SUCCEEDED", ["FAILED"]),
                    )
                )
        return rows

    def metric_points(self) -> list[tuple]:
        edge_cases = (
            [None, "ALL"],
            [None, "load_a"],
            ["etl"],
            ["other"],
            [None, "gauge", "count"],
            [None, "xyz=abc"],
        )
        rows = []
        for _ in range(6000):
            job = self.choice(JOBS[:3])
            metric = self.choice(COLLECTED_METRICS)
            measured_at = self.time()
            series_key = (
                f"{job}{self.choice([0, self.randrange(25)])}",
                job,
                "Etl",
                metric.name,
                metric.type,
                None,
            )
            series_key = self.mostly(
                series_key, [(None, None, "Etl", "CUSTOM_1", "count", "xyz=ABC")]
            )
            series_key = [
                self.mostly(default, cases, 0.03)
                for default, cases in zip(series_key, edge_cases, strict=True)
            ]
            received_at = measured_at + timedelta(
                seconds=self.choice([5, 5, 10800, 10801, -90000])
            )
            value = self.mostly(
                self.choice([0.25, 5.0, 10.0]),
                [None, -0.0, -3.0, float("nan"), float("inf")],
            )
            rows.append((*series_key, measured_at, received_at, value))
        return self.with_repeats(rows)
