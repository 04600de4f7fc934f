"""Helpers for building small inputs and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.session import build_session
from loadledger.sources.landing import LandingTable
from loadledger.sources.tables import SCHEMAS

# Test inputs are small, so full JIT optimization would cost more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failing mid-run."""


def start_session() -> SparkSession:
    """Start a local session tuned for small inputs. Failed tasks are retried once to mimic a cluster."""
    test_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*,2]", test_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string (``name TYPE, ...``) and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession, column_func, values: Iterable, data_type: str = "STRING"
) -> list:
    """Apply a column function to each of ``values`` and return the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_func(F.col("value"))).collect()]


def make_landing_table(spark: SparkSession, files: Mapping[str, str]) -> LandingTable:
    """Create a landing table from a path-to-content mapping, with every file in delivery 1."""
    return LandingTable(
        make_df(
            spark,
            SCHEMAS["landing_files"],
            [(path, 1, None, text) for path, text in files.items()],
        )
    )


def write_texts(folder: Path, files: Mapping[str, str]) -> str:
    """Write each text verbatim to its relative path under ``folder`` and return the folder path."""
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return multiset((df.select(*columns) if columns else df).toArrow())


def multiset(table: pa.Table) -> Counter:
    """Convert an Arrow table to a multiset of row tuples, normalizing NaNs so they compare equal."""
    columns = [
        ["NaN" if _is_nan(value) else value for value in column.to_pylist()]
        for column in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. If the DataFrame has been collected, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's, ignoring row order and small floating-point errors."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = multiset(actual)
    expected_rows = multiset(expected)
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(
        missing
    ), f"only in the query: {extra[:5]}; only in the SQL: {missing[:5]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, row, expected_row)
        ), f"the query has {row}, the SQL {expected_row}"


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected
