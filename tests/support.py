"""Helpers for building small inputs and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from curbline.layouts import column_types

NAN, INF = float("nan"), float("inf")

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; dates and timestamps may be ISO strings."""
    types = column_types(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= types.keys() for record in records)

    def coerce_value(value, dtype):
        if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
            return at(value).date() if dtype == "date" else at(value)
        return value

    return pa.table(
        {
            name: pa.array(
                [coerce_value(record.get(name), dtype) for record in records],
                ARROW_TYPES[dtype],
            )
            for name, dtype in types.items()
        }
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: str, rows: Iterable[dict | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows = collect_rows(actual)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for i, (left, right) in enumerate(zip(actual_rows, expected_rows)):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"row {i}: {left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [float if isinstance(value, float) else value for value in row]
    return repr(exact_values), repr(
        [f"{value + 0.0:.9g}" for value in row if isinstance(value, float)]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected), ordered)


def list_data_files(directory: Path) -> list[Path]:
    """Recursively list the files in a directory that Spark would read."""
    return sorted(
        path
        for path in directory.rglob("*")
        if path.is_file()
        and not any(
            part.startswith(("_", ".")) for part in path.relative_to(directory).parts
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


@contextmanager
def interrupted_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a method's ``call``-th call and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure("interrupted for the test")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="interrupted for the test"
    ):
        yield
