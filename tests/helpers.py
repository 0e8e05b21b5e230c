"""Helpers for building input tables and comparing results."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sweepframe.sources.outputs import Output
from sweepframe.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def write_table(folder, name, *parts):
    """Append one Parquet file per part to a table. Rows are dicts; missing columns are written as null."""
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    for rows in parts:
        pq.write_table(
            pa.Table.from_pylist(rows, schema), path / f"{uuid.uuid4().hex}.parquet"
        )


def load_table(folder, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def published(spark, folder, name, format="parquet"):
    """Read the latest published version of a job output."""
    return Output(spark, f"{folder}/{name}", format).latest()


def run_sql(folder, statement):
    """Run DuckDB SQL against a directory of input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(
                "loaded", pq.read_table(Path(folder, f"{name}.parquet"))
            )
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
        return connection.sql(statement).to_arrow_table()


def finite(value):
    return value is not None and math.isfinite(value)


def to_tuples(rows):
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _is_close(a, b, rel, abs):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, rel, abs) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=rel, abs_tol=abs
        )
    return a == b


def _sort_key(row):
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def assert_same_rows(actual, expected, rel=1e-9, abs=1e-12):
    """Assert that rows match, ignoring order. Floats are compared within tolerance; NaN equals NaN but not null."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            list(actual_row), list(expected_row), rel, abs
        ), f"{actual_row} != {expected_row}"
