"""Test helpers for writing exports, querying them with SQL, and comparing results."""

from __future__ import annotations

import io
import json
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hubsync.sources.schemas import SCHEMAS


def _arrow_schema(table_name: str) -> pa.Schema:
    ddl = SCHEMAS[table_name].replace(":", "").replace("timestamp", "timestamptz")
    while "<" in ddl:
        head, _, tail = ddl.rpartition("<")
        inner, _, rest = tail.partition(">")
        is_array = head.endswith("array")
        ddl = f"{head[:-5]}{inner}[]{rest}" if is_array else f"{head}({inner}){rest}"
    return (
        duckdb.connect().sql(f"CREATE TABLE t ({ddl}); FROM t").to_arrow_table().schema
    )


def write_export(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted fields are null."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        table = pa.Table.from_pylist(tables.get(name, []), _arrow_schema(name))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against an export and return the result as an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _strip_timezone(value):
    if isinstance(value, dict):
        return tuple(map(_strip_timezone, value.values()))
    if isinstance(value, list):
        return tuple(map(_strip_timezone, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with naive UTC timestamps."""
    return sorted(map(_strip_timezone, _to_arrow(result).to_pylist()), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    for left, right in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        assert all(map(_values_equal, left, right)), f"{left}\nis not\n{right}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"


def read_json_lines(directory: Path) -> list[dict]:
    """Read the records from all Spark JSON part files under a directory."""
    files = sorted(directory.rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def measure_shuffle_rows(df: DataFrame) -> list[float]:
    """Run a query and return the row count of each shuffle, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return list(
        map(
            float, re.findall(r"ShuffleQueryStage .*rowCount=([^,)]+)", plan.getvalue())
        )
    )


@contextmanager
def options(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
