"""Helpers for writing and reading test tables and comparing results with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from letwatch.queries import sql
from letwatch.sources.tables import SCHEMAS
from tests.made_up import AREA_MAPPING_ROWS


class SimulatedCrash(Exception):
    """Simulates the process being killed at the point where this is raised."""


@contextmanager
def inject_crash(owner: object, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch `method` to raise `SimulatedCrash` after `after_calls` calls; assert the block fails."""
    original, calls = getattr(owner, method), count()

    def call_or_crash(*args: object, **kwargs: object) -> object:
        if next(calls) >= after_calls:
            raise SimulatedCrash(f"stopped in {method}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, call_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=f"stopped in {method}"
        ):
            yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark session configs, resetting them to their defaults on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_input_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for a small default area mapping."""
    folder.mkdir(exist_ok=True)
    rows_by_table = {"area_mapping": AREA_MAPPING_ROWS} | tables
    for table in SCHEMAS:
        parquet.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def read_table(data_dir: str, table: str) -> list[dict]:
    return parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected_df.collect()))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates, with a 1e-9 float tolerance."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(map(tuple, actual))
    )
    expected_rows = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def run_sql_query(name: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run the named query's SQL in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        cursor = connection.execute(sql.build_statement(name))
        return [column[0] for column in cursor.description], cursor.fetchall()


def fetch_sql_records(name: str, data_dir: str | Path) -> list[dict]:
    columns, rows = run_sql_query(name, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
