"""Test helpers for building small tables and comparing results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sector_signals.plans import (
    archive_sql,
    feed_sql,
    registry_sql,
    report_sql,
    search_sql,
    signals_sql,
    steps_sql,
    streams_sql,
)
from sector_signals.plans.catalog import QUERIES
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.schemas import SCHEMAS
from sector_signals.sources.stored_table import MANIFESTS_DIR

_SQL_MODULES = (
    report_sql,
    search_sql,
    feed_sql,
    archive_sql,
    registry_sql,
    signals_sql,
    streams_sql,
    steps_sql,
)

# Reference SQL for each query that has it, taken from the constant with the query's uppercased name.
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in _SQL_MODULES
    if hasattr(module, name.upper())
}

# Session configs that force small inputs through the code paths for large and skewed data.
LOW_THRESHOLDS = {
    "spark.sectorSignals.broadcastBytes": "0",
    "spark.sectorSignals.rowsPerSalt": "5",
    "spark.sectorSignals.membersPerTile": "3",
    "spark.sectorSignals.instantsPerTask": "3",
}

_JSON_COLUMNS = {"estrutura", "fonte_setorial", "teses"}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_input_file(
    folder: Path, table_name: str, rows: Iterable[dict | Sequence] | pa.Table
) -> None:
    """Append one Parquet file to an input table under ``folder``."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, SCHEMAS[table_name])
    )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, folder: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the input tables under ``folder`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = folder / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(statement)
        return list(result.columns), _sort_rows(result.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal in any order, allowing for floating-point error caused by summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, folder: Path) -> None:
    columns, expected = run_sql(statement, folder)
    assert df.columns == columns

    def normalize_json_columns(rows: list[tuple]) -> list[list]:
        return [
            [
                _normalize_json(v) if name in _JSON_COLUMNS else v
                for name, v in zip(columns, row)
            ]
            for row in rows
        ]

    assert_same_rows(
        normalize_json_columns(collect_sorted_rows(df)),
        normalize_json_columns(expected),
    )


class Stopped(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def stopping_at(table_name: str, after: int = 0) -> Iterator[None]:
    """Simulate a crash between writing and committing to a stored table, allowing ``after`` commit attempts first."""
    original_create = HadoopFiles.create
    attempts = count()

    def create_or_fail(files: HadoopFiles, location: str, text: str) -> bool:
        if f"/{table_name}/{MANIFESTS_DIR}/" in location and next(attempts) >= after:
            raise Stopped
        return original_create(files, location, text)

    with patch.object(HadoopFiles, "create", create_or_fail):
        yield


def run_checks_in_background(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Submit ``check`` with the parameters of each selected test in a module; yield a function that awaits one result.

    On small tables, query time is dominated by single-threaded planning, so several checks run concurrently.
    """
    param_sets = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        frozenset(params.items()): pool.submit(check, **params) for params in param_sets
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)


def _normalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def to_utc(value: object) -> object:
        if not isinstance(value, datetime):
            return value
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )

    def sort_key(row: tuple) -> tuple:
        sortable_values = [
            repr(value) if isinstance(value, (list, dict)) else value for value in row
        ]
        return (
            [
                (value is not None, 0 if isinstance(value, float) else value)
                for value in sortable_values
            ],
            [value for value in row if isinstance(value, float)],
        )

    return sorted((tuple(map(to_utc, row)) for row in rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
