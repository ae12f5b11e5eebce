"""Test helpers for building small tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.queries.support import format_for_output
from skyledger.schemas import INPUT_TABLES
from skyledger.sources.files import SharedPath

NOW = datetime(2024, 4, 8, 12)


def ago(**duration) -> datetime:
    return NOW - timedelta(**duration)


def make_observation(
    id: int, time: datetime | None = NOW, city: str = "Aldby", **values
) -> dict:
    location = dict(city_name=city, country="Norland", latitude=50.0, longitude=10.0)
    return (
        dict(id=id, **location, timestamp=time, timestamp_utc=time, created_at=NOW)
        | values
    )


def make_response(
    id: int, body: str | None = "{}", status: int | None = 200, **values
) -> dict:
    request_fields = dict(run_at=NOW, city_key="aldby", requested_at=NOW)
    return dict(response_id=id, **request_fields, status=status, body=body) | values


def make_city(id: int, name: str = "Aldby", **values) -> dict:
    location = dict(
        country="Norland", latitude=50.0, longitude=10.0, timezone="Europe/Berlin"
    )
    return dict(id=id, city_name=name, **location, is_active=True) | values


def make_staged_record(id: int, **values) -> dict:
    location = dict(city_name="Aldby", country="Norland", latitude="50", longitude="10")
    return (
        dict(record_id=id, run_at=NOW, **location, timestamp_utc=f"{NOW.isoformat()}Z")
        | values
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow. Omitted columns are null, and naive timestamps are UTC."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def read_table(input_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
    return [
        {column: _normalize_value(value) for column, value in row.items()}
        for row in rows
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps converted to naive UTC."""
    return format_for_output(df).toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    tuples = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_row_sort_key,
    )
    return [values if len(columns) > 1 else values[0] for values in tuples]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        upstream_count = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node.nodeName() != "Exchange":
            return upstream_count
        return upstream_count + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def written_plans():
    """Yield a list that captures the physical plan of every Parquet write inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def run_sql(input_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            if Path(f"{input_dir}/{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
                )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _row_sort_key(values: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point noise cannot reorder rows."""

    def get_sort_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, round(value, 6) if isinstance(value, float) else value)

    exact_keys = [
        (0, 0) if isinstance(value, float) else get_sort_key(value) for value in values
    ]
    return exact_keys, [get_sort_key(value) for value in values]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    assert not expected or set(columns) == set(expected[0])
    sorted_actual, sorted_expected = (
        sorted(
            (tuple(row[name] for name in columns) for row in rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_publishing():
    """Simulate a job that is killed after writing all its files but before publishing them."""
    with patch.object(SharedPath, "publish_text", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        yield
