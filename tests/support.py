"""Helpers for building small inputs and comparing results. All countries, products and values in the tests are synthetic."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.operators.flows import select_import_lines
from tradeloom.plans.frames import literal_frame
from tradeloom.sources.schemas import OPTIONAL_TABLES, TABLE_SCHEMAS, TRADE_SCHEMA

START_TIME = datetime(2025, 1, 6, tzinfo=timezone.utc)

_DEFAULT_TRADE_ROW = {
    "row_id": None,
    "type_code": "C",
    "freq_code": "A",
    "cl_code": "HS",
    "ref_period": "2015",
    "reporter_code": "001",
    "reporter_iso": "AAA",
    "flow_code": "M",
    "partner_iso": "BBB",
    "partner2_code": "0",
    "cmd_code": "010101",
    "cmd_desc": None,
    "customs_code": "C00",
    "mot_code": "0",
    "qty_unit_code": -1,
    "qty": None,
    "net_wgt": None,
    "primary_value": 1.0,
    "is_reported": True,
    "fetched_at": START_TIME,
}


def hours_after_start(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def make_trade_rows(*overrides: Mapping) -> list[tuple]:
    """Build one trade row per mapping of overrides to the default values, with row IDs starting at 1."""
    return [
        tuple({**_DEFAULT_TRADE_ROW, "row_id": row_id, **override}.values())
        for row_id, override in enumerate(overrides, 1)
    ]


def make_trade_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return literal_frame(spark, make_trade_rows(*overrides), TRADE_SCHEMA)


def make_imports_df(spark: SparkSession, flows: Iterable[tuple]) -> DataFrame:
    """Build import lines from (year, exporter, importer, product, value) tuples."""
    columns = ("ref_period", "partner_iso", "reporter_iso", "cmd_code", "primary_value")
    return select_import_lines(
        make_trade_df(
            spark, *(dict(zip(columns, (str(year), *rest))) for year, *rest in flows)
        )
    )


def write_rows(path: Path, rows: Iterable[tuple], schema: str) -> None:
    """Write rows as a single Parquet file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls last."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {str(path): path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def precompute_test_results(
    request: pytest.FixtureRequest, run_job: Callable[..., DataFrame]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job(**params)`` for each selected test in a module and yield the futures keyed by test ID.

    A tiny Spark job uses little more than one core, so running a few concurrently speeds up tests that cover all jobs.
    """
    pool = ThreadPoolExecutor(4)
    tests = [item for item in request.session.items if item.module is request.module]
    yield {
        test.nodeid: pool.submit(
            lambda params: run_job(**params).toArrow(), test.callspec.params
        )
        for test in tests
    }
    pool.shutdown(cancel_futures=True)


def query_to_arrow(query: str, data_dir: str, *extra_tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*TABLE_SCHEMAS, *OPTIONAL_TABLES, *extra_tables):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return query_to_arrow(query, data_dir).to_pandas()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a relative tolerance."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    actual_table, expected_table = _sort_table(actual_table), _sort_table(
        expected_table
    )
    for name, left, right in zip(
        actual_table.column_names, actual_table.columns, expected_table.columns
    ):
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance / 100, err_msg=name
            )
            left, right = left.is_null(), right.is_null()
        assert left.equals(right) or left.to_pylist() == right.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floats last so rounding errors cannot reorder rows with different keys."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(pc.field(field.name), "ascending") for field in sort_fields])
