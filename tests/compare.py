"""Comparing a job's result with what is expected of it."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.schema import TABLE_SCHEMAS
from hazeline.statements import build_query


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB in which the tables of a folder are views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def to_pandas(rows: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Any table as pandas, with dates as `date` objects and instants in UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    result = table.to_pandas() if isinstance(table, pa.Table) else table.copy()
    for name in result.select_dtypes("datetimetz"):
        result[name] = result[name].dt.tz_convert("UTC").dt.as_unit("us")
    return result


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """The result of a SQL statement over the tables of a folder."""
    return to_pandas(connect_duckdb(data_dir).sql(build_query(name)).to_arrow_table())


def assert_frames_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Both have the same columns in the same order and the same rows in any order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual) == list(
        expected
    ), f"Columns {list(actual)} instead of {list(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual.empty:
        return
    inexact = list(actual.select_dtypes("float"))
    order = [name for name in actual if name not in inexact] + inexact

    def arranged(rows: pd.DataFrame) -> pd.DataFrame:
        typed = rows.astype(dict.fromkeys(inexact, float))
        return typed.loc[typed.round(6).sort_values(order).index].reset_index(drop=True)

    actual, expected = arranged(actual.reset_index(drop=True)), arranged(
        expected.reset_index(drop=True)
    )
    for name in actual:
        found, wanted = actual[name], expected[name]
        equal = (
            np.isclose(found, wanted, rtol=tolerance, atol=tolerance)
            if name in inexact
            else found == wanted
        )
        wrong = actual.index[~(equal | (found.isna() & wanted.isna()))]
        assert wrong.empty, (
            f"{name} differs in {len(wrong)} rows; the first should have {wanted[wrong[0]]!r}: "
            f"{actual.loc[wrong[0]].to_dict()}"
        )


def values(rows: DataFrame, *columns: str) -> list:
    """The given columns of all rows, sorted by them: tuples, or plain values for one column."""
    found = [
        tuple(
            cell.astimezone(UTC) if isinstance(cell, datetime) else cell for cell in row
        )
        for row in rows.orderBy(*columns).select(*columns).collect()
    ]
    return [row[0] for row in found] if len(columns) == 1 else found
