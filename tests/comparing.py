"""Helpers for running jobs and comparing their output with reference results."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ridetide.cli import discover_jobs
from ridetide.sources.schemas import INPUT_TABLES


@contextmanager
def running(
    calls: Mapping[Hashable, Callable[[], Any]],
) -> Iterator[dict[Hashable, Future]]:
    """Submit the calls to a thread pool and yield their futures by key.

    Jobs on small tables spend most of their time waiting, so several run concurrently.
    """
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(call) for name, call in calls.items()}
        pool.shutdown(cancel_futures=True)


def running_jobs(
    spark: SparkSession, data_dir: str, job_names: Iterable[str]
) -> AbstractContextManager:
    """Return a context manager that runs the jobs concurrently and yields Arrow table futures by job name."""
    return running(
        {
            name: lambda job=discover_jobs()[name]: job(spark, data_dir).toArrow()
            for name in job_names
        }
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = f"{path}/**/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-nested columns, with floats last so that rounding errors do not reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by `tolerance`."""
    actual, expected = (
        _sort_rows(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, f"{name}: {left.type} is not {right.type}"
        assert left.is_null().equals(right.is_null()), f"{name}: the nulls differ"
        if pa.types.is_floating(left.type):
            arrays = (column.to_numpy(zero_copy_only=False) for column in (left, right))
            np.testing.assert_allclose(
                *arrays, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left.equals(right), f"{name}: {left.diff(right)[:500]}"


def assert_close(actual, expected, tolerance: float = 1e-7) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, float),
        np.asarray(expected, float),
        rtol=tolerance,
        atol=tolerance,
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def list_data_files(directory: Path) -> set[Path]:
    """Return the relative paths of all Parquet files under `directory`. Each write generates new file names."""
    return {path.relative_to(directory) for path in directory.rglob("*.parquet")}
