"""Apply a NumPy function to each series, for the few computations that Spark SQL cannot express.

Spark partitions the series and transfers them as Arrow tables. A group is never larger than one series,
whose length is bounded by its date range (see `ridetide.operators.series`). Rows derived from a `Series`
are already partitioned by its keys and are not shuffled again.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ridetide.operators.series import Series

# Result of a per-series function: equal-length columns by name. An empty mapping produces no rows.
Columns = Mapping[str, Any]


def vector(table: pa.Table, name: str) -> np.ndarray:
    """Convert a numeric column to a float array, with nulls as NaN."""
    return table[name].to_numpy(zero_copy_only=False).astype(float)


def column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array and nulls as NaN."""
    values = table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1 if table.num_rows else 0)


def to_single_row(**values: Any) -> Columns:
    return {name: [value] for name, value in values.items()}


def _sort_by_time(table: pa.Table) -> pa.Table:
    return (
        table.sort_by("timestamp_hour")
        if "timestamp_hour" in table.column_names
        else table
    )


def _to_arrow(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        values = pa.FixedSizeListArray.from_arrays(
            pa.array(values.ravel()), values.shape[1]
        )
    return (
        values.cast(data_type)
        if isinstance(values, (pa.Array, pa.ChunkedArray))
        else pa.array(values, data_type)
    )


def _build_keyed_table(
    key: Sequence[pa.Scalar], columns: Columns, schema: pa.Schema
) -> pa.Table:
    if not columns:
        return schema.empty_table()
    results = [
        _to_arrow(columns[field.name], field.type) for field in list(schema)[len(key) :]
    ]
    return pa.table(
        [pa.repeat(value, len(results[0])) for value in key] + results, schema=schema
    )


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], result_ddl: str
) -> StructType:
    """Build a schema from the `keys` columns of `df`, followed by the fields in `result_ddl`."""
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    return StructType(key_fields + StructType.fromDDL(result_ddl).fields)


def per_series(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each series' rows in time order; return the keys and the columns in `result_ddl`."""
    schema = build_keyed_schema(df, keys, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(key, table):
        return _build_keyed_table(key, func(_sort_by_time(table)), arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def apply_to_series_counts(
    series: Series, func: Callable[[np.ndarray], Columns], result_ddl: str
) -> DataFrame:
    """Like `per_series`, but `func` receives only the series' hourly counts as a float array."""

    def apply_to_counts(table: pa.Table) -> Columns:
        return func(table["counts"][0].values.fill_null(0).to_numpy().astype(float))

    return per_series(
        series.rows.select(*series.keys, "counts"),
        series.keys,
        apply_to_counts,
        result_ddl,
    )


def cogroup_per_series(
    df: DataFrame,
    side_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    result_ddl: str,
    *,
    side_optional: bool = False,
) -> DataFrame:
    """Like `per_series`, but `func` also receives the matching rows of `side_df`, such as the series' model.

    Series with no matching rows in `side_df` are skipped unless `side_optional` is set.
    """
    schema = build_keyed_schema(df, keys, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_to_cogroup(key, table, side_table):
        has_inputs = table.num_rows and (side_table.num_rows or side_optional)
        return _build_keyed_table(
            key,
            func(_sort_by_time(table), side_table) if has_inputs else {},
            arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references when one DataFrame derives from the other.
    side_groups = side_df.toDF(*side_df.columns).groupBy(*keys)
    return df.groupBy(*keys).cogroup(side_groups).applyInArrow(apply_to_cogroup, schema)
