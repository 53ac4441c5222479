"""Relational DataFrame helpers shared by several operators."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int | None,
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as `rank_col` and keep the top `k` rows, or all rows if `k` is None.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `k` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Reshape from wide to long format. Unlike `unpivot`, this preserves the partitioning of `df`."""
    pairs = (
        F.struct(F.lit(name).alias(label_col), column.alias(value_col))
        for name, column in values.items()
    )
    return df.select(*id_cols, F.inline(F.array(*pairs)))


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up a name by zero-based index, for labeling the elements of an exploded array."""
    return F.get(
        F.from_json(F.lit(json.dumps(list(names))), "array<string>"), index_col
    )


def with_non_inlined_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace `columns`, given as SQL expressions, so they are not inlined into downstream lambdas.

    With a plain projection the optimizer may inline an expression into a lambda, which would then
    recompute a whole array for each element. Generator output is never inlined.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return df.selectExpr(
        *(name for name in df.columns if name not in columns),
        f"inline(array(struct({fields})))",
    )
