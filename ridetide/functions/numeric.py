"""Null-aware arithmetic."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right. The result is null if any input is null."""
    return reduce(operator.add, columns)


def is_finite(term: str) -> str:
    """Return a SQL predicate that is false for both infinities and for NaN, which Spark orders above infinity."""
    return f"abs({term}) < double('inf')"


def snap_to_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace values smaller in magnitude than `tolerance` with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def _non_null_count_sql(terms: Sequence[str]) -> str:
    return " + ".join(f"int({term} IS NOT NULL)" for term in terms)


def _mean_sql(terms: Sequence[str]) -> str:
    return f"try_divide({' + '.join(f'coalesce({term}, 0D)' for term in terms)}, {_non_null_count_sql(terms)})"


def row_mean(terms: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null SQL `terms`, or null if all are null."""
    return F.expr(_mean_sql(terms))


def row_stddev(terms: Sequence[str]) -> Column:
    """Return the row-wise sample standard deviation of the non-null SQL `terms`, or null if there are fewer than two."""
    sum_of_squares = " + ".join(
        f"coalesce(pow({term} - {_mean_sql(terms)}, 2), 0)" for term in terms
    )
    return F.expr(
        f"sqrt(try_divide({sum_of_squares}, greatest({_non_null_count_sql(terms)} - 1, 0)))"
    )


def dot_product(left: str, right: str, indices: Iterable[int]) -> Column:
    """Return the dot product of two array columns over the given `indices`."""
    return F.expr(" + ".join(f"get({left}, {i}) * get({right}, {i})" for i in indices))


def without_codegen(col_name: str) -> Column:
    """Wrap a column in a no-op expression that excludes a very wide `select` from whole-stage codegen.

    Fusing around 80 expressions yields one method that the JVM JIT-compiles late or never, so it runs
    several times slower. A standalone projection still uses generated code, but split into small methods.
    """
    return F.expr(f"transform(array({col_name}), value -> value)[0] AS {col_name}")
