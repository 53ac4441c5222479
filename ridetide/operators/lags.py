"""Compute lagged values of a series by array indexing.

Window functions make one pass per lag, and a feature table has over 50 lags. Instead, each series is stored
as an array and split into daily blocks. Each block includes only the lookback values it needs, so a lag
is a single array access and no sort is required.
"""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame

from ridetide.functions.numeric import row_mean, row_stddev
from ridetide.operators.relational import with_non_inlined_columns
from ridetide.periods import DAY

# Lags for the same hour in each of the previous three days and previous four weeks.
DAILY_LAGS = (24, 48, 72)
WEEKLY_LAGS = (168, 336, 504, 672)

# Column names for the mean and sample standard deviation of each set of lags.
LAG_STATISTICS = {
    DAILY_LAGS: ("rolling_avg_24_48_72_lags", "std_24_48_72_lags"),
    WEEKLY_LAGS: ("rolling_avg_w1_w4_lags", "std_w1_w4_lags"),
}


def lag_names(lags: Iterable[int]) -> list[str]:
    return [f"lag_{k}" for k in lags]


class LagReader:
    """Explodes a `counts` array into one row per position, with access to the configured `lags`.

    A negative lag is a lead. Null counts are read as 0, and out-of-bounds positions as null.
    """

    # Helper columns that `lag` requires on each exploded row.
    COLUMNS = ("past", "step")

    def __init__(self, lags: Iterable[int]) -> None:
        self._offsets = sorted({step - k for k in lags for step in range(DAY)})

    def unroll(self, slices_df: DataFrame, entries_sql: str = "counts") -> DataFrame:
        """Explode the array expression `entries_sql` into one `entry` row per `position` in [`start`, `stop`)."""
        passthrough_cols = [
            name
            for name in slices_df.columns
            if name not in ("counts", "start", "stop")
        ]
        left_pad = -min([0, *self._offsets])
        right_pad = max([0, *self._offsets])
        padded_sql = (
            f"concat(array_repeat(bigint(NULL), {left_pad}), transform(counts, y -> coalesce(y, 0)),"
            f" array_repeat(bigint(NULL), {right_pad}))"
        )
        lookback_sql = ", ".join(
            f"slice(padded, base + {left_pad + offset + 1}, {length})"
            for offset, length in self._runs()
        )
        block_sql = f"base, slice(entries, base + 1, least({DAY}, stop - base)) AS block, concat({lookback_sql}) AS past"
        return (
            with_non_inlined_columns(
                slices_df.where("start < stop"), padded=padded_sql, entries=entries_sql
            )
            .selectExpr(
                *passthrough_cols,
                f"inline(transform(sequence(start, stop - 1, {DAY}), base -> struct({block_sql})))",
            )
            .selectExpr(
                *passthrough_cols, "base", "past", "posexplode(block) AS (step, entry)"
            )
            .selectExpr(
                *passthrough_cols, "base + step AS position", "entry", *self.COLUMNS
            )
        )

    def lag(self, k: int) -> str:
        """Return a SQL expression for the count `k` positions before an exploded row."""
        return f"get(past, step + {self._offsets.index(-k)})"

    def mean(self, lags: Iterable[int]) -> Column:
        """Return the mean of the values at `lags`, ignoring any that fall outside the series."""
        return row_mean([self.lag(k) for k in lags])

    def statistics(self, lags: tuple[int, ...]) -> dict[str, Column]:
        """Return the mean and sample standard deviation for a lag set in `LAG_STATISTICS`, keyed by column name."""
        return dict(
            zip(
                LAG_STATISTICS[lags],
                (self.mean(lags), row_stddev([self.lag(k) for k in lags])),
            )
        )

    def _runs(self) -> list[tuple[int, int]]:
        """Return the start offset and length of each run of consecutive offsets."""
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(self._offsets), lambda item: item[1] - item[0]
            )
        )
        return [(run[0][1], len(run)) for run in runs]
