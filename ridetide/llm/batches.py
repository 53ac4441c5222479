"""Compute columns with NumPy and Arrow, processing text in size-bounded slices."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridetide.llm.corpus import spare_name

# Intermediate arrays take about 50 times the slice size, so keep slices small for CPU cache locality.
SLICE_SIZE = 1 << 20


def sanitize_utf8(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD. Spark accepts invalid bytes, but Python rejects them."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def text_or_empty(col_name: str = "text") -> Column:
    """Apply `sanitize_utf8` to a column and replace nulls with empty strings."""
    return F.coalesce(sanitize_utf8(col_name), F.lit(""))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array at row boundaries into slices of about `slice_size` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // slice_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def to_list_array(values: Any, lengths: np.ndarray) -> pa.ListArray:
    """Group flat `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def with_computed_columns(
    df: DataFrame,
    compute_fn: Callable[..., Mapping],
    schema_ddl: str,
    *inputs: Column,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema_ddl`, which `compute_fn` returns keyed by name for each slice of `inputs`.

    Only the input columns are sent to Python, and the first one determines the slice boundaries. Output
    columns replace existing columns of the same name.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def to_struct_array(result: Mapping[str, Any]) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pa.array(result[field.name], field.type) for field in fields],
            fields=fields,
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_size):
                yield to_struct_array(compute_fn(*batch[row_slice].flatten()))

    # Wrap the UDF in explode(array(...)) so it runs once, however many filters and projections use its result.
    result_col = spare_name("result")
    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    computed_df = df.withColumn(
        result_col,
        F.explode(F.array(F.arrow_udf(process_batches, schema)(input_struct))),
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


class _CloudpickleWrapper:
    """Serialises the wrapped object with cloudpickle to include its code, which a plain broadcast omits."""

    def __init__(self, content: Any):
        self.content = content

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.content),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size so that each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
