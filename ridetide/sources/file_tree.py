"""Read a `<year>/<Month>/` directory tree of Parquet files with schema drift in column names and types.

A single scan cannot read files that store a column with different types. Executors therefore read the
footers, files are grouped by the schema of the required columns, and each group is scanned separately.
"""

import json
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ridetide.functions.clock import MONTH_NAMES, month_number
from ridetide.sources.schemas import (
    FILE_MONTH_SCHEMA,
    Schema,
    SchemaError,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from ridetide.sources.stores import DATA_FILES, empty_table

_YEAR_MONTH_PATTERN = rf"(?i)^.*/(\d{{4}})/({'|'.join(MONTH_NAMES)})/"

# Types that Spark cannot read or would shift by a time zone, mapped to (read type, conversion expression).
_SPECIAL_TYPES = {
    "timestamp": ("timestamp_ntz", "`{}`"),
    "nanoseconds": (
        "bigint",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * (`{}` div 1000)",
    ),
    "void": ("int", "NULL"),
}


def _read_file_schema(path: str, target_schema: Schema) -> dict[str, str] | None:
    """Return a file's names and types for the target columns, or None if Arrow cannot access its file system."""
    try:
        filesystem, location = FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", quote(path, safe="/:@"))
        )
    except (pa.ArrowException, OSError):
        return None
    with pq.ParquetFile(
        location, filesystem=filesystem, coerce_int96_timestamp_unit="us"
    ) as file:
        fields = [
            field for field in file.schema_arrow if field.name.lower() in target_schema
        ]

    def to_spark_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_timestamp(arrow_type):
            return "nanoseconds" if arrow_type.unit == "ns" else "timestamp_ntz"
        return from_arrow_type(arrow_type).simpleString()

    return {field.name: to_spark_type(field.type) for field in fields}


def _serialize_schema(schema: Schema | None) -> str | None:
    return None if schema is None else json.dumps(schema, sort_keys=True)


def _group_files_by_schema(
    spark: SparkSession, root: str, file_glob: str, schema: Schema
) -> dict[str, list[str]]:
    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                layout=[
                    _serialize_schema(_read_file_schema(path, schema))
                    for path in batch.path
                ]
            )

    def read_schema_with_spark(path: str) -> str:
        """Read a file's schema with Spark. This costs one job per file, but works on any file system Spark supports."""
        columns = spark.read.parquet(_escape_glob(path)).dtypes
        return _serialize_schema(
            {name: dtype for name, dtype in columns if name.lower() in schema}
        )

    files = spark.read.load(
        root, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    paths_by_schema: dict[str, list[str]] = {}
    # Safe to collect: one short row per file is no larger than Spark's own file listing.
    for path, schema_json in (
        files.select("path")
        .mapInPandas(read_footers, "path string, layout string")
        .collect()
    ):
        if not re.match(_YEAR_MONTH_PATTERN, path):
            raise SchemaError(f"{path} lies in no <year>/<Month> folder")
        paths_by_schema.setdefault(
            schema_json or read_schema_with_spark(path), []
        ).append(path)
    return paths_by_schema


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _scan_files(
    spark: SparkSession, paths: list[str], file_schema: Schema, target_schema: Schema
) -> DataFrame:
    require_columns(file_schema, target_schema, paths[0])
    read_specs = {
        name: _SPECIAL_TYPES.get(dtype, (dtype, "`{}`"))
        for name, dtype in file_schema.items()
    }
    reader = spark.read.schema(
        to_ddl({name: dtype for name, (dtype, _) in read_specs.items()})
    )
    df = reader.parquet(*map(_escape_glob, paths))
    year, month = (
        F.regexp_extract("_metadata.file_path", _YEAR_MONTH_PATTERN, group)
        for group in (1, 2)
    )
    df = df.select(
        year.alias("file_year"),
        month_number(F.initcap(month)).alias("file_month"),
        *(
            F.expr(conversion.format(name)).alias(name)
            for name, (_, conversion) in read_specs.items()
        ),
    )
    return conform_to_schema(df, {**FILE_MONTH_SCHEMA, **target_schema}, paths[0])


def read_file_tree(
    spark: SparkSession, root: str, schema: Schema, file_glob: str = DATA_FILES
) -> DataFrame:
    """Read the `schema` columns from files under `root` that match `file_glob`, adding each file's year and month.

    Column names are matched case-insensitively, and values are cast to the declared types. Raises
    `SchemaError` with the file path if a file is missing a column.
    """
    data_schema = {
        name: dtype for name, dtype in schema.items() if name not in FILE_MONTH_SCHEMA
    }
    groups = _group_files_by_schema(spark, root, file_glob, data_schema)
    scans = [
        _scan_files(spark, paths, json.loads(schema_json), data_schema)
        for schema_json, paths in groups.items()
    ]
    return reduce(
        DataFrame.unionByName,
        scans,
        empty_table(spark, {**FILE_MONTH_SCHEMA, **data_schema}),
    )
