"""Read and write the jobs' output tables.

All writes use Spark's commit protocol, so a lost executor leaves no partial files behind,
and writes can be retried without duplicating rows.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ridetide.runtime import materialize, run_concurrently
from ridetide.sources.schemas import Schema, to_ddl

DATA_FILES = "*.{parquet,parquet.gz}"

# Higher gzip levels are slower and barely reduce the size of dictionary-encoded pages.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Delta encoding is smaller and faster than dictionary encoding for counts that change gradually.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
    "parquet.page.size": 2**17,
}

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Unlike `createDataFrame`, this starts no Python task."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob, on any file system Spark supports."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    filesystem = glob.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [status.getPath().toString() for status in filesystem.globStatus(glob) or ()]


def load(
    spark: SparkSession, path: str, schema: Schema, folders: str | None = None
) -> DataFrame:
    """Read a stored table, or only the partitions that match the glob `folders`.

    Returns an empty DataFrame if the table does not exist yet. Non-Parquet files are ignored.
    """
    matched_paths = glob_paths(spark, f"{path}/{folders}" if folders else path)
    if not matched_paths:
        return empty_table(spark, schema)
    reader = spark.read.schema(to_ddl(schema)).options(
        basePath=path, pathGlobFilter=DATA_FILES
    )
    return reader.parquet(*matched_paths).selectExpr(*(f"`{name}`" for name in schema))


def partition_glob(column: str, values: Sequence) -> str:
    """Build a glob that matches the partitions where `column` is one of `values`."""
    return f"{column}={{{','.join(str(value) for value in values)}}}"


def _build_writer(
    df: DataFrame, folders: Sequence[str], order: Sequence[str], clustered: bool
) -> DataFrameWriter:
    if not clustered:
        df = df.hint("rebalance", *folders)
    if order:
        df = df.sortWithinPartitions(*folders, *order)
    return df.write.options(**_GZIP_OPTIONS).partitionBy(*folders)


def write(
    df: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    order: Sequence[str] = (),
    *,
    clustered: bool = False,
    whole: bool = False,
    mostly_counts: bool = False,
) -> None:
    """Write gzip Parquet partitioned by `folders`, overwriting the partitions in `df`, or the entire table if `whole`.

    Rows are rebalanced first to coalesce small partitions and split skewed ones across tasks.
    Set `clustered` to skip that shuffle when `df` is already suitably partitioned, and
    `mostly_counts` to use delta encoding, which suits wide tables of hourly counts.
    """
    writer = _build_writer(df, folders, order, clustered).option(
        "partitionOverwriteMode", "static" if whole else "dynamic"
    )
    writer.options(**_DELTA_ENCODING_OPTIONS if mostly_counts else {}).mode(
        "overwrite"
    ).parquet(path)


def save(
    df: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    order: Sequence[str] = (),
    **kwargs: bool,
) -> DataFrame:
    """Call `write`, then return the stored table."""
    write(df, path, folders, order, **kwargs)
    return load(df.sparkSession, path, dict(df.dtypes))


def write_new(df: DataFrame, path: str) -> None:
    """Write gzip Parquet, failing if the path already exists."""
    _build_writer(df, (), (), clustered=True).mode("errorifexists").parquet(path)


def write_tables_concurrently(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write the tables concurrently, each to `<root>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(write, table, f"{root}/{name}") for name, table in tables.items()),
    )


def write_empty_partition(
    spark: SparkSession, path: str, schema: Schema, folder: Mapping[str, object]
) -> None:
    """Write an empty partition explicitly, since dynamic overwrite skips partitions that have no incoming rows."""
    columns = {name: dtype for name, dtype in schema.items() if name not in folder}
    write(
        empty_table(spark, columns),
        "/".join([path, *(f"{name}={value}" for name, value in folder.items())]),
    )


def rebuild_partitions(
    df: DataFrame,
    path: str,
    folders: Sequence[str],
    order: Sequence[str],
    in_scope: Callable[[Mapping[str, str]], bool],
) -> None:
    """Call `write`, then truncate the partitions that received no rows and satisfy `in_scope`.

    Every write generates new file names, so a partition whose old files remain received no rows.
    """
    spark = df.sparkSession
    file_glob = "/".join([path, *(f"{name}=*" for name in folders), DATA_FILES])
    previous_files = set(glob_paths(spark, file_glob))
    write(df, path, folders, order)
    stale_files = previous_files and previous_files.intersection(
        glob_paths(spark, file_glob)
    )
    for segments in {
        tuple(file.split("/")[-len(folders) - 1 : -1]) for file in stale_files
    }:
        partition_spec = dict(segment.split("=", 1) for segment in segments)
        if in_scope(partition_spec):
            write_empty_partition(spark, path, dict(df.dtypes), partition_spec)


def append(df: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    _build_writer(df, folders, (), clustered=False).mode("append").parquet(path)


def append_new(
    df: DataFrame, path: str, key: Sequence[str], folders: Sequence[str] = ()
) -> DataFrame:
    """Append the rows whose `key` is not already in the table, and return the stored table."""
    spark, schema = df.sparkSession, dict(df.dtypes)
    existing_keys = load(spark, path, schema).select(*key).distinct()
    append(df.join(existing_keys, list(key), "anti").select(*schema), path, folders)
    return load(spark, path, schema)


def upsert(
    df: DataFrame, path: str, key: Sequence[str], month: str, **kwargs: bool
) -> DataFrame:
    """Insert or replace rows by `key`, and return the stored table.

    The table is partitioned by the date column `month`, which must be determined by `key`.
    Only the partitions present in `df` are read and rewritten.
    """
    spark, schema = df.sparkSession, dict(df.dtypes)
    updates = materialize(df)
    months = updates.agg(F.collect_set(month)).first()[0]
    if months:
        unchanged = load(spark, path, schema, partition_glob(month, months)).join(
            updates, list(key), "anti"
        )
        write(updates.unionByName(unchanged), path, [month], key, **kwargs)
    return load(spark, path, schema)


def write_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write CSV with a header. Rows are globally sorted by `order` when the part files are read in name order."""
    df.orderBy(*order).write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def load_csv(
    spark: SparkSession, path: str, schema: Schema, *, multiline: bool = False
) -> DataFrame:
    """Read CSV, matching columns to `schema` by position and failing on malformed records.

    Only unquoted empty fields are null: `""` stays an empty string and `N/A` stays `N/A`. `multiline` allows
    line breaks in quoted fields, but prevents Spark from splitting a file across tasks.
    """
    reader = spark.read.schema(to_ddl(schema)).options(**_CSV_OPTIONS)
    return reader.csv(
        path, nullValue="\0", emptyValue="", multiLine=multiline, mode="FAILFAST"
    )
