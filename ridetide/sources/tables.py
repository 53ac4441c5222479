"""Read the input tables. Each table is a file or directory at `<data_dir>/<name>.parquet`."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ridetide.sources.schemas import INPUT_TABLES, conform_to_schema, to_ddl
from ridetide.sources.stores import DATA_FILES, empty_table, glob_paths


def table_path(data_dir: str, name: str) -> str:
    if name not in INPUT_TABLES:
        raise ValueError(
            f"Unknown table {name!r}; expected one of {', '.join(INPUT_TABLES)}"
        )
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _scan_parquet(spark: SparkSession, path: str, fallback_ddl: str) -> DataFrame:
    """Read Parquet. If schema inference hits an unreadable file, defer the error until that file is scanned."""
    try:
        return spark.read.parquet(path)
    except Py4JJavaError:
        try:
            schema = (
                spark.read.options(mergeSchema=True, ignoreCorruptFiles=True)
                .parquet(path)
                .schema
            )
        except AnalysisException:
            schema = fallback_ddl
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema.

    The stored schema is inferred and validated first, because reading with an explicit schema
    silently fills missing columns with nulls.
    """
    path = table_path(data_dir, name)
    return conform_to_schema(
        _scan_parquet(spark, path, to_ddl(INPUT_TABLES[name])), INPUT_TABLES[name], path
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Like `read_table`, but return None if the table does not exist, and fill missing columns with nulls."""
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    if not glob_paths(spark, path):
        return None
    return conform_to_schema(
        spark.read.parquet(path).unionByName(empty_table(spark, schema), True),
        schema,
        path,
    )


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a table's directory or its subdirectories.

    `maxFileAge` is raised because by default Spark skips files moved in more than a week after they were written.
    """
    path = table_path(landing_dir, name)
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name])).options(**options)
    return reader.parquet(path, pathGlobFilter=DATA_FILES, recursiveFileLookup=True)
