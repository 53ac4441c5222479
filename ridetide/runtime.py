"""Spark runtime helpers for shared storage, checkpointing, repartitioning and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Tasks per core for light steps (milliseconds per key) and heavy steps such as training (seconds per key).
LIGHT_TASKS_PER_CORE = 2
HEAVY_TASKS_PER_CORE = 6

# Cap the size of generated methods: the JVM takes seconds to compile larger ones, such as a feature table scan.
RECOMMENDED_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "4000"}


def start_session(name: str) -> SparkSession:
    """Get or create a SparkSession with `RECOMMENDED_SETTINGS`. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName(f"ridetide {name}")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ridetide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/ridetide-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    # Re-alias the columns so the result can be joined back to its source without self-join ambiguity.
    return df.toDF(*df.columns).checkpoint()


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` to executor disks for reuse within the context.

    Unlike `materialize`, this preserves partitioning. Partitions lost to executor failure are recomputed.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache now: only queries planned afterwards can see its partitioning.
        df.count()
        yield df
    finally:
        df.unpersist()


def spread(
    df: DataFrame,
    *keys: str,
    tasks_per_core: int = LIGHT_TASKS_PER_CORE,
    min_tasks: int = 1,
) -> DataFrame:
    """Hash-partition `df` by `keys` across all cores, into at least `min_tasks` partitions.

    Use before work that is compute-heavy relative to its data size, as adaptive query execution sizes
    partitions by bytes and would otherwise coalesce them. Downstream aggregations and joins on the same
    keys reuse the partitioning.
    """
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    min_partitions = int(shuffle_partitions) if shuffle_partitions.isdigit() else 1
    return df.repartition(
        max(
            min_partitions,
            min_tasks,
            tasks_per_core * spark.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
