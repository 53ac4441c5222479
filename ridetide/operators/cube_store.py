"""Persist the cube with one partition per source file, supporting retries, resumable runs and file revisions.

Data is partitioned by source file rather than by trip date, so an out-of-range timestamp can
never overwrite another month.
"""

import logging
import operator
import re
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.operators.cube import build_od_cube
from ridetide.operators.trips import FILE_KEY, accepted_trips, union_feeds
from ridetide.runtime import materialize
from ridetide.sources import stores
from ridetide.sources.feeds import RawFeeds
from ridetide.sources.schemas import FILE_MONTH_SCHEMA, OD_CUBE_SCHEMA
from ridetide.sources.zones import Zones

log = logging.getLogger(__name__)

PROCESSED_FILES_SCHEMA = {
    **FILE_MONTH_SCHEMA,
    "feed": "string",
    "run_number": "int",
    "raw_rows": "bigint",
}
FILE_REVISIONS_SCHEMA = {
    **FILE_MONTH_SCHEMA,
    "feed": "string",
    "issued_at": "timestamp_ntz",
    "is_applied": "boolean",
}

# Broadcast file lists up to this size, which take a few megabytes at most.
MAX_BROADCAST_FILES = 100_000

# Extract the failing file's path from a Spark read error, and its month partition, if any, from that path.
_READ_ERROR_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+?)\.\s"
)
_MONTH_PARTITION_PATTERN = re.compile(r"/file_year=(\d+)/file_month=(\d+)/")


class IngestError(RuntimeError):
    """Raised when a source file cannot be ingested after all retries."""


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of attempts per file, including the first, and the delay between them."""

    attempts: int = 20
    delay_seconds: float = 30.0

    def run(
        self, action: Callable[[], Any], description: str, first_attempt: int = 1
    ) -> Any:
        """Run `action`, retrying on Spark job failures. Analysis errors mean an invalid query and are not retried."""
        attempt = first_attempt
        while True:
            try:
                return action()
            except AnalysisException:
                raise
            except (Py4JJavaError, PySparkException) as error:
                if attempt >= self.attempts:
                    raise IngestError(
                        f"Gave up on {description} after {attempt} attempt(s): {error}"
                    ) from error
                log.warning("Attempt %d at %s failed", attempt, description)
            time.sleep(self.delay_seconds)
            attempt += 1


class SourceFile(NamedTuple):
    file_year: int
    file_month: int
    feed: str
    raw_rows: int

    def __str__(self) -> str:
        return f"{self.feed} {self.file_year}-{self.file_month:02d}"


def filter_feeds_by_files(
    feeds: RawFeeds, files: Sequence, *, others: bool = False
) -> RawFeeds:
    """Filter the feeds to the given monthly files, or exclude them if `others` is set, using predicate pushdown."""

    def filter_feed(name: str) -> DataFrame:
        months_by_year: dict[int, list[int]] = {}
        for file in files:
            if file.feed == name:
                months_by_year.setdefault(file.file_year, []).append(file.file_month)
        predicates = (
            (F.col("file_year") == year) & F.col("file_month").isin(months)
            for year, months in months_by_year.items()
        )
        is_listed = reduce(operator.or_, predicates, F.lit(False))
        return feeds[name].where(~is_listed if others else is_listed)

    return {name: filter_feed(name) for name in feeds}


def _list_files(feeds: RawFeeds) -> list[SourceFile]:
    """List the non-empty monthly files. For tables partitioned by month, this reads only the file footers."""
    return sorted(
        SourceFile(*row)
        for row in union_feeds(feeds).groupBy(*FILE_KEY).count().collect()
    )


def _exclude_path(feeds: RawFeeds, path: str) -> RawFeeds:
    """Exclude the month partition containing `path`, or its entire feed if the path has no month partition."""
    match = _MONTH_PARTITION_PATTERN.search(path)
    predicate = (
        f"NOT (file_year = {match[1]} AND file_month = {match[2]})"
        if match
        else "false"
    )
    return {
        name: df.where(predicate) if path in df.inputFiles() else df
        for name, df in feeds.items()
    }


@dataclass(frozen=True)
class CubeStore:
    """Storage for the monthly and yearly cubes and their ingestion metadata under `root`.

    File lists are collected to the driver, since there are at most 48 files per year.
    """

    spark: SparkSession
    root: str
    retry: RetryPolicy = RetryPolicy()

    def monthly(self, years: Sequence[int] = ()) -> DataFrame:
        """Load the monthly cubes for `years`, or for all years by default."""
        year_glob = (
            stores.partition_glob("file_year", years) if years else "file_year=*"
        )
        return stores.load(
            self.spark,
            f"{self.root}/monthly_cubes",
            OD_CUBE_SCHEMA,
            f"{year_glob}/file_month=*/feed=*",
        )

    def yearly(self) -> DataFrame:
        """Load the yearly cubes; `file_year` is inferred from the partition path."""
        return stores.load(
            self.spark, f"{self.root}/yearly_cubes", OD_CUBE_SCHEMA, "file_year=*"
        )

    def years(self, table: str) -> list[int]:
        """List the years with a partition in `monthly_cubes` or `yearly_cubes`, including empty partitions."""
        partition_paths = stores.glob_paths(
            self.spark, f"{self.root}/{table}/file_year=*"
        )
        return sorted(int(path.rpartition("=")[2]) for path in partition_paths)

    def finished_files(self) -> DataFrame:
        return stores.load(
            self.spark, f"{self.root}/finished_files", PROCESSED_FILES_SCHEMA
        )

    def progress(self) -> DataFrame:
        """Return the run number, raw row count, cube row count and trip count for each processed file."""
        aggregates = F.count("*").alias("cube_rows"), F.sum("num_txns").alias(
            "num_txns"
        )
        partition_stats = self.monthly().groupBy(*FILE_KEY).agg(*aggregates)
        report = (
            self.finished_files()
            .join(partition_stats, list(FILE_KEY), "left")
            .fillna(0, ["cube_rows", "num_txns"])
        )
        return report.select(
            "feed",
            *FILE_MONTH_SCHEMA,
            "run_number",
            "raw_rows",
            "cube_rows",
            "num_txns",
        )

    def issues(self) -> DataFrame:
        """Return each file's latest applied revision (`holds`) and latest pending or applied revision (`claimed`)."""
        revisions = stores.load(
            self.spark, f"{self.root}/issues", FILE_REVISIONS_SCHEMA
        )
        applied_revision = F.when(F.col("is_applied"), F.col("issued_at"))
        return revisions.groupBy(*FILE_KEY).agg(
            F.max(applied_revision).alias("holds"), F.max("issued_at").alias("claimed")
        )

    def ingest(self, feeds: RawFeeds, zones: Zones) -> None:
        """Overwrite the partition of each file in `feeds`, leaving other partitions unchanged.

        Unreadable files are retried individually. If a file still fails, the readable months are written before
        an `IngestError` is raised with its path.
        """

        def write(readable_feeds: RawFeeds) -> None:
            self._write_files(
                readable_feeds, zones, cache(partial(_list_files, readable_feeds))
            )

        self._around_unreadable(feeds, write)

    def write_yearly(self, cube: DataFrame, years: Sequence[int]) -> None:
        """Overwrite the yearly partitions for `years` from `cube`, clearing any year that has no rows."""
        path = f"{self.root}/yearly_cubes"
        stores.rebuild_partitions(
            cube,
            path,
            ["file_year"],
            ["timestamp_hour"],
            lambda partition: int(partition["file_year"]) in years,
        )

    def resume(self, feeds: RawFeeds, zones: Zones) -> None:
        """Incrementally ingest unprocessed files in yearly batches.

        A file is marked as processed only after its partition is committed, so partial output from an interrupted
        run is overwritten and at most one year's work is lost. Scans skip months that are already processed.
        """
        run_number = self._begin_run()

        def ingest_pending(readable_feeds: RawFeeds) -> None:
            pending_files = _list_files(
                filter_feeds_by_files(
                    readable_feeds, self.finished_files().collect(), others=True
                )
            )
            for year in sorted({file.file_year for file in pending_files}):
                files = [file for file in pending_files if file.file_year == year]
                self._write_files(
                    filter_feeds_by_files(readable_feeds, files), zones, files.copy
                )
                records = [
                    {**file._asdict(), "run_number": run_number} for file in files
                ]
                stores.append(
                    stores.create_small_df(self.spark, records, PROCESSED_FILES_SCHEMA),
                    f"{self.root}/finished_files",
                )

        self._around_unreadable(feeds, ingest_pending)

    def apply_issues(self, feed: str, revisions_df: DataFrame, zones: Zones) -> None:
        """Apply each file's latest revision in `revisions_df`, unless a newer one is already recorded.

        A revision is logged as pending before its partition is written and as applied afterwards. This makes
        an interrupted run safe to retry and prevents an older revision from being applied in the meantime.
        """
        latest_revisions = revisions_df.groupBy(*FILE_MONTH_SCHEMA).agg(
            F.max("issued_at").alias("issued_at")
        )
        is_latest = F.isnull("claimed") | (F.col("issued_at") >= F.col("claimed"))
        pending_df = materialize(
            latest_revisions.withColumn("feed", F.lit(feed))
            .join(self.issues(), list(FILE_KEY), "left")
            .where(is_latest & ~F.col("issued_at").eqNullSafe(F.col("holds")))
        )
        pending_count = pending_df.count()
        if not pending_count:
            return
        stores.append(
            pending_df.withColumn("is_applied", F.lit(False)).select(
                *FILE_REVISIONS_SCHEMA
            ),
            f"{self.root}/issues",
        )
        lookup_df = (
            F.broadcast(pending_df)
            if pending_count <= MAX_BROADCAST_FILES
            else pending_df
        )
        self.ingest(
            {
                feed: revisions_df.join(
                    lookup_df, [*FILE_MONTH_SCHEMA, "issued_at"], "semi"
                )
            },
            zones,
        )
        stores.append(
            pending_df.withColumn("is_applied", F.lit(True)).select(
                *FILE_REVISIONS_SCHEMA
            ),
            f"{self.root}/issues",
        )

    def _begin_run(self) -> int:
        """Allocate the next run number. It is consumed even if the run processes no files."""
        path = f"{self.root}/runs"
        run_number = 1 + stores.load(self.spark, path, {"run_number": "int"}).count()
        stores.append(
            self.spark.sql(f"SELECT {run_number} AS run_number, now() AS started_at"),
            path,
        )
        return run_number

    def _around_unreadable(
        self, feeds: RawFeeds, process_feeds: Callable[[RawFeeds], None]
    ) -> None:
        """Run `process_feeds`. On a read error, retry that file alone, then rerun, excluding it if it still fails."""
        failure_counts, failed_files = Counter(), []
        while True:
            try:
                process_feeds(feeds)
                break
            except (Py4JJavaError, PySparkException) as error:
                if not (match := _READ_ERROR_PATTERN.search(str(error))):
                    raise
                path = match[1]
                failure_counts[path] += 1
                if failure_counts[path] > self.retry.attempts:
                    raise
                if failure_counts[path] == self.retry.attempts or not self._recovers(
                    path, failure_counts[path] + 1
                ):
                    feeds = _exclude_path(feeds, path)
                    failed_files.append((unquote(path), error))
        if failed_files:
            paths, errors = zip(*failed_files)
            message = f"Gave up on file {', '.join(paths)} after {self.retry.attempts} attempt(s)"
            raise IngestError(message) from errors[0]

    def _recovers(self, path: str, first_attempt: int) -> bool:
        def read() -> None:
            self.spark.read.parquet(unquote(path)).write.format("noop").mode(
                "append"
            ).save()

        try:
            self.retry.run(read, f"file {unquote(path)}", first_attempt)
        except (IngestError, AnalysisException):
            return False
        return True

    def _write_files(
        self, feeds: RawFeeds, zones: Zones, list_files: Callable[[], list[SourceFile]]
    ) -> None:
        """Write all files in one job, falling back to per-file writes on failures other than read or analysis errors.

        Files are listed lazily: after a failure, for logging, or to check whether an unwritten partition is in scope.
        """

        def write(
            batch: RawFeeds, list_batch_files: Callable[[], list[SourceFile]]
        ) -> None:
            def is_in_batch(partition: Mapping[str, str]) -> bool:
                return any(
                    partition == dict(zip(FILE_KEY, map(str, file)))
                    for file in list_batch_files()
                )

            cube = build_od_cube(accepted_trips(batch), zones)
            stores.rebuild_partitions(
                cube,
                f"{self.root}/monthly_cubes",
                FILE_KEY,
                ["timestamp_hour"],
                is_in_batch,
            )

        try:
            write(feeds, list_files)
        except (Py4JJavaError, PySparkException) as error:
            if isinstance(error, AnalysisException) or _READ_ERROR_PATTERN.search(
                str(error)
            ):
                raise
            for file in list_files():
                self.retry.run(
                    partial(write, filter_feeds_by_files(feeds, [file]), [file].copy),
                    f"file {file}",
                    first_attempt=2,
                )
        if log.isEnabledFor(logging.INFO) and (files := list_files()):
            totals_df = (
                self.monthly(sorted({file.file_year for file in files}))
                .groupBy(*FILE_KEY)
                .sum("num_txns")
            )
            accepted_counts = {row[:-1]: row[-1] for row in totals_df.collect()}
            for file in files:
                log.info(
                    "Finished %s: kept %d of %d rows",
                    file,
                    accepted_counts.get(file[:-1], 0),
                    file.raw_rows,
                )
