"""Incrementally update a stored table from a stream with arbitrarily late and out-of-order data.

Trips arrive months late, so no watermark could safely evict keys from a state store. State is stored
in Parquet instead, partitioned by day, month or year, and a batch only touches the partitions it has rows for.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.clock import to_date
from ridetide.runtime import run_concurrently
from ridetide.sources import stores

Transform = Callable[[DataFrame], DataFrame]

# Maps each numeric partition key to a batch's event dates in that partition. Both are bounded by the calendar.
DaysByPartition = Mapping[int, Sequence[date | None]]


def process_available_batches(
    stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process all new data since the last run with this `checkpoint` in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """An aggregate table stored under `root`, partitioned by the column `folder`.

    `summarise` reduces a batch to partial aggregates, `combine` merges partial aggregates while preserving their
    schema, and `finish` converts them to output rows.

    Each partition's state is stored as a snapshot in one of two alternating slots, tagged with the ID of the batch
    that wrote it. A batch merges with the latest snapshot from an earlier batch and writes to the other slot. The
    number of files read therefore does not grow with the batch count, and a replay after a failure is idempotent.
    """

    root: str
    folder: str
    summarise: Transform
    combine: Transform
    finish: Transform | None = None

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{self.root}/snapshots"
        partials = self.summarise(batch).persist()
        try:
            affected_partitions = [
                str(value)
                for value in partials.agg(F.collect_set(self.folder)).first()[0]
            ]
            if not affected_partitions:
                return
            schema = dict(partials.dtypes)
            slots = self._committed_slots(
                spark, schema[self.folder], affected_partitions, batch_id
            )
            slot_dirs = ",".join(
                f"{self.folder}={value}/slot={slot}" for value, slot in slots.items()
            )
            previous_state = (
                stores.load(spark, path, schema, f"{{{slot_dirs}}}")
                if slots
                else partials.limit(0)
            )
            combined = self.combine(partials.unionByName(previous_state))
            next_slot = (
                F.col(self.folder)
                .cast("string")
                .isin([value for value, slot in slots.items() if not slot])
            )
            metadata_columns = {
                "slot": next_slot.cast("int"),
                "batch_id": F.lit(batch_id).cast("bigint"),
            }
            snapshot = combined.withColumns(metadata_columns)
            run_concurrently(
                spark,
                lambda: stores.write(snapshot, path, [self.folder, "slot"]),
                lambda: stores.write(
                    self._finished(combined), f"{self.root}/table", [self.folder]
                ),
            )
        finally:
            partials.unpersist()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Merge all available data and return the stored table."""
        process_available_batches(stream, self.merge, f"{self.root}/checkpoint")
        empty_input = stores.empty_table(stream.sparkSession, dict(stream.dtypes))
        empty_output = self._finished(self.combine(self.summarise(empty_input)))
        return stores.load(
            stream.sparkSession, f"{self.root}/table", dict(empty_output.dtypes)
        )

    def _finished(self, combined: DataFrame) -> DataFrame:
        return self.finish(combined) if self.finish else combined

    def _committed_slots(
        self, spark: SparkSession, dtype: str, partitions: list[str], batch_id: int
    ) -> dict[str, int]:
        """Return the slot of the latest snapshot before `batch_id` for each of the `partitions` that has one."""
        schema = {self.folder: dtype, "slot": "int", "batch_id": "bigint"}
        snapshots = stores.load(
            spark,
            f"{self.root}/snapshots",
            schema,
            stores.partition_glob(self.folder, partitions),
        )
        latest = (
            snapshots.where(F.col("batch_id") < batch_id)
            .groupBy(self.folder)
            .agg(F.max_by("slot", "batch_id"))
        )
        return {str(value): slot for value, slot in latest.collect()}


def _to_day_bitmask(days: Iterable[date | None]) -> int:
    """Encode `days` as a bitmask with one bit per day of the month, using bit 0 for None."""
    return sum({1 << (day.day if day else 0) for day in days})


@dataclass(frozen=True)
class DeduplicatedTable:
    """A stream's distinct rows, stored under `root`. The partition column `folder` must be non-null and equal for duplicates.

    Each batch writes, under its own batch ID, the rows that no earlier batch stored. A replay therefore produces
    the same rows and overwrites the previous attempt. The partition path also holds a bitmask of the batch's
    event days, from the column `time`, so later batches read only the files with overlapping days. Files are
    sorted by day, so the scan can skip the other days.
    """

    root: str
    folder: str
    time: str

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        incoming = (
            batch.distinct().withColumn("event_day", to_date(self.time)).persist()
        )
        try:
            days = defaultdict(list)
            for partition, day in (
                incoming.select(self.folder, "event_day").distinct().collect()
            ):
                days[partition].append(day)
            if days:
                existing = self.stored_on(batch, days).where(
                    F.col("batch_id") < batch_id
                )
                is_duplicate = [
                    incoming[name].eqNullSafe(existing[name]) for name in batch.columns
                ]
                metadata_columns = {
                    "batch_id": F.lit(batch_id),
                    "day_bits": self._day_bits(days),
                }
                new_rows = incoming.join(existing, is_duplicate, "anti").withColumns(
                    metadata_columns
                )
                stores.write(
                    new_rows,
                    f"{self.root}/table",
                    [self.folder, *metadata_columns],
                    ["event_day"],
                )
        finally:
            incoming.unpersist()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Deduplicate and store all available data, and return the stored table."""
        process_available_batches(stream, self.merge, f"{self.root}/checkpoint")
        return self._stored(stream).drop("event_day", "batch_id", "day_bits")

    def stored_on(self, template_df: DataFrame, days: DaysByPartition) -> DataFrame:
        """Return the stored rows that are candidate duplicates for rows on the given `days`."""
        stored = self._stored(
            template_df, stores.partition_glob(self.folder, list(days))
        )
        candidates = stored.where(
            F.col("day_bits").bitwiseAND(self._day_bits(days)) != 0
        )
        dates = sorted(
            {day for partition_days in days.values() for day in partition_days if day}
        )
        return candidates.where(F.col("event_day").isin(dates) | F.isnull("event_day"))

    def _day_bits(self, days: DaysByPartition) -> Column:
        bitmasks = F.lit(
            [_to_day_bitmask(partition_days) for partition_days in days.values()]
        ).cast("array<bigint>")
        return F.map_from_arrays(F.lit(list(days)).cast("array<bigint>"), bitmasks)[
            F.col(self.folder).cast("bigint")
        ]

    def _stored(
        self, template_df: DataFrame, partition_pattern: str | None = None
    ) -> DataFrame:
        schema = {
            **dict(template_df.dtypes),
            "event_day": "date",
            "batch_id": "bigint",
            "day_bits": "bigint",
        }
        return stores.load(
            template_df.sparkSession, f"{self.root}/table", schema, partition_pattern
        )
