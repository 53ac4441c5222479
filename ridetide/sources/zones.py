"""The zone lookup table, validated once so that it is safe to join."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.sources.schemas import INPUT_TABLES, SchemaError
from ridetide.sources.stores import load_csv
from ridetide.sources.tables import read_table

# Placeholder borough values for zones outside any borough.
PLACEHOLDER_BOROUGHS = ("Unknown", "N/A")

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Zones:
    """A lookup table with one row per `locationid`, and its estimated size.

    Unique IDs allow the jobs to aggregate trips before joining boroughs.
    """

    rows: DataFrame
    size_bytes: int

    @classmethod
    def checked(cls, df: DataFrame) -> "Zones":
        """Validate a lookup and estimate its size. Raises `SchemaError` on a null or duplicate ID."""
        null_count, duplicate_id, size_bytes = (
            df.selectExpr("locationid", "octet_length(to_json(struct(*))) AS bytes")
            .groupBy("locationid")
            .agg(F.expr("count(*) AS copies"), F.expr("sum(bytes) AS bytes"))
            .selectExpr(
                "count_if(locationid IS NULL)",
                "min(if(copies > 1, locationid, NULL))",
                "sum(bytes)",
            )
            .first()
        )
        if null_count:
            raise SchemaError("The zone lookup has a null locationid")
        if duplicate_id is not None:
            raise SchemaError(f"The zone lookup repeats locationid {duplicate_id}")
        return cls(df, size_bytes or 0)

    def in_boroughs(self) -> "Zones":
        """Filter out zones that have a placeholder borough."""
        return replace(
            self, rows=self.rows.where(~F.col("borough").isin(*PLACEHOLDER_BOROUGHS))
        )

    def hinted(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to `df` if the lookup is small enough. `df` must be no larger than the lookup."""
        return F.broadcast(df) if self.size_bytes <= BROADCAST_LIMIT_BYTES else df

    def attach(
        self, df: DataFrame, on: str, how: str = "left", **columns: str
    ) -> DataFrame:
        """Join lookup columns to `df` on the zone ID column `on`. `columns` sets aliases, e.g. `puborough="borough"`."""
        lookup = self.rows.select(
            F.col("locationid").alias(on),
            *(F.col(old).alias(new) for new, old in columns.items()),
        )
        return df.join(self.hinted(lookup), on, how)

    def attach_boroughs(self, routes: DataFrame) -> DataFrame:
        """Add `puborough` and `doborough`, which are null when the zone ID is null or unmatched."""
        with_origin = self.attach(routes, "pulocationid", puborough="borough")
        return self.attach(with_origin, "dolocationid", doborough="borough")

    def keep_routes(self, routes: DataFrame) -> DataFrame:
        """Keep the rows whose pickup and drop-off zones are both in the lookup."""
        return self.attach(
            self.attach(routes, "pulocationid", "semi"), "dolocationid", "semi"
        )


def read_zones(spark: SparkSession, data_dir: str) -> Zones:
    return Zones.checked(read_table(spark, data_dir, "taxi_zones"))


def read_zones_csv(spark: SparkSession, path: str) -> Zones:
    """Read the lookup from its published CSV format: ID, borough, zone and service zone, with a header row."""
    return Zones.checked(
        load_csv(spark, path, INPUT_TABLES["taxi_zones"], multiline=True)
    )
