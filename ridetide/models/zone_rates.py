"""A day-ahead forecast of pickups per zone, for sparse counts.

A zone's expected pickups are its hour-of-week rate times the ratio of observed to expected pickups
over the last four weeks. A low-volume zone has too few trips to estimate 168 separate rates, so
each estimate is smoothed with gamma-Poisson shrinkage: the zone's rates shrink towards its
borough's weekly seasonality, which in turn shrinks towards the borough's daily seasonality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.clock import hours_between, day_start
from ridetide.operators.series import Series, time_ordered_window
from ridetide.periods import DAY, WEEK, Period
from ridetide.sources.zones import Zones

# Prior strength: the number of trips at which an estimate and its coarser prior have equal weight.
PRIOR_TRIPS = 20.0

RECENT_HOURS = 4 * WEEK


def _hour_of_week(training: Period) -> Column:
    """Return the hour of the week, with weeks aligned to the first day of training."""
    return F.pmod(
        hours_between(day_start(F.lit(training.first)), "timestamp_hour"), F.lit(WEEK)
    )


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)


def fit_zone_rates(demand: DataFrame, zones: Zones, training: Period) -> DataFrame:
    """Estimate each zone's `rate` per `hour_of_week` from its hourly `num_txns`. Missing hours count as 0."""
    counts = (
        demand.where(training.contains("timestamp_hour"))
        .groupBy("pulocationid", _hour_of_week(training).alias("hour_of_week"))
        .agg(F.sum("num_txns").alias("trips"))
    )
    grid = (
        zones.rows.selectExpr("locationid AS pulocationid", "borough")
        .selectExpr("*", f"explode(sequence(0L, {WEEK - 1})) AS hour_of_week")
        .join(counts, ["pulocationid", "hour_of_week"], "left")
        .fillna(0, ["trips"])
        .withColumn("hours", F.ceil((training.hours - F.col("hour_of_week")) / WEEK))
    )
    trips, hours = F.col("trips"), F.col("hours")
    hour_window = Window.partitionBy("borough", F.col("hour_of_week") % DAY)
    borough_mean = F.sum(trips).over(Window.partitionBy("borough")) / training.hours
    daily_factor = _smoothed_ratio(
        F.sum(trips).over(hour_window), borough_mean * F.sum(hours).over(hour_window)
    )
    seasonality = (
        grid.groupBy("borough", "hour_of_week", "hours")
        .agg(F.sum(trips).alias("trips"))
        .withColumn(
            "rhythm",
            daily_factor * _smoothed_ratio(trips, borough_mean * daily_factor * hours),
        )
        .select("borough", "hour_of_week", "rhythm")
    )
    prior_rate = (
        F.col("rhythm")
        * F.sum(trips).over(Window.partitionBy("pulocationid"))
        / training.hours
    )
    rate = prior_rate * _smoothed_ratio(trips, prior_rate * hours)
    return grid.join(seasonality, ["borough", "hour_of_week"]).select(
        "pulocationid", "hour_of_week", rate.alias("rate")
    )


def forecast_zones(
    demand: DataFrame, zones: Zones, training: Period, test: Period
) -> DataFrame:
    """Return `y` and `yhat` for every zone and hour of `test`, forecasting from counts at least a day old."""
    keys = ["pulocationid"]
    history = test.with_look_back(RECENT_HOURS + DAY)
    zone_ids = zones.rows.selectExpr("locationid AS pulocationid")
    counts = demand.withColumnRenamed("num_txns", "y")
    window = time_ordered_window(keys)

    def sum_recent_hours(cumulative_col: str) -> Column:
        return F.lag(cumulative_col, DAY).over(window) - F.lag(
            cumulative_col, RECENT_HOURS + DAY
        ).over(window)

    return (
        Series.spanning(history, zone_ids, counts, keys)
        .hours()
        .withColumn("hour_of_week", _hour_of_week(training))
        .join(fit_zone_rates(demand, zones, training), [*keys, "hour_of_week"])
        .withColumns(
            {"seen": F.sum("y").over(window), "expected": F.sum("rate").over(window)}
        )
        .withColumn(
            "yhat",
            F.col("rate")
            * _smoothed_ratio(sum_recent_hours("seen"), sum_recent_hours("expected")),
        )
        .where(test.contains("timestamp_hour"))
        .select(*keys, "timestamp_hour", "y", "yhat")
    )
