"""Normalize the raw feeds to a common schema and validate trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions.numeric import is_finite
from ridetide.operators.relational import union_all
from ridetide.periods import Period
from ridetide.sources.feeds import BRANDS, VOIDED_PAYMENT_TYPE, Feed, RawFeeds, get_feed
from ridetide.sources.schemas import FILE_MONTH_SCHEMA, ROUTE_SCHEMA

FILE_KEY = ("file_year", "file_month", "feed")


def _ride_type_sql(feed: Feed) -> str:
    """Return SQL for the feed's title or, for ride-hailing, the brand. Unknown license codes pass through unchanged."""
    if not feed.brand_column:
        return f"'{feed.title}'"
    cases = " ".join(f"WHEN '{code}' THEN '{brand}'" for code, brand in BRANDS.items())
    return f"CASE {feed.brand_column} {cases} ELSE {feed.brand_column} END"


def _fare_total_sql(feed: Feed) -> str:
    """Return SQL for the total fare; null if the feed has no fares, a component is null or the sum is not finite."""
    total = " + ".join(feed.fare_columns) or "double(NULL)"
    return f"if({is_finite(total)}, {total}, NULL)"


def normalize(raw_df: DataFrame, feed_name: str, *passthrough_cols: str) -> DataFrame:
    """Map one feed's rows to the common trip schema, plus `payment_type` and `is_paid`."""
    feed = get_feed(feed_name)
    return raw_df.selectExpr(
        f"'{feed_name}' AS feed",
        *FILE_MONTH_SCHEMA,
        f"{feed.time_column} AS event_time",
        f"{_ride_type_sql(feed)} AS ride_type",
        *ROUTE_SCHEMA,
        f"{_fare_total_sql(feed)} AS total_amount",
        f"int({feed.payment_column or 'NULL'}) AS payment_type",
        (
            f"{feed.payment_column} != {VOIDED_PAYMENT_TYPE} AS is_paid"
            if feed.payment_column
            else "true AS is_paid"
        ),
        *passthrough_cols,
    )


def union_feeds(feeds: RawFeeds, *passthrough_cols: str) -> DataFrame:
    """Union the normalized rows of all feeds, including invalid rows."""
    return union_all(
        normalize(raw_df, feed_name, *passthrough_cols)
        for feed_name, raw_df in feeds.items()
    )


def is_accepted(match_year: bool = False) -> Column:
    """Return true for a normalized row that is paid and falls in its file's month; otherwise false or null.

    By default only the month number is compared, so a trip whose timestamp has the wrong year is accepted.
    """
    condition = "is_paid AND month(event_time) = file_month"
    return F.expr(
        f"{condition} AND year(event_time) = file_year" if match_year else condition
    )


def is_late() -> Column:
    """Return true for a late-arriving trip, whose event time precedes its source file's month."""
    event_year = F.year("event_time")
    file_year = F.col("file_year")
    return (event_year < file_year) | (
        (event_year == file_year) & (F.month("event_time") < F.col("file_month"))
    )


def accepted_trips(
    feeds: RawFeeds, period: Period | None = None, *, match_year: bool = False
) -> DataFrame:
    """Return the accepted trips, optionally filtered to `period`. Duplicates and negative fares are kept.

    Accepted trips fall in their file's month, so a short period lets the scans prune other months' files.
    """
    trips = union_feeds(feeds).where(is_accepted(match_year))
    if period:
        trips = trips.where(
            period.contains("event_time")
            & F.col("file_month").isin(*period.month_numbers)
        )
    return trips.drop("payment_type", "is_paid")


def filter_accepted_rows(raw_df: DataFrame, feed_name: str) -> DataFrame:
    """Return one feed's accepted rows with their original columns unchanged."""
    normalized_df = normalize(
        raw_df.withColumn("original", F.struct("*")), feed_name, "original"
    )
    return normalized_df.where(is_accepted()).select("original.*")


def rejected_trips(feeds: RawFeeds) -> DataFrame:
    """Return the rows that `accepted_trips` drops, each with the first matching rejection reason."""
    reason = (
        F.when(~F.col("is_paid"), "voided")
        .when(F.isnull("is_paid"), "null_payment")
        .when(F.isnull("event_time"), "null_time")
        .when(is_late(), "late")
        .otherwise("early")
    )
    output_cols = (
        "feed",
        "file_year",
        "file_month",
        "event_time",
        "pulocationid",
        "dolocationid",
        "payment_type",
    )
    return (
        union_feeds(feeds)
        .where(~is_accepted().eqNullSafe(True))
        .select(*output_cols, reason.alias("reason"))
    )


def summarize_landed_files(feeds: RawFeeds) -> DataFrame:
    """Count the raw and accepted rows in each non-empty monthly file."""
    counts = F.count("*").alias("raw_rows"), F.count_if(is_accepted()).alias(
        "kept_trips"
    )
    return union_feeds(feeds).groupBy(*FILE_KEY).agg(*counts)
