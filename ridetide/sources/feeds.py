"""Definitions and readers for the four trip feeds."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridetide.runtime import run_concurrently
from ridetide.sources.schemas import FARE_PARTS, SERVICES
from ridetide.sources.tables import read_table

# Suffix shared by all feed titles on the index page.
TITLE_SUFFIX = " Trip Records"

# Maps licence numbers to ride-hailing brands.
BRANDS = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}

# The `payment_type` of a voided trip.
VOIDED_PAYMENT_TYPE = 6


@dataclass(frozen=True)
class Feed:
    """A feed's title and its source columns for trip time, fare, payment type and brand."""

    title: str
    time_column: str
    fare_columns: tuple[str, ...] = ()
    payment_column: str | None = None
    brand_column: str | None = None


FEEDS = {
    "yellow": Feed(
        SERVICES["yellow"],
        "tpep_pickup_datetime",
        ("total_amount",),
        payment_column="payment_type",
    ),
    "green": Feed(
        SERVICES["green"],
        "lpep_pickup_datetime",
        ("total_amount",),
        payment_column="payment_type",
    ),
    "fhv": Feed(SERVICES["fhv"], "pickup_datetime"),
    "hvfhv": Feed(
        "High Volume For-Hire Vehicle Trip Records",
        "request_datetime",
        FARE_PARTS,
        brand_column="hvfhs_license_num",
    ),
}

RawFeeds = dict[str, DataFrame]


def get_feed(name: str) -> Feed:
    if name not in FEEDS:
        raise ValueError(f"Unknown feed {name!r}; expected one of {', '.join(FEEDS)}")
    return FEEDS[name]


def feed_table_name(name: str) -> str:
    get_feed(name)
    return f"{name}_trips"


def read_feeds(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(FEEDS)
) -> RawFeeds:
    """Read the raw rows of each named feed using its declared schema."""
    readers = {
        name: partial(read_table, spark, data_dir, feed_table_name(name))
        for name in names
    }
    return dict(zip(readers, run_concurrently(spark, *readers.values())))
