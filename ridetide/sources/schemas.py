"""Schemas of the input and intermediate tables, as mappings of column name to Spark type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# Components of a ride-hailing fare, in summation order.
FARE_PARTS = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
)

# Maps each service's short name (the suffix of its panel columns) to its `ride_type`.
SERVICES = {
    "yellow": "Yellow Taxi Trip Records",
    "green": "Green Taxi Trip Records",
    "fhv": "For-Hire Vehicle Trip Records",
    "uber": "Uber",
    "lyft": "Lyft",
    "juno": "Juno",
    "via": "Via",
}

# Services that are profiled and forecast individually. All seven count towards the total.
MAIN_SERVICES = ("yellow", "green", "fhv", "uber", "lyft")

ROUTE_SCHEMA = {"pulocationid": "bigint", "dolocationid": "bigint"}
FILE_MONTH_SCHEMA = {"file_year": "int", "file_month": "int"}
HOUR_SCHEMA = {"txn_date": "date", "txn_hour": "int", "timestamp_hour": "timestamp_ntz"}


def _metered_trip_schema(prefix: str) -> Schema:
    return {
        "vendorid": "int",
        f"{prefix}_pickup_datetime": "timestamp_ntz",
        f"{prefix}_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        **ROUTE_SCHEMA,
        "payment_type": "int",
        "total_amount": "double",
        **FILE_MONTH_SCHEMA,
    }


INPUT_TABLES: Mapping[str, Schema] = {
    "yellow_trips": _metered_trip_schema("tpep"),
    "green_trips": _metered_trip_schema("lpep"),
    "fhv_trips": {
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        **ROUTE_SCHEMA,
        "affiliated_base_number": "string",
        **FILE_MONTH_SCHEMA,
    },
    "hvfhv_trips": {
        "hvfhs_license_num": "string",
        "dispatching_base_num": "string",
        "request_datetime": "timestamp_ntz",
        "pickup_datetime": "timestamp_ntz",
        **ROUTE_SCHEMA,
        **dict.fromkeys(FARE_PARTS, "double"),
        **FILE_MONTH_SCHEMA,
    },
    "yellow_reissues": {**_metered_trip_schema("tpep"), "issued_at": "timestamp_ntz"},
    "taxi_zones": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "zone_shapes": {
        "shape_id": "bigint",
        "locationid": "bigint",
        "boundary_wkt": "string",
    },
    "index_pages": {
        "page_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "district_hours": {
        "district_id": "bigint",
        **HOUR_SCHEMA,
        **{f"num_txns_{name}": "int" for name in SERVICES},
    },
    "holiday_dates": {"holiday_date": "date", "holiday_name": "string"},
    "additive_settings": {
        "district_id": "bigint",
        **dict.fromkeys(("use_daily", "use_weekly", "use_yearly"), "boolean"),
        **dict.fromkeys(("trend_penalty", "seasonal_penalty"), "double"),
    },
}

OD_CUBE_SCHEMA: Schema = {
    **FILE_MONTH_SCHEMA,
    "feed": "string",
    **HOUR_SCHEMA,
    "pulocationid": "bigint",
    "puborough": "string",
    "dolocationid": "bigint",
    "doborough": "string",
    "ride_type": "string",
    "num_txns": "bigint",
    "total_amount": "double",
}

BOROUGH_SERIES_SCHEMA: Schema = {
    "file_year": "int",
    "puborough": "string",
    "ride_type": "string",
    **HOUR_SCHEMA,
    "num_txns": "bigint",
    "total_amount": "double",
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or violates a constraint."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `SchemaError` if any required column is missing. Names are compared case-insensitively."""
    present = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select and cast columns to match the names, order and types in `schema`.

    IDs stored as floating-point numbers use NaN for missing values, which are converted to null.
    """
    if df.dtypes == list(schema.items()):
        return df
    source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    require_columns(source_columns, schema, source)

    def build_cast_expr(name: str, dtype: str) -> str:
        source_name, source_dtype = source_columns[name]
        expr = f"`{source_name}`"
        if source_dtype in ("float", "double") and dtype in ("int", "bigint"):
            expr = f"nanvl({expr}, NULL)"
        return f"CAST({expr} AS {dtype}) AS `{name}`"

    return df.selectExpr(
        *(build_cast_expr(name, dtype) for name, dtype in schema.items())
    )
