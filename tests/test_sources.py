"""Tests for reading inputs with their declared schemas and writing tables."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridetide.sources import stores
from ridetide.sources.feeds import read_feeds
from ridetide.sources.file_tree import read_file_tree
from ridetide.sources.schemas import ROUTE_SCHEMA, SchemaError
from ridetide.sources.tables import read_table
from ridetide.sources.zones import read_zones, read_zones_csv
from tests import samples
from tests.comparing import list_data_files, values

FOR_HIRE_SCHEMA = {"pickup_datetime": "timestamp_ntz", **ROUTE_SCHEMA}
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def write_file(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_unknown_feed_raises(spark, awkward_dir):
    with pytest.raises(ValueError, match="Unknown feed 'purple'"):
        read_feeds(spark, awkward_dir, ["purple"])


def test_read_table_reports_missing_column(spark, tmp_path):
    write_file(tmp_path / "holiday_dates.parquet", HOLIDAY_DATE=[date(2024, 1, 1)])
    with pytest.raises(
        SchemaError, match=r"holiday_dates.parquet lacks the column\(s\) holiday_name"
    ):
        read_table(spark, tmp_path, "holiday_dates")


@pytest.mark.parametrize(
    ("extra_id", "complaint"), [(None, "null locationid"), (3, "repeats locationid 3")]
)
def test_zone_ids_must_be_unique_and_non_null(spark, tmp_path, extra_id, complaint):
    data_dir = samples.write_tables(
        tmp_path,
        taxi_zones=[*samples.ZONES, {"locationid": extra_id, "borough": "Extra"}],
    )
    with pytest.raises(SchemaError, match=complaint):
        read_zones(spark, data_dir)


def test_read_zones_csv_preserves_placeholders_whitespace_and_empty_strings(
    spark, tmp_path
):
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"N/A"," Côte, ""haute"" ",""',
        '2,"Unknown",,"N/A"',
    ]
    (tmp_path / "zones.csv").write_text("\n".join(lines), encoding="utf-8")
    zones = read_zones_csv(spark, str(tmp_path / "zones.csv"))
    assert values(zones.rows) == [
        (1, "N/A", ' Côte, "haute" ', ""),
        (2, "Unknown", None, "N/A"),
    ]


def test_read_file_tree_handles_schema_drift(spark, tmp_path):
    write_file(
        tmp_path / "2024/March/trips [1].parquet.gz",
        pickup_datetime=pa.array([DST_GAP_TIMESTAMP], pa.timestamp("ns")),
        PUlocationID=[float("nan")],
        DOlocationID=[7.0],
    )
    write_file(
        tmp_path / "archive/2023/april/part/trips.parquet",
        Pickup_DateTime=pa.array([None], pa.timestamp("ms")),
        PULocationID=[2**53 + 1],
        DOLocationID=pa.nulls(1),
        unwanted=["text"],
    )
    (tmp_path / "2024/notes.txt").write_text("Not a data file")
    assert values(read_file_tree(spark, str(tmp_path), FOR_HIRE_SCHEMA)) == [
        (2023, 4, None, 2**53 + 1, None),
        (2024, 3, DST_GAP_TIMESTAMP, None, 7),
    ]


def test_read_file_tree_supports_hadoop_file_systems(spark, tmp_path):
    write_file(
        tmp_path / "2024/March/a.parquet",
        pickup_datetime=[DST_GAP_TIMESTAMP],
        PUlocationID=[1.0],
        DOlocationID=[2],
    )
    spark.conf.set("fs.viewfs.mounttable.mounted.link./trips", tmp_path.as_uri())
    assert values(read_file_tree(spark, "viewfs://mounted/trips", FOR_HIRE_SCHEMA)) == [
        (2024, 3, DST_GAP_TIMESTAMP, 1, 2)
    ]


def test_read_file_tree_reports_file_missing_required_column(spark, tmp_path):
    write_file(
        tmp_path / "2024/May/short.parquet.gz",
        pickup_datetime=[DST_GAP_TIMESTAMP],
        PULocationID=[1],
    )
    with pytest.raises(
        SchemaError, match=r"short.parquet.gz lacks the column\(s\) dolocationid"
    ):
        read_file_tree(spark, str(tmp_path), FOR_HIRE_SCHEMA)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_df(*entries):
        rows = [(*entry, date(2024, month, 1)) for *entry, month in entries]
        return spark.createDataFrame(rows, "id int, v string, month date")

    stores.upsert(
        make_df((1, "a", 1), (2, "b", 2), (3, "c", 2)), str(tmp_path), ["id"], "month"
    )
    january_files = list_data_files(tmp_path / "month=2024-01-01")
    for _ in range(2):
        stored_df = stores.upsert(
            make_df((3, "new", 2), (4, "d", 3)), str(tmp_path), ["id"], "month"
        )
        assert values(stored_df, "id", "v") == [
            (1, "a"),
            (2, "b"),
            (3, "new"),
            (4, "d"),
        ]
    assert list_data_files(tmp_path / "month=2024-01-01") == january_files
