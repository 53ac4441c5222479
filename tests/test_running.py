"""Tests for the CLI and the Spark session configuration that jobs require."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ridetide import cli, runtime
from ridetide.periods import HOLDOUT_MONTH


def parse_options(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_options_are_parsed_by_type():
    assert (
        parse_options("ingest_year in --year 2023").items()
        >= {"year": 2023, "data_dir": "in"}.items()
    )
    assert parse_options("ingest_year in --months May June")["months"] == [
        "May",
        "June",
    ]
    assert parse_options("zone_heatmap_build in --first-date 2024-01-02")[
        "first_date"
    ] == date(2024, 1, 2)
    assert (
        parse_options("series_acf in --period 2024-08-01..2024-08-31")["period"]
        == HOLDOUT_MONTH
    )
    assert parse_options("decision_tree_forecast in --trials None")["trials"] is None
    assert parse_options("canonical_trips in --match-year")["match_year"] is True
    settings = parse_options('random_forest_forecast in --settings {"n_trees":5}')[
        "settings"
    ]
    assert (settings.n_trees, settings.max_depth) == (5, 6)


def test_save_writes_result_and_fails_if_path_exists(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    command = [
        "earliest_cube_dates",
        awkward_dir,
        "--count",
        "1",
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(command)
    assert set(pq.read_table(tmp_path / "result")["txn_date"].to_pylist()) == {
        date(2019, 1, 15),
        date(1969, 7, 20),
    }
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a SparkSession stub with the given master URL and configuration."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        runtime.get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_dir(make_fake_session(master, {}))
