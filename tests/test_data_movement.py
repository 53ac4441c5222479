"""Test the scans and shuffles of hourly panel jobs, and their results on edge-case rows."""

from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame
from ridetide.plans import exploration
from ridetide.sources import stores
from tests import samples
from tests.comparing import values


def iter_plan_nodes(node) -> Iterator:
    """Yield the nodes of a physical plan. A cached relation is a leaf; its underlying plan is not traversed."""
    node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
    yield node
    for i in range(node.children().size()):
        yield from iter_plan_nodes(node.children().apply(i))


def get_plan_nodes(df: DataFrame) -> list:
    return list(iter_plan_nodes(df.select("*")._jdf.queryExecution().executedPlan()))


def get_shuffled_columns(nodes: list) -> set[str]:
    return {
        name
        for node in nodes
        if node.nodeName() == "Exchange"
        for name in node.schema().fieldNames()
    }


@pytest.fixture
def planned(spark, monkeypatch) -> dict[str, list]:
    """Record physical plan nodes by output table name, with all checkpoint plans under `checkpoints`."""
    df_class = type(spark.range(0))
    nodes_by_table = {"checkpoints": []}
    original_write = stores.write
    original_checkpoint = df_class.checkpoint

    def spy_write(df, path, *args, **kwargs) -> None:
        nodes_by_table.setdefault(path.rpartition("/")[2], []).extend(
            get_plan_nodes(df)
        )
        original_write(df, path, *args, **kwargs)

    def spy_checkpoint(df) -> DataFrame:
        nodes_by_table["checkpoints"].extend(get_plan_nodes(df))
        return original_checkpoint(df)

    monkeypatch.setattr(stores, "write", spy_write)
    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return nodes_by_table


def test_exploration_tables_avoid_redundant_shuffles(spark, tmp_path, planned):
    data_dir = samples.write_tables(
        tmp_path / "in",
        district_hours=samples.make_district_rows(1, "2024-07-01", range(50)),
    )
    num_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    planned["summary"] = get_plan_nodes(
        exploration.exploration_report(spark, data_dir, tmp_path)
    )
    assert not [
        name
        for name, nodes in planned.items()
        if get_shuffled_columns(nodes) & {"counts", "day"}
    ]
    for table in ("hour_of_day", "daily_shares", "monthly_totals"):
        assert "timestamp_hour" not in get_shuffled_columns(planned[table])
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_before


def test_exploration_deduplicates_rows_and_treats_null_counts_as_zero(spark, tmp_path):
    """The synthetic input covers a missing hour, duplicates, a null district and a null timestamp."""
    rows = samples.make_district_rows(1, "2024-07-01", [3, None, 5])
    input_rows = [
        *rows,
        *rows,
        *samples.make_district_rows(None, "2024-07-01", [7]) * 2,
        rows[0] | {"timestamp_hour": None},
    ]
    summary = exploration.exploration_report(
        spark,
        samples.write_tables(tmp_path / "in", district_hours=input_rows),
        tmp_path,
    )
    assert values(summary.where("service IN ('uber', 'lyft')")) == [
        (1, "lyft", 3, 0, 1, 0, date(2024, 7, 1), None, None),
        (1, "uber", 3, 8, 1, 2, date(2024, 7, 1), None, None),
    ]
    for table in ("daily_shares", "monthly_totals"):
        stored = spark.read.parquet(str(tmp_path / "exploration" / table))
        assert values(stored.where("num_txns > 0"), "district_id", "num_txns") == [
            (None, 7),
            (1, 8),
        ]
