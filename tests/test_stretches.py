"""Per-series steps receive rows rebuilt from the series' counts, identical to the rows Spark derives."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame
from ridetide.models.matrix import Matrix, compute_feature_scales, standardize
from ridetide.periods import DAY_AHEAD_SPLIT, Period
from ridetide.plans.inputs import read_total_matrix
from ridetide.runtime import materialize
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def matrix(spark, awkward_dir) -> Matrix:
    return read_total_matrix(spark, awkward_dir, DAY_AHEAD_SPLIT)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def to_row_matrix(matrix: Matrix) -> Matrix:
    return Matrix(matrix.rows, matrix.keys, matrix.feature_names)


def assert_step_inputs_match(matrix: Matrix, expected: Matrix) -> None:
    schema = (
        "timestamp_hour timestamp_ntz, dataset string, y bigint, features array<double>"
    )
    actual_df = matrix.per_series(
        lambda table: dict(zip(table.column_names, table.columns)), schema
    )
    assert (
        sorted(actual_df.collect())
        == sorted(expected.rows.select(actual_df.columns).collect())
        != []
    )


def test_per_series_inputs_match_matrix_rows(matrix):
    assert_step_inputs_match(matrix, matrix)
    validation_period = Period(date(2024, 7, 3), date(2024, 7, 9))
    assert_step_inputs_match(
        matrix.validating_on(validation_period),
        to_row_matrix(matrix).validating_on(validation_period),
    )


def test_per_series_inputs_respect_row_filter(matrix):
    morning_matrix = matrix.where("hour(timestamp_hour) < 12").test
    assert_step_inputs_match(morning_matrix, morning_matrix)


def test_scaled_per_series_inputs_match_scaled_rows(matrix):
    scaled = standardize(matrix, materialize(compute_feature_scales(matrix.train)))
    assert_step_inputs_match(scaled, scaled)
    holdout = scaled.validating_on_latest().test
    assert_step_inputs_match(holdout, holdout)


@pytest.mark.parametrize("hours_per_batch", [100, 100_000])
def test_scaled_rows_are_independent_of_batch_size(
    matrix, monkeypatch, hours_per_batch
):
    monkeypatch.setattr("ridetide.models.stretches.HOURS_PER_BATCH", hours_per_batch)
    scaled = standardize(matrix, materialize(compute_feature_scales(matrix.train)))
    assert_same_rows(scaled.unrolled(), to_row_matrix(scaled).unrolled(), tolerance=0)


def test_latest_hours_are_held_out_without_sorting(matrix, plan_of):
    validation_matrix = matrix.validating_on_latest()
    assert "Window" not in plan_of(validation_matrix.rows)
    assert_step_inputs_match(validation_matrix, validation_matrix)
    assert_step_inputs_match(
        validation_matrix, to_row_matrix(matrix).validating_on_latest()
    )
