"""Test multi-index hash probing against a linear scan, and nearest-neighbour search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridetide.llm import queries
from ridetide.llm.neighbours import (
    Coder,
    HammingIndex,
    HashingConfig,
    MultiIndexHashTables,
)
from tests.comparing import assert_close, values
from tests.llm import samples


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 5
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("substrings", [4, 5, 8])
def test_probing_returns_exactly_the_codes_within_hamming_radius(substrings):
    rng = np.random.default_rng(0)
    bits = rng.random((3000, 64)) < rng.random((3000, 1))
    codes = np.packbits(bits, axis=1).view(np.uint64).ravel()
    tables = MultiIndexHashTables(codes, substrings)
    query_codes = np.array([0, 0x5555555555555555, *codes[:5]], np.uint64)
    for radius in (0, 1, 3, 4, 5, 11, 20, 30, 64):
        matches = tables.within(query_codes, radius)
        for query_index, code in enumerate(query_codes):
            expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            assert list(matches.get(query_index, ())) == expected.tolist()
    assert tables.within(query_codes[1:2], 0) == {}


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(1).normal(size=(1000, 80)) * np.linspace(3, 0.2, 80)
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    coders = (Coder.fit(sample, n_iterations) for n_iterations in (0, 30))
    initial_l1, trained_l1 = (
        np.abs((unit_vectors - coder.center) @ coder.rotation).sum() for coder in coders
    )
    assert trained_l1 > 1.02 * initial_l1


def test_search_finds_clustered_neighbours_across_shards_with_small_radius(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 96))[rng.integers(60, size=1500)] + 0.4 * rng.normal(
        size=(1500, 96)
    )
    vectors[1000:] = vectors[0]
    embeddings = samples.table(spark, "embeddings", enumerate(vectors))
    index = HammingIndex.build(
        embeddings, HashingConfig(shard_rows=600, block_queries=40, sample_rows=1000)
    )
    expected = brute_force_neighbours(vectors, range(0, 1500, 20))
    query_df = embeddings.where("vec_id % 20 = 0")
    assert index.radius_for(5) < 24
    assert recall(values(index.search(query_df, 5)), expected) >= 0.95
    assert_close(values(index.search(query_df, 5, radius=64)), expected, 1e-12)


def test_radius_is_calibrated_on_full_table_and_outlier_query_is_retried(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 64)).repeat(8, axis=0) + 0.1 * rng.normal(
        size=(3200, 64)
    )
    vectors[0] = rng.normal(size=64)
    embeddings = samples.table(spark, "embeddings", enumerate(vectors))
    index = HammingIndex.build(
        embeddings, HashingConfig(shard_rows=400, sample_rows=300)
    )
    actual = values(index.search(embeddings.where("vec_id % 20 = 0"), 5))
    expected = brute_force_neighbours(vectors, range(0, 3200, 20))
    assert index.radius_for(5) < 10
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_search_returns_all_other_vectors_when_fewer_than_k(spark, n_rows):
    vectors = np.random.default_rng(4).normal(size=(n_rows, 8))
    embeddings = samples.table(spark, "embeddings", enumerate(vectors))
    actual = values(
        HammingIndex.build(embeddings).search(embeddings, 5),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [row[:3] for row in brute_force_neighbours(vectors, range(n_rows))]


def test_recall_on_sample_table(spark, medium_dir):
    embeddings = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_neighbours(
        np.array(embeddings["embedding"].to_pylist()), range(0, embeddings.num_rows, 50)
    )
    actual = values(queries.nearest_neighbours(spark, medium_dir))
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.9


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (7, [1e-200, 0]),
        (3, [1e200, 0]),
        (3, [0, 1]),
        (9, [-3, 4]),
    ]
    base_df = samples.table(
        spark,
        "embeddings",
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 50)],
    )
    embeddings = samples.with_conflicting_columns(base_df, "code", "shard", "score")
    result_df = HammingIndex.build(embeddings).search(
        embeddings.where("vec_id = 0 OR vec_id >= 50"), 5
    )
    assert values(result_df) == [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 9, -0.6)]
