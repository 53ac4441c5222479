"""Test text statistics against plain Python, the classifier on held-out rows, and outlier detection against NumPy."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetide.llm import batches, queries
from ridetide.llm.boosting import BoostingConfig, fit_trees, sigmoid
from ridetide.llm.corpus import sample_labelled_documents
from ridetide.llm.quality_classifier import fit_quality_model, with_quality_score
from ridetide.llm.quality_rules import evaluate_quality
from ridetide.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
    squared_mahalanobis_distance,
)
from ridetide.llm.text_statistics import count_texts
from tests.comparing import assert_close, values
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, junk, prose, split_words

FRAGMENTS = ["a ", "a a a a ", "é#", "\n", " ", "\r", "b\n", "\xa0"]


def reference_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(8)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_stutters": sum(map(str.__eq__, words, words[1:])),
    }


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_text_counts_match_python_reference(texts):
    counts = count_texts(pa.array(["skipped", *texts])[1:])
    for i, text in enumerate(texts):
        assert {
            name: counts[name][i] for name in reference_counts(text)
        } == reference_counts(text)


def test_slices_cover_each_row_exactly_once():
    texts = pa.array(
        [
            "a" * size
            for size in (0, 5, 3 * batches.SLICE_SIZE, 7, batches.SLICE_SIZE, 1)
        ]
        + [None]
    )
    assert [(part.start, part.stop) for part in batches.iter_slices(texts)] == [
        (0, 3),
        (3, 5),
        (5, 7),
    ]


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 3))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > -0.2)).astype(float)
    model = fit_trees(
        rows[:2000], labels[:2000], BoostingConfig(n_trees=20, feature_share=1)
    )
    assert np.mean((model.probability(rows[2000:]) > 0.5) == labels[2000:]) > 0.98

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + (row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    logits = [
        model.base + sum(traverse(row, tree) for tree in range(20)) for row in rows[:50]
    ]
    assert_close(model.probability(rows[:50]), sigmoid(np.array(logits)))


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rng = random.Random(1)
    quality = [int(rng.random() < 0.8) for _ in range(400)]
    is_held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(400)]
    texts = [
        (prose if is_good else junk)(rng, rng.randint(20, 300)) for is_good in quality
    ]
    results = []
    for flip in (0, 1):
        labels = [
            (n, is_good ^ (flip and is_held_out[n]))
            for n, is_good in enumerate(quality)
        ]
        data_dir = samples.write_corpus(
            tmp_path / str(flip), documents=enumerate(texts), labels=labels
        )
        results.append(values(queries.quality_scores(spark, data_dir)))
    assert results[0] == results[1]
    assert [row[1] for row in results[0]] == is_held_out
    assert [row[3] for row in results[0]] == quality


def test_scores_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (50, prose(random.Random(2), 200_000)),
    ]
    docs = samples.with_conflicting_columns(
        samples.table(spark, "documents", rows), "score", "label", "n_words"
    )
    labels = samples.table(
        spark,
        "labels",
        [(0, 0), (1, 0), (2, None), (None, 1), (3, 1), (3, 0), (4, 1), (99, 1)],
    )
    scored = with_quality_score(docs, fit_quality_model(docs, labels)).collect()
    assert len(scored) == len(rows)
    assert all(
        0 < row.score < 1 and row.label == row["odd.name"] == "mine" for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
    assert (
        sample_labelled_documents(
            docs.dropDuplicates(["doc_id"]), labels, "quality", 3
        ).count()
        == 3
    )


def test_scores_default_to_half_without_labels(spark):
    model = fit_quality_model(
        samples.documents(spark, ["a"]), samples.table(spark, "labels", [])
    )
    assert values(
        with_quality_score(samples.documents(spark, ["a", None]), model), "score"
    ) == [(0.5,), (0.5,)]


@pytest.mark.parametrize(
    ("share", "dimensions", "value"),
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.999, 8, 26.1245)],
)
def test_chi_square_quantiles_match_reference_values(share, dimensions, value):
    assert_close(chi_square_quantile(share, dimensions), value, 1e-4)


def test_per_group_mcd_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(3)
    params = {
        "a": ([0, 0], [[1, 0.8], [0.8, 1]]),
        "b": ([10, -5], [[4, -1], [-1, 0.5]]),
    }
    inliers = {
        name: rng.multivariate_normal(*moments, 3000)
        for name, moments in params.items()
    }
    outliers = {
        name: rng.normal(np.add(center, [5, -7]), 0.3, (1000, 2))
        for name, (center, _) in params.items()
    }
    rows = [
        {"group": name, "vector": vector}
        for name in params
        for vector in [*inliers[name], *outliers[name]]
    ]
    points = spark.createDataFrame(pa.Table.from_pylist(rows))
    estimates = MinimumCovarianceDeterminant((1e-3, 1e-3)).fit(points)
    for estimate in estimates.collect():
        whitening = np.reshape(estimate.whitening, (2, 2))
        assert_close(
            whitening @ (estimate.center - inliers[estimate.group].mean(axis=0)),
            [0, 0],
            0.06,
        )
        assert_close(
            whitening @ np.cov(inliers[estimate.group].T) @ whitening.T, np.eye(2), 0.1
        )
    assert (
        points.join(estimates, "group")
        .where(squared_mahalanobis_distance(2) > 25)
        .count()
        == 2000
    )


def test_detects_outliers_within_peer_groups(spark):
    rng = random.Random(4)
    groups = {
        ("en", "hot"): 150,
        (None, None): 40,
        ("en", "tiny"): 3,
        ("xx", "tiny"): 2,
    }
    good = [
        (prose(rng, rng.randint(30, 600)), *group)
        for group, size in groups.items()
        for _ in range(size)
    ]
    good += [(prose(rng, 200).upper(), "en", "telegrams") for _ in range(40)]
    bad = [(junk(rng, 100), *group) for group in groups] + [
        (prose(rng, 200).upper(), "en", "hot")
    ]
    bad += [
        (text, "en", "hot")
        for text in (*EDGE_CASE_TEXTS, " ".join([prose(rng, 40)] * 3))
    ]
    rows = [(n, *row) for n, row in enumerate(good + bad)] + [
        (0, *good[0]),
        (None, *good[1]),
    ]
    docs = samples.table(spark, "documents", rows)
    docs = samples.with_conflicting_columns(
        docs, "kept", "group", "vector", "circles", "n_words"
    )
    results = evaluate_quality(docs).collect()

    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    texts = {row[0]: row[1] for row in rows}
    for row in results:
        counts = reference_counts(texts[row.doc_id])
        assert row.asDict().items() >= counts.items()
        assert row.base_failed == (
            counts["n_words"] < 20 or counts["n_repeat_words"] > 0.3 * counts["n_words"]
        )
        assert row.kept == ((row.doc_id or 0) < len(good))
    assert {row.peer_group for row in results} == {
        '["en","hot"]',
        '["en","telegrams"]',
        "[null,null]",
        '["en"]',
        "[]",
    }


def test_prose_padded_with_a_repeated_line_is_an_outlier(spark):
    rng = random.Random(6)
    good = [prose(rng, rng.randint(200, 600)) for _ in range(100)]
    # The padding is synthetic test data.
    texts = [
        *good,
        *(prose(rng, 400) + "\nMiren tusha lodor." * repeats for repeats in (3, 30)),
    ]
    results = values(
        evaluate_quality(samples.documents(spark, texts)),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert results == [
        (n, False, text is not texts[-1]) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("text", "kept"), [(prose(random.Random(5), 50), True), (None, False)]
)
def test_identical_documents_have_no_outliers(spark, text, kept):
    assert (
        values(evaluate_quality(samples.documents(spark, [text] * 30)), "kept")
        == [(kept,)] * 30
    )
