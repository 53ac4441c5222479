"""Reject documents that fail a base rule or are statistical outliers within their peer group.

The texts are scanned once. All later steps use only a few numeric features per document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.llm.corpus import broadcast_if_small
from ridetide.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
    squared_mahalanobis_distance,
)
from ridetide.llm.text_statistics import COUNTS, with_text_counts
from ridetide.runtime import materialize


def _arcsine_ratio_sql(numerator: str, denominator: str) -> str:
    return f"asin(sqrt({numerator} / greatest({denominator}, 1)))"


# Maps each feature expression, transformed to be closer to normal, to its minimum standard deviation.
MEASURES = {
    "ln(1 + n_words)": 0.5,
    "ln((1 + word_chars) / (1 + n_words))": 0.08,
    _arcsine_ratio_sql("n_symbols", "word_chars"): 0.03,
    _arcsine_ratio_sql("n_non_letters", "word_chars"): 0.08,
    _arcsine_ratio_sql("n_capitals", "word_chars"): 0.06,
    _arcsine_ratio_sql("n_stutters", "n_words"): 0.06,
    _arcsine_ratio_sql("n_repeat_words", "n_words"): 0.2,
    # If its peers have no duplicate lines, a text with 50% duplicates is at the default threshold: (pi / 4) / 6.53.
    _arcsine_ratio_sql("n_dup_lines", "n_lines"): 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and outlier detection.

    `false_alarms` is the false positive rate of the outlier test on normally distributed features.
    Peer groups are defined by the `group_by` columns. If fewer than `min_peers` documents in a group pass
    the base rules, grouping columns are dropped from last to first, finally falling back to the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    group_by: Sequence[str] = ("lang", "source")
    min_peers: int = 25
    false_alarms: float = 1e-6


def _group_hierarchy(group_cols: Sequence[str]) -> Column:
    """Return a document's group keys, ordered from the most specific group to the whole corpus."""
    values = F.array(*(F.col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    return F.array(
        *(
            F.to_json(F.slice(values, 1, depth))
            for depth in range(len(group_cols), -1, -1)
        )
    )


def _resolve_peer_groups(features: DataFrame, min_peers: int) -> DataFrame:
    """Map each `narrowest` group to the most specific `group` with enough peers, or to the whole corpus."""
    pass_counts = features.groupBy("circles").agg(
        F.count_if(~F.col("base_failed")).alias("passing")
    )
    candidates = pass_counts.selectExpr(
        "circles[0] AS narrowest", "passing", "posexplode(circles) AS (width, group)"
    )
    group_sizes = candidates.groupBy("group").agg(F.sum("passing").alias("peers"))
    eligible = candidates.join(
        group_sizes.where((F.col("peers") >= min_peers) | (F.col("group") == "[]")),
        "group",
    )
    return materialize(
        eligible.groupBy("narrowest").agg(F.min_by("group", "width").alias("group"))
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, text counts, `base_failed`, `peer_group`, `distance` and `kept`.

    `distance` is the Mahalanobis distance from the minimum covariance determinant estimate of the
    peers that pass the base rules; it is null if no document passes them. Null or blank texts have zero
    words. A null language, source or id is treated as a regular value. Duplicate rows are all counted
    and returned, with identical results. Other columns are ignored. Empty input gives empty output.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    text_counts = with_text_counts(
        docs.select("doc_id", "text", _group_hierarchy(rules.group_by).alias("circles"))
    ).drop("text")
    vector = F.array(*map(F.expr, MEASURES))
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    features = materialize(
        text_counts.withColumns({"vector": vector, "base_failed": base_failed})
    )

    peer_groups = _resolve_peer_groups(features, rules.min_peers)
    peer_groups = broadcast_if_small(peer_groups, 2 * F.octet_length("narrowest") + 32)
    points = features.where(~F.col("base_failed")).select(
        F.explode("circles").alias("group"), "vector"
    )
    estimates = MinimumCovarianceDeterminant(tuple(MEASURES.values())).fit(
        materialize(points.join(peer_groups, "group", "semi"))
    )

    assigned = features.withColumn("narrowest", F.col("circles")[0]).join(
        peer_groups, "narrowest"
    )
    scored = assigned.join(estimates, "group", "left").withColumn(
        "distance", F.sqrt(squared_mahalanobis_distance(len(MEASURES)))
    )
    max_distance = chi_square_quantile(1 - rules.false_alarms, len(MEASURES)) ** 0.5
    is_accepted = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    peer_group = F.col("group").alias("peer_group")
    return scored.select(
        "doc_id",
        *COUNTS,
        "base_failed",
        peer_group,
        "distance",
        is_accepted.alias("kept"),
    )
