"""Score document quality with boosted trees trained on text statistics.

Training collects only the statistics of a bounded sample to the driver. Scoring is one pass without a shuffle.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.llm.batches import text_or_empty, with_computed_columns
from ridetide.llm.boosting import BoostingConfig, TreeEnsemble, fit_trees
from ridetide.llm.corpus import sample_labelled_documents
from ridetide.llm.text_statistics import COUNTS, count_texts, with_text_counts

# Maps the numerator of each ratio feature to its denominator. The only other feature is the word count.
RATIO_DENOMINATORS = {
    "word_chars": "n_words",
    "n_symbols": "word_chars",
    "n_non_letters": "word_chars",
    "n_capitals": "word_chars",
    "n_digits": "word_chars",
    "n_letterless_words": "n_words",
    "n_sentence_ends": "n_words",
    "n_short_words": "n_words",
    "n_distinct_words": "n_words",
    "n_top_word": "n_words",
    "n_stutters": "n_words",
    "n_repeat_words": "n_words",
    "n_lines": "n_words",
    "n_dup_lines": "n_lines",
}


def _build_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = (
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIO_DENOMINATORS.items()
    )
    return np.column_stack([counts["n_words"], *ratios])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train a classifier for the binary column `label_col` of `labels` on the text of at most `max_rows` documents.

    Rows with a null id or label are ignored, and texts are deduplicated. If there are no labelled
    documents, the model always predicts 0.5.
    """
    examples = (
        with_text_counts(sample_labelled_documents(docs, labels, label_col, max_rows))
        .select("label", *COUNTS)
        .distinct()
    )
    sample = examples.orderBy(F.xxhash64(*examples.columns)).limit(max_rows).toArrow()
    columns = {name: sample[name].to_numpy() for name in sample.column_names}
    return fit_trees(_build_features(columns), columns["label"], config)


def with_quality_score(
    docs: DataFrame, model: TreeEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the probability that the label is 1, predicted from the full `text` only.

    Every row is scored, duplicates get the same score, and null text is treated as empty. An existing
    `output_col` is overwritten; other columns are unchanged. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {output_col: model.probability(_build_features(count_texts(texts)))}

    return with_computed_columns(
        docs, score_batch, f"`{output_col}` double", text_or_empty()
    )
