"""Score toxicity with multiple-instance learning: a document is toxic if any of its sentences is.

Sentence probabilities come from a logistic model over word stems, and the document probability is their
noisy-OR, `1 - (1 - leak) * prod(1 - p)`. Only documents are labelled; training infers which sentences explain
each label. The leak term absorbs labels that no word explains, which would otherwise inflate scores of long texts.

Spark counts stems in a bounded sample and selects all that are associated with the label. Training then needs
only the sentences containing a candidate stem, plus a count of the rest. If those exceed one block, Spark
sums the per-block gradients at each step. Scoring is a single pass with no shuffle.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.llm.batches import (
    to_list_array,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from ridetide.llm.boosting import sigmoid
from ridetide.llm.corpus import sample_labelled_documents
from ridetide.llm.words import WordSpans
from ridetide.runtime import materialize, spread

# A word's stems are the word itself and its prefixes of these lengths, which inflections and compounds share.
STEM_LENGTHS = range(3, 9)

# Approximate stem occurrences per block, each needing about 50 bytes of working memory. Documents are never split.
BLOCK_USES = 1 << 22


@dataclass(frozen=True)
class NoisyOrConfig:
    """Training settings. Training uses at most `max_rows` documents and all of their candidate stems.

    A stem is a candidate if its log-likelihood ratio reaches `min_evidence`. Each step masks a `dropout` fraction
    of the sentences in toxic documents, and the `l2` penalty spreads weight across stems, so a word is learned
    even if a co-occurring word already explains the labels. `harmless_sentences` is a prior pseudo-count of clean
    sentences with no candidate stem, so that length alone does not raise scores when labels are scarce.
    """

    max_rows: int = 20_000
    min_evidence: float = 5.0
    l2: float = 0.05
    harmless_sentences: int = 50_000
    dropout: float = 0.3
    steps: int = 600
    learning_rate: float = 0.1


class _Sentences:
    """Sentence segmentation of a batch of texts. Splits at line ends and after words ending in `.`, `!` or `?`."""

    def __init__(self, texts: pa.Array):
        self.words = words = WordSpans(texts)
        raw_vocab, word_ids = words.vocabulary()
        is_last = pc.match_substring_regex(raw_vocab, r"""[.!?]["')]*$""").to_numpy(
            zero_copy_only=False
        )[word_ids]
        is_last[words.lines()[2]] = True
        self.last_words = np.flatnonzero(is_last)
        self.owner = words.owner[self.last_words]
        self.of_word = np.cumsum(is_last) - is_last
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_vocab), r"[^\pL\pM\pN]+", ""
        ).dictionary_encode()
        self.vocabulary = normalized.dictionary
        self.ids = normalized.indices.to_numpy()[word_ids]

    def stems(self) -> Iterator[pa.Array]:
        """Yield the stems of each vocabulary entry: whole words first, then one array per prefix length.

        Whole words are marked with a trailing `.`. Entries that are too short are null.
        """
        lengths = pc.utf8_length(self.vocabulary)
        yield pc.if_else(
            pc.greater(lengths, 0),
            pc.binary_join_element_wise(self.vocabulary, "", "."),
            None,
        )
        for length in STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(self.vocabulary, 0, length)
            yield pc.if_else(pc.greater_equal(lengths, length), prefixes, None)

    def uses(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into `stems` of each stem occurrence, in text order."""
        stem_lookup = np.column_stack(
            [
                pc.index_in(vocab_stems, stems).fill_null(-1).to_numpy()
                for vocab_stems in self.stems()
            ]
        )
        word_idx = np.flatnonzero((stem_lookup >= 0).any(axis=1)[self.ids])
        stem_idx = stem_lookup[self.ids[word_idx]]
        return (
            self.of_word[word_idx[np.nonzero(stem_idx >= 0)[0]]],
            stem_idx[stem_idx >= 0],
        )

    def spans(self, sentence_idx: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the given sentences, in code points from the start of each text."""
        words = self.words
        first_words = np.concatenate([[0], self.last_words + 1])[sentence_idx]
        text_starts = words.text_starts[self.owner[sentence_idx]]
        offsets = np.array(
            [
                text_starts,
                words.starts[first_words],
                words.ends[self.last_words[sentence_idx]],
            ]
        )
        offsets -= np.searchsorted(np.flatnonzero(words.data >> 6 == 0b10), offsets)
        return (offsets[1:] - offsets[0]).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. A sentence's logit is `bias` plus the weight of each stem occurrence. `leak` is also a logit."""

    stems: pa.Array
    weights: np.ndarray
    bias: float
    leak: float


def _hazard(logits: np.ndarray) -> np.ndarray:
    """Convert logits to `-log(1 - p)`, which is additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stem's document frequency and label sum for each slice of labelled texts."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        sentences = _Sentences(rows["text"])
        labels = rows["label"].to_numpy()
        for encoded in map(pc.dictionary_encode, sentences.stems()):
            word_stem_idx = encoded.indices.fill_null(-1).to_numpy()[sentences.ids]
            text_stem_keys = np.sort(
                (sentences.words.owner << 32 | word_stem_idx)[word_stem_idx >= 0]
            )
            text_idx, stem_idx = np.divmod(
                text_stem_keys[np.diff(text_stem_keys, prepend=-1) > 0], 1 << 32
            )
            counts = {
                "docs": np.bincount(stem_idx),
                "toxic": np.bincount(stem_idx, labels[text_idx]).astype(float),
            }
            yield pa.record_batch({"stem": encoded.dictionary, **counts})


def _select_candidate_stems(examples: DataFrame, settings: NoisyOrConfig) -> pa.Array:
    """Select stems whose documents are toxic more often than the base rate, using a log-likelihood ratio test."""
    base_rate = examples.agg(
        F.expr("(coalesce(sum(label), 0) + 1) / (count(*) + 2)")
    ).first()[0]
    counts = examples.mapInArrow(_count_stems, "stem string, docs bigint, toxic double")
    totals = counts.groupBy("stem").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("docs") - F.col("toxic")
    llr = sum(
        F.when(
            observed > 0, observed * F.log(observed / F.col("docs") / expected_rate)
        ).otherwise(0)
        for observed, expected_rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    candidates = totals.where(
        (n_toxic > base_rate * F.col("docs")) & (llr >= settings.min_evidence)
    )
    return candidates.orderBy(llr.desc(), "stem").toArrow()["stem"].combine_chunks()


def _build_bags(stems: pa.Array, texts: pa.Array) -> dict:
    """Return each text's sentence count, plus the sentence and stem index of each occurrence of `stems`."""
    sentences = _Sentences(texts)
    sentence_idx, stem_idx = sentences.uses(stems)
    text_idx = sentences.owner[sentence_idx]
    sizes = np.bincount(text_idx, minlength=len(texts))
    return {
        "n_sentences": np.bincount(sentences.owner, minlength=len(texts)),
        "sentences": to_list_array(
            (sentence_idx - np.searchsorted(sentences.owner, text_idx)).astype(
                np.int32
            ),
            sizes,
        ),
        "stems": to_list_array(stem_idx, sizes),
    }


class _BagBlock:
    """A block of consecutive bags.

    Sentences containing a candidate stem are indexed globally from `first`, out of `total` across all blocks.
    """

    def __init__(self, bags: pa.Table, total: int):
        bags = bags.sort_by("digest").combine_chunks()
        self.labels = bags["label"].to_numpy()
        n_sentences = bags["n_sentences"].to_numpy()
        self.stem, sentence_idx = (
            pc.list_flatten(bags[name]).to_numpy() for name in ("stems", "sentences")
        )
        bag_idx = pc.list_parent_indices(bags["stems"]).to_numpy()
        keys, self.instance = np.unique(
            bag_idx << 32 | sentence_idx, return_inverse=True
        )
        self.bag = keys >> 32
        self.n_plain = n_sentences - np.bincount(self.bag, minlength=len(n_sentences))
        self.first = pc.min(bags["first"]).as_py() or 0
        self.total = total

    def slope(self, params: np.ndarray, step: int, dropout: float) -> np.ndarray:
        """Return this block's log-likelihood gradient. The dropout mask does not depend on block boundaries."""
        weights, (bias, leak), bag_idx = params[:-2], params[-2:], self.bag
        rng = np.random.Generator(
            np.random.PCG64(0).advance(step * self.total + self.first)
        )
        keep_mask = rng.random(len(bag_idx)) >= dropout * self.labels[bag_idx]
        logits = bias + keep_mask * np.bincount(
            self.instance, weights[self.stem], len(bag_idx)
        )
        hazard = (
            _hazard(leak)
            + self.n_plain * _hazard(bias)
            + np.bincount(bag_idx, _hazard(logits), len(self.labels))
        )
        hazard_grad = self.labels / -np.expm1(-hazard - 1e-9) - 1
        logit_grad = hazard_grad[bag_idx] * sigmoid(logits)
        weight_grad = np.bincount(
            self.stem, (keep_mask * logit_grad)[self.instance], len(weights)
        )
        return np.append(
            weight_grad,
            [
                logit_grad.sum() + hazard_grad @ self.n_plain * sigmoid(bias),
                hazard_grad.sum() * sigmoid(leak),
            ],
        )


@contextmanager
def _gradient_function(
    bags: DataFrame, drawn: pa.Table
) -> Iterator[Callable[..., np.ndarray]]:
    """Yield a function that sums `_BagBlock.slope` over the sampled bags in `drawn`.

    A single block is collected to the driver; multiple blocks are cached on the executors.
    """
    spark = bags.sparkSession
    n_occurrences = drawn["n_uses"].to_numpy()
    n_candidates = drawn["n_suspects"].to_numpy()
    block_ids = (np.cumsum(n_occurrences) - n_occurrences) // BLOCK_USES
    total = int(n_candidates.sum())
    assignments = pa.table(
        {
            "digest": drawn["digest"],
            "block": block_ids,
            "first": np.cumsum(n_candidates) - n_candidates,
        }
    )
    assigned_bags = bags.join(F.broadcast(spark.createDataFrame(assignments)), "digest")
    if not block_ids.any():
        yield _BagBlock(assigned_bags.toArrow(), total).slope
        return

    def serialize_block(rows: pa.Table) -> pa.Table:
        return pa.table({"packed": [cloudpickle.dumps(_BagBlock(rows, total))]})

    serialized = (
        spread(assigned_bags, "block")
        .groupBy("block")
        .applyInArrow(serialize_block, "packed binary")
    )
    blocks = serialized.repartition(len(np.unique(block_ids))).rdd.map(
        lambda row: pickle.loads(row.packed)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda *args: blocks.map(lambda block: block.slope(*args)).reduce(np.add)
    finally:
        blocks.unpersist()


def _maximise_likelihood(
    bags: DataFrame, n_stems: int, settings: NoisyOrConfig
) -> np.ndarray:
    """Maximise the penalised likelihood with RMSProp. Return the non-negative weights, then the bias and leak."""
    count_exprs = (
        "n_sentences",
        "size(stems) AS n_uses",
        "size(array_distinct(sentences)) AS n_suspects",
    )
    sample = (
        bags.selectExpr("digest", "label", *count_exprs)
        .orderBy("digest")
        .limit(settings.max_rows)
        .toArrow()
    )
    labels = sample["label"].to_numpy()
    n_sentences = sample["n_sentences"].to_numpy()

    params = np.append(
        np.zeros(n_stems),
        np.log(
            (labels.sum() + 1e-6) / np.add([n_sentences.sum(), len(n_sentences)], 1)
        ),
    )
    weights = params[:-2]
    mean_sq_grad = np.zeros_like(params)
    with _gradient_function(bags, sample) as grad_fn:
        for step in range(settings.steps):
            penalty_grad = np.append(
                settings.l2 * weights,
                [settings.harmless_sentences * sigmoid(params[-2]), 0],
            )
            grad = grad_fn(params, step, settings.dropout) - penalty_grad
            mean_sq_grad += (grad**2 - mean_sq_grad) / min(step + 1, 100)
            params += (
                settings.learning_rate
                * (1 - step / settings.steps)
                * grad
                / (np.sqrt(mean_sq_grad) + 1e-9)
            )
            np.maximum(weights, 0, out=weights)
    return params


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: NoisyOrConfig = NoisyOrConfig(),
) -> ToxicityModel:
    """Fit a model on full texts to predict the binary column `label_col` of `labels`.

    Rows with a null id or label are ignored, and duplicate texts count once. If there are no toxic
    examples, every score is near 0.
    """
    examples = materialize(
        sample_labelled_documents(docs, labels, label_col, settings.max_rows)
        .withColumn("text", text_or_empty())
        .distinct()
    )
    stems = _select_candidate_stems(examples, settings)
    schema = "n_sentences bigint, sentences array<int>, stems array<int>"
    bags = with_computed_columns(
        examples, partial(_build_bags, stems), schema, F.col("text")
    )
    bags = materialize(
        bags.withColumn("digest", F.xxhash64("text", "label")).drop("text")
    )
    weights, (bias, leak) = np.split(
        _maximise_likelihood(bags, len(stems), settings), [-2]
    )
    return ToxicityModel(stems.filter(weights > 0), weights[weights > 0], bias, leak)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.1
) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `offending_sentences`.

    `offending_sentences` holds the `start`, exclusive `end` (both in code points) and `score` of each sentence
    scoring at least `min_sentence_score`. Null or blank text has no sentences and gets the leak probability.
    Duplicate rows get the same score. Other columns pass through, including nulls, unless an output column of
    the same name overwrites them. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> dict:
        sentences = _Sentences(texts)
        sentence_idx, stem_idx = sentences.uses(model.stems)
        logits = model.bias + np.bincount(
            sentence_idx, model.weights[stem_idx], len(sentences.owner)
        )
        probs = sigmoid(logits)
        flagged_idx = np.flatnonzero(probs >= min_sentence_score)
        fields = *sentences.spans(flagged_idx), probs[flagged_idx]
        flagged_spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return {
            "score": -np.expm1(
                -_hazard(model.leak)
                - np.bincount(sentences.owner, _hazard(logits), len(texts))
            ),
            "offending_sentences": to_list_array(
                flagged_spans,
                np.bincount(sentences.owner[flagged_idx], minlength=len(texts)),
            ),
        }

    schema = "score double, offending_sentences array<struct<start: int, end: int, score: double>>"
    return with_computed_columns(docs, score_batch, schema, text_or_empty())
