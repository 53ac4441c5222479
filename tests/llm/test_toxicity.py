"""Test learning sentence-level toxicity from document-level labels. The insults are invented words."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridetide.llm import queries, toxicity
from ridetide.llm.toxicity import NoisyOrConfig, fit_toxicity_model, with_toxicity
from tests.comparing import assert_close, values
from tests.llm import samples
from tests.llm.samples import prose

INSULTS = ["Such a grumblewort!", "You grumbleworts.", "What é “Snarfwit” he is."]


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, str | None]]:
    """Return (text, embedded insult) pairs. The insult is None for non-toxic texts."""
    rng = random.Random(1)
    insults = [rng.choice(INSULTS) if rng.random() < 0.25 else None for _ in range(400)]
    texts = (
        f"{prose(rng, rng.randint(5, 300))} {insult or ''} {prose(rng, 40)}"
        for insult in insults
    )
    return list(zip(texts, insults))


def test_detects_held_out_toxic_spans_without_label_leakage(spark, examples, tmp_path):
    is_held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(len(examples))]
    labels = [
        (n, None, int(bool(insult) != is_held_out[n]))
        for n, (_, insult) in enumerate(examples)
    ]
    data_dir = samples.write_corpus(
        tmp_path, documents=enumerate(text for text, _ in examples), labels=labels
    )
    for row in queries.toxicity_scores(spark, data_dir).collect():
        text, insult = examples[row.doc_id]
        assert (row.held_out, row.predicted) == (is_held_out[row.doc_id], bool(insult))
        toxic_sentences = [
            text[start:end]
            for start, end, score in row.offending_sentences
            if score > 0.5
        ]
        assert toxic_sentences == [insult] * bool(insult)


def test_edge_case_scores_equal_noisy_or_of_sentence_scores(spark, examples):
    long_text = prose(random.Random(2), 20_000)
    texts = [
        *samples.EDGE_CASE_TEXTS,
        long_text,
        f"{long_text}\n{INSULTS[0]}",
        *(text for text, _ in examples),
    ]
    labels = [
        (n, None, int(any(insult in (text or "") for insult in INSULTS)))
        for n, text in enumerate(texts)
    ]
    labels = samples.table(
        spark, "labels", [*labels, (0, None, 1), (5, None, None), (None, None, 1)]
    )
    rows = [*enumerate(texts), (None, INSULTS[2]), (3, texts[3])]
    docs = samples.with_conflicting_columns(
        samples.table(spark, "documents", rows), "score", "label", "stems"
    )
    scored = with_toxicity(
        docs, fit_toxicity_model(docs, labels), min_sentence_score=0
    ).collect()

    assert len(scored) == len(rows)
    scores = {row.doc_id: row.score for row in scored}
    assert scores[0] == scores[1] == scores[2] < 0.1
    for row in scored:
        probabilities = [
            scores[0],
            *(sentence.score for sentence in row.offending_sentences),
        ]
        assert_close(row.score, 1 - np.prod(1 - np.array(probabilities)))
    assert (
        scores[texts.index(long_text)]
        < 0.5
        < min(scores[texts.index(long_text) + 1], scores[None])
    )


def fit_on_examples(
    spark,
    examples: list[tuple[str, str | None]],
    settings: NoisyOrConfig = NoisyOrConfig(),
) -> toxicity.ToxicityModel:
    labels = samples.table(
        spark,
        "labels",
        [(n, None, int(bool(insult))) for n, (_, insult) in enumerate(examples)],
    )
    return fit_toxicity_model(
        samples.documents(spark, (text for text, _ in examples)),
        labels,
        settings=settings,
    )


def test_long_toxic_near_duplicates_do_not_degrade_detection(spark, examples):
    # The long text is synthetic, generated from random letters.
    rng = random.Random(3)
    words = [
        "".join(rng.choices("bchjqwxy", k=9)) + "." * (n % 10 == 9) for n in range(400)
    ]
    near_duplicates = [
        (" ".join([*words[:n], "other", *words[n + 1 :], INSULTS[0]]), INSULTS[0])
        for n in range(200)
    ]
    model = fit_on_examples(spark, examples[:300] + near_duplicates)
    scored = with_toxicity(
        samples.documents(spark, (text for text, _ in examples[300:])), model
    )
    flagged_ids = {row.doc_id for row in scored.collect() if row.score > 0.5}
    assert flagged_ids == {n for n, (_, insult) in enumerate(examples[300:]) if insult}


def test_multi_block_fit_matches_single_block_fit(spark, examples, monkeypatch):
    expected = fit_on_examples(spark, examples, NoisyOrConfig(steps=8))
    monkeypatch.setattr(toxicity, "BLOCK_USES", 400)
    actual = fit_on_examples(spark, examples, NoisyOrConfig(steps=8))
    assert actual.stems == expected.stems
    assert_close(
        [*actual.weights, actual.bias, actual.leak],
        [*expected.weights, expected.bias, expected.leak],
    )


def test_scores_are_near_zero_without_labels(spark):
    docs = samples.documents(spark, INSULTS)
    model = fit_toxicity_model(docs, samples.table(spark, "labels", []))
    assert max(values(with_toxicity(docs, model), "score")) < (0.01,)


def test_held_out_accuracy_on_the_sample_corpus(spark, medium_dir):
    scores = (
        queries.toxicity_scores(spark, medium_dir)
        .where("held_out")
        .select("doc_id", "predicted")
        .toPandas()
    )
    labelled = scores.merge(pq.read_table(f"{medium_dir}/labels.parquet").to_pandas())
    assert (labelled.predicted == labelled.toxic).mean() > max(
        0.94, 1 - labelled.toxic.mean()
    )
