"""Test the pipeline end to end on a synthetic corpus, and every query on empty tables."""

import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridetide.llm import queries
from ridetide.llm.corpus import TABLE_SCHEMAS, read_corpus
from ridetide.llm.pii import redact_pii, with_personal_data
from ridetide.llm.simhash import with_fingerprint
from ridetide.llm.text_statistics import with_text_counts
from ridetide.llm.toxicity import fit_toxicity_model, with_toxicity
from ridetide.llm.vocabulary import Vocabulary
from tests.comparing import running
from tests.llm import samples
from tests.llm.samples import junk, prose

COLUMNS = {
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.license_findings: "doc_id:bigint,license:string",
    queries.quality_verdicts: "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.personal_data_spans: "n_card:bigint,n_phone:bigint,base_sha256:string,spans:string",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.page_articles: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    corpus_pipeline.run: "token_ids:array<int>",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus and return its directory.

    IDs 0-99 are high quality, 100-129 are low quality, 130-139 are exact or near duplicates,
    and the remaining rows are edge cases.
    """
    rng = random.Random(1)
    texts = [prose(rng, 300) for _ in range(100)] + [junk(rng, 200) for _ in range(30)]
    texts[1] += " Write to jo@mail.example today."
    texts += [texts[0]] * 5 + [texts[2].replace(" ", "  ", n) for n in range(1, 6)]
    rows = [
        (doc_id, text, "en", None if doc_id % 10 == 1 else "hot", len(text))
        for doc_id, text in enumerate(texts)
    ]
    edge_cases = [
        *enumerate(samples.EDGE_CASE_TEXTS, 140),
        rows[3],
        (None, prose(rng, 300)),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(130)]
    return samples.write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows + edge_cases, labels=labels
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    encoded = corpus_pipeline.run(spark, corpus_dir, tmp_path).collect()
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == list(TABLE_SCHEMAS["documents"])
        for table in stage_outputs
    )
    filtered, deduplicated, redacted, mixed = (
        [row for row in table.to_pylist() if row["lang"]] for table in stage_outputs
    )

    assert sorted(row["doc_id"] for row in filtered) == sorted(
        [*range(100), 3, *range(130, 140)]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(100))
    (changed_row,) = (row for row in redacted if row not in deduplicated)
    assert changed_row["text"].endswith("Write to [EMAIL] today.") and changed_row[
        "n_chars"
    ] == len(changed_row["text"])
    assert len(redacted) == 100 and all(row in redacted for row in mixed)
    assert (
        mixed.count(changed_row) == 3
        and 55 < sum(row["source"] == "hot" for row in mixed) < 75
    )

    tokens = Vocabulary.load().tokens
    decoded = Counter(
        (row.doc_id, b"".join(map(tokens.get, row.token_ids)).decode())
        for row in encoded
    )
    assert decoded == Counter(
        (row["doc_id"], row["text"]) for row in stage_outputs[-1].to_pylist()
    )


def test_stages_preserve_extra_columns(spark, corpus_dir):
    extra_columns = (
        "score",
        "label",
        "fingerprint",
        "component_id",
        "spans",
        "length",
        "size",
        "taken",
        "rank",
    )
    docs = samples.with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), *extra_columns
    )
    calls = {
        name: lambda run=stage: run(spark, docs, corpus_dir).toArrow()
        for name, stage in corpus_pipeline.STAGES
    }
    with running(calls) as futures:
        *stage_outputs, encoded = (future.result() for future in futures.values())
    assert encoded.num_rows == docs.count()
    for table in stage_outputs:
        assert table.column_names == docs.columns
        assert {
            value for name in extra_columns for value in table[name].to_pylist()
        } == {"mine"}


def test_invalid_utf8_is_read_as_replacement_characters(spark, corpus_dir):
    # Deliberately malformed UTF-8: an invalid byte, and a truncated multi-byte sequence at the end.
    raw_bytes = b"Caf\xe9 owners write to jo@mail.example \xf0\x9f"
    malformed_df, sanitized_df = (
        samples.documents(spark, [""]).withColumn("text", F.lit(text).cast("string"))
        for text in (raw_bytes, raw_bytes.decode(errors="replace"))
    )
    docs, labels = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    score_toxicity = partial(with_toxicity, model=fit_toxicity_model(docs, labels))
    for operator in (
        queries.round_trip,
        with_fingerprint,
        with_personal_data,
        with_text_counts,
        score_toxicity,
    ):
        assert (
            operator(malformed_df).drop("text").collect()
            == operator(sanitized_df).drop("text").collect()
        )
    assert (
        redact_pii(malformed_df).first().text
        == "Caf\ufffd owners write to [EMAIL] \ufffd"
    )


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    empty_dir = samples.write_corpus(tmp_path_factory.mktemp("empty"))

    def run_query(query) -> tuple[str, list]:
        result_df = query(spark, empty_dir)
        return result_df.schema.simpleString(), result_df.collect()

    with running({query: partial(run_query, query) for query in COLUMNS}) as futures:
        yield futures


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_input_returns_expected_schema_and_no_rows(empty_results, query):
    schema, rows = empty_results[query].result()
    assert COLUMNS[query] in schema
    assert rows == []
