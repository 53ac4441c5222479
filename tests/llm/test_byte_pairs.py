"""Test BPE encoding, incremental editing and decoding against tiktoken."""

import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridetide.llm import queries
from ridetide.llm.byte_pairs import BytePairCodec, edit_pieces
from ridetide.llm.prefix_tables import Encoder
from ridetide.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm import samples

FRAGMENTS = [*"ast'r e1.\n\t\x1c\x85\xa0\u2003\u3000é漢😀"]
FRAGMENTS += ["  ", "'ll", "ing", "the", "aaaa", "====", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def build_reference_encoder(vocabulary: Vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


def test_large_batch_encoding_matches_tiktoken(encoder, expected_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(20_000)
    ]
    texts += [
        fragment * n for fragment in ("a", "=", " ", "ab", "0") for n in range(200)
    ]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_small_batch_encoding_matches_tiktoken(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_multilingual_vocabulary_matches_tiktoken():
    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    rng = random.Random(1)
    tokens = list(vocabulary.ranks)
    texts = [
        b"".join(rng.choices(tokens, k=40)).decode(errors="ignore") for _ in range(200)
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    merge_ranks = {b"bc": 256, b"ab": 257, b"cd": 258, b"abcd": 259}
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)} | merge_ranks)
    texts = ["abcd", "abcde", "abab"]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5), TEXTS), max_size=6))
def test_incremental_edits_match_full_reencoding(vocabulary, expected_ids, edits):
    text, pieces = "", []
    for start, length, inserted in edits:
        text = text[:start] + inserted + text[start + length :]
        pieces = edit_pieces(vocabulary, pieces, start, start + length, inserted)
        assert [
            i
            for piece, table in pieces
            for i in vocabulary.read_back(piece.encode(), table)
        ] == expected_ids(text)


def test_edit_recomputes_only_nearby_prefixes(vocabulary, monkeypatch):
    text = samples.prose(random.Random(2), 2000) + " " + "long" * 500
    pieces = edit_pieces(vocabulary, [], 0, 0, text)
    recomputed_counts = []
    last_tokens = vocabulary.last_tokens

    def spy_last_tokens(piece: bytes, known=()) -> list[int]:
        recomputed_counts.append(len(piece) - len(known))
        return last_tokens(piece, known)

    monkeypatch.setattr(vocabulary, "last_tokens", spy_last_tokens)
    edit_pieces(vocabulary, pieces, len(text), len(text), "er")
    assert sum(recomputed_counts) == 2
    edit_pieces(vocabulary, pieces, 5000, 5003, "new")
    assert sum(recomputed_counts) < 30


def test_token_digests_handle_edge_case_rows(spark, expected_ids, tmp_path):
    texts = [*samples.EDGE_CASE_TEXTS, samples.prose(random.Random(3), 200_000)]
    rows = [(None, "no id"), *enumerate(texts), (len(texts) - 1, texts[-1])]

    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = queries.token_digests(
        spark, samples.write_corpus(tmp_path, documents=rows)
    ).collect()
    assert list(map(tuple, actual)) == [
        (doc_id, *compute_digests(text or "")) for doc_id, text in rows
    ]


def test_codec_edits_and_decodes_rows(spark, vocabulary, expected_ids):
    codec = BytePairCodec(spark, vocabulary)
    edits = [
        ("we'r here", 4, 4, "e"),
        ("walk", None, None, "ing"),
        (None, 0, 9, "new"),
        ("a b c", 1, 3, None),
    ]
    docs = spark.createDataFrame(
        edits, "text string, start int, end int, inserted string"
    )
    encoded_df = codec.encode_for_editing(
        samples.with_conflicting_columns(docs, "token_ids", "pieces")
    )
    edited_df = codec.edit(encoded_df, F.col("start"), F.col("end"), F.col("inserted"))
    actual = codec.decode(edited_df).select("text", "token_ids", "decoded").collect()
    expected_texts = "we're here", "walking", "new", "a c"
    assert list(map(tuple, actual)) == [
        (text, expected_ids(text), text.encode()) for text in expected_texts
    ]

    token_ids_df = spark.createDataFrame(
        [([],), (None,), ([1, None],), ([-1],), ([10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in codec.decode(token_ids_df).collect()] == [
        b"",
        None,
        None,
        None,
        None,
    ]
