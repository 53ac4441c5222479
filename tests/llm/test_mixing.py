"""Test source mixing: targets against an iterative reference, sampling distributions and exact word counts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridetide.llm.mixing import Mix, MixingConfig
from ridetide.llm.shard_tree import (
    assign_blocks_to_shards,
    hypergeometric_sql,
    permutation_sql,
)
from tests.comparing import assert_close
from tests.llm import samples

SMALL_BLOCKS = MixingConfig(block_words=32, shard_blocks=100)


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["hot"] * 1100
        + ["Z"] * 200
        + ["é"] * 150
        + ["\uffff"] * 5
        + ["😀"] * 90
        + [None] * 300
        + [""] * 9
    )
    base_rows = [
        (i, samples.prose(rng, rng.randint(1, 12)), "en", source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (5000 + i, text, None, "Z")
        for i, text in enumerate([*samples.EDGE_CASE_TEXTS, samples.prose(rng, 900)])
    ]
    return [
        *base_rows,
        *edge_cases,
        *[base_rows[0]] * 30,
        (None, "no id", None, "é"),
        (6000, None, None, "wordless"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return samples.with_conflicting_columns(
        samples.table(spark, "documents", rows), "size", "key", "shard", "count"
    )


@pytest.fixture(scope="module")
def mix(docs) -> Mix:
    return Mix.plan(docs, SMALL_BLOCKS)


def test_draws_follow_hypergeometric_distribution(spark):
    small_population_sql = hypergeometric_sql("20L", "7L", "12L", "id")
    large_population_sql = hypergeometric_sql(
        "30000000000L", "10000000000L", "900L", "id"
    )
    draws = np.array(
        spark.range(4000)
        .selectExpr(small_population_sql, large_population_sql)
        .collect()
    )
    expected_pmf = [
        math.comb(7, k) * math.comb(13, 12 - k) / math.comb(20, 12) for k in range(8)
    ]
    assert_close(np.bincount(draws[:, 0]) / len(draws), expected_pmf, 0.02)
    assert (draws[:, 1].mean(), draws[:, 1].std()) == pytest.approx(
        (300, 200**0.5), abs=0.7
    )


def test_blocks_are_permuted(spark):
    sizes_df = spark.createDataFrame([(1,), (2,), (97,), (256,)], "size bigint")
    permutations_df = sizes_df.selectExpr(
        "size",
        f"transform(sequence(0L, size - 1), i -> {permutation_sql('i', 'size', '7')})",
    )
    for size, permutation in permutations_df.collect():
        assert sorted(permutation) == list(range(size))
        assert size < 3 or abs(np.corrcoef(permutation, range(size))[0, 1]) < 0.3


def test_blocks_are_assigned_once_to_balanced_shuffled_shards(spark):
    quotas = [900, 0, 7, 500]
    sources_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_number int, n_blocks bigint"
    )
    assignments = assign_blocks_to_shards(sources_df, shard_blocks=20, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (i, block) for i, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[2:] for row in assignments) == [
        (shard, i) for shard in range(71) for i in range(19 + (shard < 58))
    ]
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_number == 0]
    )
    assert 1.5 < first_source_counts.std() < 2.8


def test_each_source_meets_target_word_count(mix, rows):
    usage = mix.usage().collect()
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    assert Counter(row[:2] for row in usage) == Counter(
        (row[0], len(samples.split_words(row[1]))) for row in rows
    )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    for row in usage:
        epochs = row.target / max(row.source_size, 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 3) * row.size
        )
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        samples.get_physical_plan(mix.usage()),
    )


def test_pieces_fill_blocks_and_are_independent_of_row_order_and_partitioning(
    spark, mix, rows
):
    pieces = mix.pieces.collect()
    offsets_by_block = defaultdict(list)
    for piece in pieces:
        offsets_by_block[piece.shard, piece.position] += range(
            piece.block_offset, piece.block_offset + piece.n_words
        )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_block.values()
    )
    assert (
        sum(
            len(offsets) != SMALL_BLOCKS.block_words
            for offsets in offsets_by_block.values()
        )
        <= 7
    )
    rerun_mix = Mix.plan(
        samples.table(spark, "documents", rows[::-1], partitions=5), SMALL_BLOCKS
    )
    assert Counter(rerun_mix.pieces.collect()) == Counter(pieces)


def test_whole_documents_are_upsampled_by_source_weights(docs, rows):
    mixed_df = Mix.plan(
        docs, MixingConfig({"é": 9, None: 1}, budget=0.3)
    ).whole_documents(docs)
    row_counts = Counter(row[:4] for row in mixed_df.collect())
    total_words = sum(len(samples.split_words(row[1])) for row in rows)
    assert mixed_df.columns == docs.columns
    assert {row[3] for row in row_counts} == {"é", None}
    assert all(row_counts[row] == 3 for row in rows if row[3] == "é")
    assert sum(
        len(samples.split_words(row[1])) for row in row_counts.elements()
    ) == pytest.approx(0.3 * total_words, abs=7)


def test_join_spreads_duplicate_rows_across_partitions(spark):
    rows = [
        *((i, f"text {i}", "en", "web") for i in range(200)),
        *[(None, "the same", "en", "web")] * 400,
    ]
    docs = samples.with_conflicting_columns(
        samples.table(spark, "documents", rows), "key", "twin", "lot"
    )
    mix = Mix.plan(docs, MixingConfig(budget=2))
    mixed_df = mix.whole_documents(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(rows * 2)

    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, False)
    try:
        doc_partitions = (
            mix._attach(docs, mix.documents, "size")
            .select("doc_id", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    assert (
        max(
            Counter(
                partition_id
                for doc_id, partition_id in doc_partitions
                if doc_id is None
            ).values()
        )
        < 200
    )


def test_blocks_contain_exactly_the_planned_words(mix, docs, rows):
    text_by_id = {row[0]: row[1] for row in rows}
    expected_blocks = defaultdict(list)
    for piece in mix.pieces.orderBy("block_offset").collect():
        text = text_by_id[piece.doc_id]
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))[piece.first_word :][
            : piece.n_words
        ]
        expected_blocks[piece.shard, piece.position].append(
            (piece.doc_id, text[words[0].start() : words[-1].end()])
        )

    blocks = mix.blocks(docs).collect()
    sampled_words = Counter()
    assert len(blocks) == len(expected_blocks)
    for block in blocks:
        doc_ids, passages = zip(*expected_blocks[block.shard, block.position])
        assert (block.doc_ids, block.text) == (list(doc_ids), "\n\n".join(passages))
        assert len(samples.split_words(block.text)) == block.n_words
        sampled_words[block.source] += block.n_words
    assert sampled_words == Counter(
        {row.source: row.quota for row in mix.sources.collect()}
    )
    assert Mix.plan(docs.limit(0)).blocks(docs.limit(0)).isEmpty()
