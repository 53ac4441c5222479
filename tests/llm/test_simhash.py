"""Test SimHash fingerprints against a bitwise reference and grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ridetide.llm import queries
from ridetide.llm.components import connected_components
from ridetide.llm.simhash import (
    SimHashConfig,
    build_covering_masks,
    drop_near_duplicates,
    group_fingerprints,
)
from tests.comparing import values
from tests.llm import samples


def plain_fingerprint(text: str | None) -> int:
    words = samples.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints: list[int]) -> list[int]:
    hashes = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= 4
    groups = np.arange(len(hashes))
    while not np.array_equal(
        next_groups := np.where(adjacency, groups, len(groups)).min(axis=1), groups
    ):
        groups = next_groups
    return groups.tolist()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    originals = [samples.prose(rng, 800) for _ in range(8)]
    near_duplicates = [
        f"{text} {samples.prose(rng, n)}"
        for text in originals[:4]
        for n in (1, 3, 10, 40)
    ]
    return [
        *samples.EDGE_CASE_TEXTS,
        *originals,
        *near_duplicates,
        originals[5].replace("k", "K"),
        *[originals[6]] * 20,
    ]


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    )
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


def test_groups_match_brute_force(spark, texts, tmp_path):
    texts = [*texts, samples.prose(random.Random(2), 70_000)]
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in enumerate(brute_force_groups(fingerprints))
    ]
    data_dir = samples.write_corpus(
        tmp_path, documents=[*enumerate(texts), (0, None), (None, texts[3])]
    )
    assert values(queries.simhash_groups(spark, data_dir)) == [
        (None, *expected[3][1:]),
        expected[0],
        *expected,
    ]
    assert len({row[2] for row in expected}) < len(set(fingerprints))


def test_splitting_skewed_buckets_preserves_components(spark):
    rng, fingerprints = random.Random(3), []
    for _ in range(12):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(25):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 4, 5]))
                )
            )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(26) for _ in range(500)]
    rng.shuffle(fingerprints)
    rows = list(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    groups = group_fingerprints(
        spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint"),
        SimHashConfig(block_size=2),
    )
    assert values(groups, "doc_id", "component_id") == list(
        enumerate(brute_force_groups(fingerprints))
    )


def test_connected_components_merges_long_chains_across_batches(spark):
    nodes = random.Random(4).sample(range(-500, 500), 60)
    chains = nodes[:45], nodes[45:]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges = spark.createDataFrame(pairs, "node bigint, parent bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        actual = values(connected_components(edges))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_deduplication_keeps_one_row_per_group(spark, texts):
    rows = [*enumerate(texts)] * 2 + [
        (None, texts[10]),
        *[(None, "without an id")] * 2,
        (3, "another third"),
    ]
    docs = samples.with_conflicting_columns(
        samples.table(spark, "documents", rows), "fingerprint", "claim", "root"
    )
    deduplicated = drop_near_duplicates(docs)
    representatives = [
        (n, texts[n])
        for n in set(brute_force_groups(list(map(plain_fingerprint, texts))))
    ]
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [*representatives, *rows[-2:]]
    )
