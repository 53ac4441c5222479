"""Group near-duplicate documents using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): two fingerprints within
the Hamming radius collide under at least one mask, so the groups exactly match an all-pairs comparison.
Fingerprints are deduplicated before the search, and each bucket emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.llm.batches import text_or_empty, with_computed_columns
from ridetide.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from ridetide.llm.corpus import deduplicate_by_key, row_key, spare_name
from ridetide.llm.words import WordSpans
from ridetide.runtime import materialize


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    `radius` is the maximum Hamming distance for a match; each extra bit doubles the number of masks.
    Buckets larger than `block_size` are split into blocks that are compared pairwise across several tasks.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    block_size: int = 1024


def _hash_shingles(
    words: WordSpans, settings: SimHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle. A text shorter than a shingle counts as one shingle."""
    normalized = words.data.copy()
    normalized[words.ends] = 0x20
    lengths = words.ends - words.starts + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    joined = normalized[
        np.arange(offsets[-1]) + np.repeat(words.starts - offsets[:-1], lengths)
    ].tobytes()

    starts = np.arange(len(words.starts))
    stops = np.minimum(starts + settings.shingle_words, words.first[words.owner + 1])
    is_shingle = (stops - starts == settings.shingle_words) | (
        starts == words.first[words.owner]
    )
    byte_ranges = zip(
        offsets[starts[is_shingle]].tolist(), (offsets[stops[is_shingle]] - 1).tolist()
    )
    hash_fn, seed = xxhash.xxh64_digest, settings.seed
    digests = b"".join(
        [hash_fn(joined[start:stop], seed) for start, stop in byte_ranges]
    )
    return np.frombuffer(digests, ">u8").astype("<u8"), words.owner[is_shingle]


def _compute_fingerprints(
    settings: SimHashConfig, texts: pa.Array
) -> dict[str, np.ndarray]:
    hashes, text_idx = _hash_shingles(WordSpans(pc.ascii_lower(texts)), settings)
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx * 256 + col, minlength=256 * len(texts)).reshape(-1, 256)
        for col in byte_columns
    )
    bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
    majority_bits = (
        2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def with_fingerprint(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add a bigint `fingerprint` column with the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased first. Null texts and texts without words get fingerprint 0.
    """
    return with_computed_columns(
        docs,
        partial(_compute_fingerprints, settings),
        "fingerprint bigint",
        text_or_empty(),
    )


def build_covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any set of `radius` bits is cleared by at least one mask.

    Each bit position is assigned a non-zero vector in GF(2)^(radius + 1), and mask `v` keeps the bits whose
    vector has an odd dot product with `v`. For any `radius` vectors, some non-zero `v` is orthogonal to all.
    """
    n_masks = 2 ** (radius + 1) - 1
    mask_bits = (
        np.bitwise_count(
            np.arange(1, n_masks + 1)[:, None] & (np.arange(64) % n_masks + 1)
        )
        % 2
    )
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def _find_tile_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile and yield spanning edges. Each offset is vectorized over the batch."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        union_find = UnionFind(members)
        indices = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < tile_ends[indices]]
            matches = indices[
                np.bitwise_count(
                    (members[indices] ^ members[indices + offset]).view(np.uint64)
                )
                <= radius
            ]
            union_find.link(matches, matches + offset)
        yield union_find.links()


def find_spanning_edges(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within the radius."""
    bucket_exprs = (
        f"xxhash64({mask_idx}, fingerprint & {mask}L)"
        for mask_idx, mask in enumerate(build_covering_masks(settings.radius))
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    )
    candidate_buckets = bucketed.groupBy("bucket").count().where("count > 1")
    candidate_buckets = materialize(
        candidate_buckets.select(
            "bucket", F.ceil(F.col("count") / settings.block_size).alias("blocks")
        )
    )
    block_pairs = bucketed.join(candidate_buckets.hint("merge"), "bucket").selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiles = block_pairs.groupBy(
        "bucket", F.least("own", "other"), F.greatest("own", "other")
    )
    members = tiles.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return members.mapInArrow(partial(_find_tile_edges, settings.radius), EDGE_SCHEMA)


def _find_component_roots(
    fingerprints: DataFrame, min_col: str, settings: SimHashConfig
) -> DataFrame:
    """Return one row per `fingerprint`, with its component `root` and the fingerprint's minimum `min_col`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(min_col).alias(min_col))
    )
    roots = connected_components(
        find_spanning_edges(distinct, settings)
    ).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(roots.hint("merge"), "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    The input must be materialized and have `doc_id` and `fingerprint` columns.
    """
    roots = materialize(_find_component_roots(fingerprints, "doc_id", settings))
    # Materializing both sides lets adaptive query execution split these joins on a skewed root or fingerprint.
    component_ids = materialize(
        roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    components = roots.join(component_ids.hint("merge"), "root").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(components.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and blank texts get fingerprint 0 and are matched like any other. All rows are returned, including
    duplicates; matching uses only the text, never the id. `component_id` is null only if every id in the
    group is null. Other columns are ignored, and empty input gives empty output.
    """
    return group_fingerprints(
        materialize(
            with_fingerprint(docs.select("doc_id", "text"), settings).drop("text")
        ),
        settings,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken deterministically.
    """
    key_col = spare_name("key")
    sort_key = F.struct(
        F.isnull("doc_id").alias("is_unnamed"), row_key("text").alias(key_col)
    )
    candidates = docs.select("text", sort_key.alias("claim"))
    roots = _find_component_roots(
        with_fingerprint(candidates, settings), "claim", settings
    )
    canonical_keys = (
        roots.groupBy("root")
        .agg(F.min("claim")[key_col].alias(key_col))
        .select(key_col)
    )
    return (
        deduplicate_by_key(docs.withColumn(key_col, row_key("text")), key_col)
        .join(canonical_keys.hint("merge"), key_col)
        .drop(key_col)
    )
