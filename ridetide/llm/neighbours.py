"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

A rotation learned by iterative quantisation (Gong and Lazebnik, 2011) encodes each vector as 64 bits.
Codes are split into substrings, each with its own hash table (Norouzi, Punjani and Fleet, 2012). Two codes within
the Hamming radius must be close in at least one substring, so probing nearby keys in every table finds all
candidates. The candidates are then reranked using their original vectors.

Rows are hash-partitioned into shards and queries into blocks, and a task processes one shard-block pair at a time.
The radius is calibrated on the whole table, so it shrinks as the table grows denser, and each shard returns only
matches within it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridetide.llm.corpus import sample_by_hash
from ridetide.operators.per_series import column_to_matrix
from ridetide.operators.relational import top_k_per_group, union_all
from ridetide.runtime import materialize, spread

CODE_BITS = 64

# Queries probed per batch. In the worst case, each query matches every row of a shard in every table.
_PROBE_BATCH_SIZE = 64

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class HashingConfig:
    """Index settings. The rotation is trained on at most `sample_rows` vectors, but every row is indexed.

    The search radius is calibrated on `trial_queries` of the sampled vectors. It is the smallest radius that
    recalls a `coverage` fraction of their true neighbours in the full table.
    """

    substrings: int = 5
    shard_rows: int = 8192
    block_queries: int = 8192
    sample_rows: int = 8192
    rotation_steps: int = 30
    trial_queries: int = 500
    coverage: float = 0.99


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their L2 norms. Scaling by powers of two is exact and keeps the squares finite."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt(np.square(scaled).sum(axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled, norms = _rescale_vectors(vectors)
    return scaled / norms[:, None]


@dataclass(frozen=True)
class Coder:
    """Binary encoder that normalises, centres and rotates a vector, then keeps the sign of each component."""

    center: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_iterations: int) -> "Coder":
        """Learn a rotation of the principal components that minimises the sample's binary quantisation error."""
        normalised = _l2_normalise(sample)
        centered = normalised - normalised.mean(axis=0)
        components = np.linalg.eigh(centered.T @ centered)[1][:, -CODE_BITS:]
        projected = centered @ components
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(CODE_BITS, components.shape[1]))
        )[0].T
        for _ in range(n_iterations):
            u, _, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation), full_matrices=False
            )
            rotation = u @ vt
        return cls(normalised.mean(axis=0), components @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits(
                (_l2_normalise(vectors) - self.center) @ self.rotation > 0, axis=1
            )
            .view("<u8")
            .ravel()
        )


class MultiIndexHashTables:
    """One hash table per code substring, mapping each substring value to the indices of the codes that have it."""

    def __init__(self, codes: np.ndarray, n_substrings: int):
        self.codes, self.tables = codes, []
        for start_bit, end_bit in pairwise(
            CODE_BITS * i // n_substrings for i in range(n_substrings + 1)
        ):
            values = np.arange(1 << (end_bit - start_bit))
            keys = (codes >> start_bit).astype(np.int64) & values[-1]
            offsets = np.concatenate(
                [[0], np.cumsum(np.bincount(keys, minlength=len(values)))]
            )
            masks = np.argsort(np.bitwise_count(values), kind="stable")
            self.tables.append(
                (
                    start_bit,
                    np.argsort(keys),
                    offsets,
                    masks,
                    np.bitwise_count(masks).astype(int),
                )
            )

    def within(self, query_codes: np.ndarray, radius: int) -> dict[int, np.ndarray]:
        """Map each query index to the sorted indices of all codes within `radius` bits, omitting unmatched queries.

        The per-table radii, each plus one, sum to more than `radius`, so by the pigeonhole principle none is missed.
        """
        matches = []
        for table_idx, (start_bit, row_indices, offsets, masks, popcounts) in enumerate(
            self.tables
        ):
            n_probes = np.searchsorted(
                popcounts, (radius - table_idx) // len(self.tables), side="right"
            )
            keys = masks[:n_probes] ^ (
                (query_codes[:, None] >> start_bit) % len(masks)
            ).astype(np.int64)
            starts = offsets[keys].ravel()
            sizes = np.diff(offsets)[keys]
            query_indices = np.arange(len(query_codes)).repeat(sizes.sum(axis=1))
            sizes = sizes.ravel()
            hits = row_indices[
                np.arange(len(query_indices))
                + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            ]
            in_radius = np.flatnonzero(
                np.bitwise_count(self.codes[hits] ^ query_codes[query_indices])
                <= radius
            )
            matches.append(query_indices[in_radius] << 32 | hits[in_radius])
        pairs = np.sort(np.concatenate(matches))
        query_indices, hits = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        group_starts = np.flatnonzero(np.diff(query_indices, prepend=-1))
        return dict(
            zip(query_indices[group_starts].tolist(), np.split(hits, group_starts[1:]))
        )


def _select_top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> dict[int, float]:
    """Return the top `k` distinct ids and their scores. `ids` must be ascending so ties go to the smaller id."""
    top_k = {}
    while len(top_k) < k and len(ids):
        best_idx = scores.argmax()
        top_k[int(ids[best_idx])] = float(scores[best_idx])
        ids, scores = ids[ids != ids[best_idx]], scores[ids != ids[best_idx]]
    return top_k


def _search_shard(
    k: int, radius: int, n_substrings: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return _MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids, (vectors, norms) = shard["vec_id"].to_numpy(), _rescale_vectors(
        column_to_matrix(shard, "embedding")
    )
    tables = MultiIndexHashTables(
        shard["code"].to_numpy().view(np.uint64), n_substrings
    )
    query_ids = queries["vec_id"].to_pylist()
    query_codes = queries["code"].to_numpy().view(np.uint64)
    query_vectors, query_norms = _rescale_vectors(
        column_to_matrix(queries, "embedding")
    )
    matches = []
    for start in range(0, len(query_codes), _PROBE_BATCH_SIZE):
        for offset, candidates in tables.within(
            query_codes[start : start + _PROBE_BATCH_SIZE], radius
        ).items():
            query_idx = start + offset
            candidates = candidates[ids[candidates] != query_ids[query_idx]]
            scores = (vectors[candidates] * query_vectors[query_idx]).sum(axis=1) / (
                norms[candidates] * query_norms[query_idx]
            )
            top_k = _select_top_k(ids[candidates], scores, k).items()
            matches += [
                {"query_id": query_ids[query_idx], "vec_id": vec_id, "score": score}
                for vec_id, score in top_k
            ]
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


def _find_calibration_neighbours(
    trials: pa.Table, coder: Coder, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cosine `score` and Hamming distance (`bits`) of each calibration query's `k` nearest rows per batch."""
    vectors = column_to_matrix(trials, "embedding")
    ids = trials["vec_id"].to_numpy()
    normalised = _l2_normalise(vectors)
    codes = coder.encode(vectors)
    for batch in map(pa.table, batches):
        cosines = normalised @ _l2_normalise(column_to_matrix(batch, "embedding")).T
        cosines[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
        count = min(k, batch.num_rows)
        trial_indices = np.arange(len(ids)).repeat(count)
        nearest = np.argpartition(cosines, -count)[:, -count:].ravel()
        distances = np.bitwise_count(
            codes[trial_indices] ^ batch["code"].to_numpy().view(np.uint64)[nearest]
        )
        neighbours = pa.record_batch(
            {
                "trial": trial_indices,
                "score": cosines[trial_indices, nearest],
                "bits": distances.astype(np.int32),
            }
        )
        yield neighbours.filter(np.isfinite(cosines[trial_indices, nearest]))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>)"
    )
    return typed.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )


def _with_hash_codes(vectors: DataFrame, coder: Coder) -> DataFrame:
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            coder.encode(
                embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
            ).view(np.int64)
        )

    valid_vectors = (
        _filter_valid_vectors(vectors)
        .where(F.size("embedding") == len(coder.center))
        .distinct()
    )
    return materialize(
        valid_vectors.withColumn("code", F.arrow_udf(encode, "bigint")("embedding"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


@dataclass(frozen=True)
class HammingIndex:
    """An index over `rows` of `vec_id`, `embedding` and `code`, with its encoder and radius calibration queries."""

    rows: DataFrame
    coder: Coder
    trials: pa.Table
    settings: HashingConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, config: HashingConfig = HashingConfig()
    ) -> "HammingIndex":
        """Index every valid row of `vec_id` and `embedding`. Other columns are ignored.

        A row is dropped, both here and as a query, if its id is null, or its vector is null, zero, has a null
        or non-finite component, or does not have the most common dimension. Rows are deduplicated.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimension, n_rows = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = (
            _filter_valid_vectors(vectors)
            .where(F.size("embedding") == dimension)
            .distinct()
        )
        sample_table = sample_by_hash(
            valid_vectors, F.xxhash64("vec_id", "embedding"), n_rows, config.sample_rows
        ).toArrow()
        sample = (
            column_to_matrix(sample_table, "embedding")
            if sample_table.num_rows
            else np.ones((1, dimension))
        )
        coder = Coder.fit(sample, config.rotation_steps)
        n_trials = min(sample_table.num_rows, config.trial_queries)
        return cls(
            _with_hash_codes(vectors, coder),
            coder,
            sample_table.take(np.arange(n_trials)),
            config,
        )

    def radius_for(self, k: int) -> int:
        """Find the Hamming radius that meets the target recall at `k` on the calibration queries, in a single scan."""
        if not self.trials.num_rows:
            return CODE_BITS
        find_neighbours = partial(
            _find_calibration_neighbours, self.trials, self.coder, k
        )
        neighbours = self.rows.mapInArrow(
            find_neighbours, "trial bigint, score double, bits int"
        )
        distances = (
            top_k_per_group(neighbours, ["trial"], [F.desc("score"), "bits"], k, "rank")
            .toArrow()["bits"]
            .to_numpy()
        )
        return (
            int(np.quantile(distances, self.settings.coverage, method="higher"))
            if len(distances)
            else CODE_BITS
        )

    def search(
        self, queries: DataFrame, k: int, radius: int | None = None
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and cosine `score` for each query's `k` approximate nearest neighbours.

        A query never matches its own id, and ties go to the smaller id. Queries with fewer than `k` matches are
        retried with a larger radius, so fewer are returned only if the index has too few rows, and none if it is
        empty. An id with multiple vectors is scored by its nearest one. A `radius` of 64 makes the search exact.
        """
        pending = _with_hash_codes(queries, self.coder)
        results = []
        radius = self.radius_for(k) if radius is None else radius
        while radius < CODE_BITS:
            matches = materialize(self._nearest_within(pending, k, radius))
            completed_ids = matches.where(F.col("rank") == k).select("query_id")
            pending = materialize(
                pending.join(
                    completed_ids.toDF("vec_id").hint("merge"), "vec_id", "anti"
                )
            )
            if pending.isEmpty():
                return union_all([*results, matches])
            results.append(
                matches.join(completed_ids.hint("merge"), "query_id", "semi")
            )
            radius = 2 * radius + self.settings.substrings
        return union_all([*results, self._nearest_within(pending, k, CODE_BITS)])

    def _nearest_within(
        self, encoded_queries: DataFrame, k: int, radius: int
    ) -> DataFrame:
        n_shards = max(math.ceil(self.rows.count() / self.settings.shard_rows), 1)
        n_blocks = max(
            math.ceil(encoded_queries.count() / self.settings.block_queries), 1
        )
        query_side = encoded_queries.select(
            "*",
            _explode_partition_ids(n_shards).alias("shard"),
            _hash_partition_id(n_blocks).alias("block"),
        )
        index_side = self.rows.select(
            "*",
            _hash_partition_id(n_shards).alias("shard"),
            _explode_partition_ids(n_blocks).alias("block"),
        )
        query_side, index_side = (
            spread(side, "shard", "block").groupBy("shard", "block")
            for side in (query_side, index_side)
        )
        n_substrings = self.settings.substrings
        matches = query_side.cogroup(index_side).applyInArrow(
            lambda block, shard: _search_shard(k, radius, n_substrings, block, shard),
            from_arrow_schema(_MATCH_SCHEMA),
        )
        scored = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_k_per_group(
            scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")
