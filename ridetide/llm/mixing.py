"""Mix sources to target weights using only Spark SQL.

Each source's documents are concatenated in hash order, repeated across epochs, and split into blocks of words
until the source's target word count is met exactly. `shard_tree` assigns the blocks to shards.

Planning uses only per-document metadata; text is not shuffled until the plan is applied. Cumulative sums are
computed over hash ranges, so a skewed source is spread across many tasks. Only the sources table, which has
one row per source, is sorted in a single partition.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridetide.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_key,
    row_key,
    spare_name,
)
from ridetide.llm.shard_tree import assign_blocks_to_shards
from ridetide.llm.words import WORD_PATTERN
from ridetide.operators.relational import with_non_inlined_columns
from ridetide.runtime import materialize


@dataclass(frozen=True)
class MixingConfig:
    """Mixing settings. `budget` times the corpus word count is split across sources according to `weights`.

    `weights` is either a mapping by source name, where unlisted sources get weight 0, or a sequence cycled over
    the sources in code-point order, nulls last. Each source is capped at `max_epochs` times its word count, and
    any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42

    def weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(F.col("source").eqNullSafe(name), float(value))
                for name, value in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit([float(value) for value in self.weights])[
            F.col("source_number") % len(self.weights)
        ]


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _with_word_counts(docs: DataFrame) -> DataFrame:
    """Compute each row's word count (`size`) and duplicate index (`twin`) without skewing on a repeated `key`."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    rows = docs.select(
        row_key("source", "text").alias("key"),
        "doc_id",
        "source",
        word_count.alias("size"),
    )
    counts = (
        rows.withColumn("part", F.spark_partition_id())
        .groupBy(*rows.columns, "part")
        .count()
    )
    numbered = counts.withColumn(
        "first", _exclusive_cumsum("count", Window.partitionBy("key").orderBy("part"))
    )
    return numbered.selectExpr(
        *rows.columns, "explode(sequence(first, first + count - 1)) AS twin"
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixingConfig) -> DataFrame:
    """Allocate the word budget by water-filling: equal words per unit of weight, capped at each source's limit.

    Sources are sorted in the order they saturate. Each yields a candidate level that assumes only the
    preceding sources are saturated. The final level is the maximum of these candidates.
    """
    limit = config.max_epochs * F.col("source_size")
    global_window = Window.partitionBy(F.lit(0))
    saturation_window = global_window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source_number"
    )
    remaining_budget = config.budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_cumsum("limit", saturation_window)
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_number",
            F.row_number().over(global_window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumns({"weight": config.weight(), "limit": limit})
        .withColumn("level", F.try_divide(remaining_budget, remaining_weight))
        .withColumn(
            "target",
            F.least(
                limit,
                F.col("weight")
                * F.coalesce(F.max("level").over(global_window), F.lit(0)),
            ),
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "n_blocks",
            F.expr(f"(quota + {config.block_words - 1}) div {config.block_words}"),
        )
        .drop("limit", "level")
    )


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `offset`, the number of words from the same source that precede each document in hash order.

    The number of hash ranges roughly equals the documents per range, so no window partition is much larger than
    the square root of the document count.
    """
    range_bits = doc_sizes.count().bit_length() // 2 + 1
    hashed = doc_sizes.withColumn("order", F.xxhash64(F.lit(seed), "key", "twin"))
    hashed = hashed.withColumn("range", F.shiftright("order", 64 - range_bits))
    ranges = hashed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    range_offset = _exclusive_cumsum(
        "words", Window.partitionBy("source").orderBy("range")
    )
    ranges = ranges.select(
        F.struct("source", "range").alias("stretch"), range_offset.alias("before")
    )
    joined = hashed.withColumn("stretch", F.struct("source", "range")).join(
        ranges.hint("merge"), "stretch"
    )
    local_offset = _exclusive_cumsum(
        "size", Window.partitionBy("stretch").orderBy("order", "key", "twin")
    )
    return joined.select(
        *doc_sizes.columns, (F.col("before") + local_offset).alias("offset")
    )


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    - `sources`: one row per `source`, with its `weight`, and its `source_size` and `target` in words.
    - `documents`: each input row's `doc_id`, `source` and `size`, uniquely identified by `key` and `twin`.
    - `pieces`: one row per document span and `epoch`. The `n_words` starting at `first_word` are placed at
      `block_offset` in the block identified by `shard` and `position`.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    @classmethod
    def plan(cls, docs: DataFrame, config: MixingConfig = MixingConfig()) -> "Mix":
        """Plan a mix from rows of `doc_id`, `source` and `text`. The plan is independent of input partitioning.

        Null or blank text has size 0 and is never sampled. A null source or id is treated as a regular value.
        Duplicate rows count as separate documents. Long texts span as many blocks as needed.
        Other columns are ignored, and empty input produces an empty mix.
        """
        doc_sizes = materialize(_with_word_counts(docs))
        sources = broadcast_if_small(
            materialize(_compute_source_targets(doc_sizes, config)),
            F.coalesce(F.octet_length("source"), F.lit(0)) + 80,
        )
        block_words = config.block_words
        spans = (
            _join_sources(_with_word_offsets(doc_sizes, config.seed), sources)
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
            )
            .withColumn("start", F.expr("epoch * source_size + offset"))
            .withColumn("stop", F.expr("least(start + size, quota)"))
            .where("start < stop")
            .withColumn(
                "block",
                F.expr(
                    f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
                ),
            )
        )
        pieces = spans.selectExpr(
            *"key twin doc_id size epoch source_number block".split(),
            f"greatest(block * {block_words} - start, 0) AS first_word",
            f"least(stop, (block + 1) * {block_words}) - greatest(start, block * {block_words}) AS n_words",
            f"greatest(start - block * {block_words}, 0) AS block_offset",
        )
        assignments = assign_blocks_to_shards(sources, config.shard_blocks, config.seed)
        return cls(
            sources,
            doc_sizes,
            pieces.join(assignments.hint("merge"), ["source_number", "block"]),
        )

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, words `taken`, `source` and `shards`."""
        aggregates = F.sum("n_words").alias("taken"), F.collect_set("shard").alias(
            "shards"
        )
        doc_usage = self.pieces.groupBy("key", "twin").agg(*aggregates)
        return _join_sources(
            self.documents.join(doc_usage, ["key", "twin"], "left"), self.sources
        ).selectExpr(
            *"doc_id size source_size target".split(),
            "coalesce(taken, 0) AS taken",
            "source",
            "sort_array(coalesce(shards, array())) AS shards",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of the planned `docs` once per time it is sampled, partitioned by shard in mix order.

        Documents are not split: each takes the position of its middle word. Rows with the same id, source
        and text all get their other columns from one of those rows.
        """
        sort_col = spare_name("place")
        middle_pieces = self.pieces.where(
            "size div 2 BETWEEN first_word AND first_word + n_words - 1"
        )
        positions = middle_pieces.withColumn(
            sort_col, F.struct("shard", "position", "block_offset")
        )
        joined = self._attach(docs, positions, sort_col)
        return (
            joined.repartition(F.col(sort_col)["shard"])
            .sortWithinPartitions(sort_col)
            .drop(sort_col)
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Pack the planned `docs` into blocks, split at word boundaries and partitioned by shard in mix order.

        Each block has `shard`, `position`, `source`, `n_words`, `text`, and the `doc_ids` of its passages.
        Whitespace within a passage is preserved, and passages are separated by a blank line. Only a
        source's last block can be shorter than `block_words`.
        """
        span = F.struct("shard", "position", "block_offset", "first_word", "n_words")
        doc_spans = self.pieces.groupBy("key", "twin").agg(
            F.collect_list(span).alias("cuts")
        )
        texts = self._attach(docs.select("doc_id", "source", "text"), doc_spans, "cuts")
        # `runs` alternates between words and the whitespace that separates them.
        tokenised = with_non_inlined_columns(
            texts, runs=rf"regexp_extract_all(text, r'{WORD_PATTERN}|(?<=\S)\s+', 0)"
        )
        text_sql = "array_join(slice(runs, int(2 * cut.first_word + 1), int(2 * cut.n_words - 1)), '')"
        passage_sql = f"cut.shard, cut.position, struct(cut.block_offset, cut.n_words, doc_id, {text_sql} AS text) AS passage"
        passages = tokenised.selectExpr(
            "source", f"inline(transform(cuts, cut -> struct({passage_sql})))"
        )
        grouped = passages.repartition("shard").groupBy("shard", "position", "source")
        blocks = grouped.agg(
            F.sum("passage.n_words").alias("n_words"),
            F.sort_array(F.collect_list("passage")).alias("passages"),
        )
        output_cols = {
            "text": F.array_join("passages.text", "\n\n"),
            "doc_ids": F.col("passages.doc_id"),
        }
        return (
            blocks.withColumns(output_cols)
            .drop("passages")
            .sortWithinPartitions("shard", "position")
        )

    def _attach(
        self, docs: DataFrame, assignments: DataFrame, value_col: str
    ) -> DataFrame:
        """Join `assignments`, keyed by `key` and `twin`, to `docs`, returning the document columns and `value_col`.

        To limit skew, duplicates of a row are salted into buckets of about the square root of the document count.
        This bounds both the duplicates per task and the number of buckets beyond a row's first, which are broadcast.
        """
        key = spare_name("key")
        salt = spare_name("lot")
        bucket_size = math.isqrt(self.documents.count()) + 1
        join_keys = F.col("key").alias(key), F.expr(f"twin div {bucket_size}").alias(
            salt
        )
        keyed = docs.withColumn(key, row_key("source", "text"))
        assignments = assignments.select(*join_keys, value_col)
        joined = deduplicate_by_key(keyed, key).join(
            assignments.where(F.col(salt) == 0).hint("merge"), key
        )
        extra_buckets = self.documents.where(
            f"twin > 0 AND twin % {bucket_size} = 0"
        ).select(*join_keys)
        if not extra_buckets.isEmpty():
            replicated = deduplicate_by_key(
                keyed.join(F.broadcast(extra_buckets), key, "semi"), key
            ).join(F.broadcast(extra_buckets), key)
            joined = joined.unionByName(
                replicated.join(
                    assignments.where(F.col(salt) > 0).hint("merge"), [key, salt]
                )
            )
        return joined.drop(key, salt)


def _join_sources(documents: DataFrame, sources: DataFrame) -> DataFrame:
    renamed = sources.withColumnRenamed("source", "name")
    return documents.join(renamed, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )
