"""Corpus table schemas and DataFrame helpers shared by several operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetide.runtime import materialize
from ridetide.sources.schemas import conform_to_schema

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

BROADCAST_BYTES = 32 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` and conform it to its declared schema."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    return conform_to_schema(spark.read.parquet(path), TABLE_SCHEMAS[name], path)


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its estimated size is at most `BROADCAST_BYTES`.

    Larger DataFrames use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    total_bytes = materialized_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def row_key(*content_cols: str) -> Column:
    """Build a non-null key that identifies rows with the same `doc_id` and `content_cols` values."""
    null_flags = (F.isnull(name) for name in ("doc_id", *content_cols))
    return F.struct(
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64(*null_flags, *content_cols).alias("digest"),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, chosen deterministically. Each task drops its own duplicates before the shuffle."""
    tiebreak_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name not in (key, "text")
    ]
    rank_col = spare_name("rank")
    window = Window.partitionBy(key).orderBy(
        F.xxhash64(F.to_json(F.struct(*tiebreak_cols)))
    )
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def sample_by_hash(
    df: DataFrame, digest: Column, n_rows: int, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` of the `n_rows` in `df`, taking the lowest 64-bit `digest` values in ascending order.

    Each task first filters by a hash threshold, so only about twice the sample size reaches the sort.
    """
    fraction = (2 * max_rows + 100) / max(n_rows, 1)
    return df.where(digest / 2.0**64 + 0.5 <= fraction).orderBy(digest).limit(max_rows)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_ids: int
) -> DataFrame:
    """Sample up to `max_ids` labelled ids and return their documents' `text` and `label` (as a double).

    Ids are sampled by hash for reproducibility. Null labels and ids are ignored, and labels for duplicate
    ids are averaged. The text is not shuffled, and `max_ids` bounds the broadcast size.
    """
    labels_df = (
        labels.where(F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col(label).cast("int")).alias("label"))
    )
    matched_df = materialize(
        labels_df.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_df = sample_by_hash(
        matched_df, F.xxhash64("doc_id"), matched_df.count(), max_ids
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_df), "doc_id")
        .select("text", "label")
    )
