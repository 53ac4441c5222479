"""Turn raw documents into token ids: filter by quality, deduplicate, redact PII, mix sources and encode.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Stages never
truncate text, and empty input produces empty output. All stages except the last preserve the input
columns, regardless of their names, and leave null values unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.llm.corpus import read_corpus, spare_name
from ridetide.llm.mixing import Mix
from ridetide.llm.pii import redact_pii
from ridetide.llm.quality_classifier import fit_quality_model, with_quality_score
from ridetide.llm.queries import QUALITY_THRESHOLD, round_trip, read_training_labels
from ridetide.llm.simhash import drop_near_duplicates
from ridetide.runtime import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Null text is scored as empty, and duplicate rows get the same score."""
    score_col = spare_name("score")
    scored_df = with_quality_score(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir)), score_col
    )
    return scored_df.where(F.col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates, exact duplicates or texts without words."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust `n_chars` accordingly. No rows are dropped."""
    length_col = spare_name("length")
    redacted_df = redact_pii(docs.withColumn(length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(length_col), F.lit(0))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        length_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, to give each source its target share of words.

    Null is treated as a separate source, and texts without words are excluded.
    """
    return Mix.plan(docs).whole_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and round-trip digests for each row. Null text produces no tokens."""
    return round_trip(docs, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii_redaction", redact),
    ("source_mixing", mix_sources),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in a corpus directory and return the final stage's output.

    Each stage writes a new Parquet directory, `<output_dir>/<stage name>`, which the next stage reads.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
