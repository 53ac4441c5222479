"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.llm.byte_pairs import BytePairCodec
from ridetide.llm.corpus import read_corpus
from ridetide.llm.licenses import with_licenses
from ridetide.llm.mixing import Mix
from ridetide.llm.neighbours import HammingIndex
from ridetide.llm.page_templates import infer_templates, with_main_text
from ridetide.llm.pii import BASE_PII_TYPES, with_personal_data
from ridetide.llm.quality_classifier import fit_quality_model, with_quality_score
from ridetide.llm.quality_rules import evaluate_quality
from ridetide.llm.simhash import find_near_duplicate_groups
from ridetide.llm.toxicity import fit_toxicity_model, with_toxicity
from ridetide.llm.vocabulary import Vocabulary

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the 20% of document ids excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").where(~is_held_out())


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        is_held_out().alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return with_quality_score(docs, model).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    scanned = with_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the base rules and the outlier test for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(read_corpus(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "peer_group"
    )


def round_trip(docs: DataFrame, *kept: str, rank_file: str | None = None) -> DataFrame:
    """Return each row's token count, hashes of its token ids and decoded text, and the codec outputs in `kept`."""
    codec = BytePairCodec(docs.sparkSession, Vocabulary.load(rank_file))
    return codec.encode(docs, ("packed_ids", "decoded", *kept)).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *kept,
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests for verifying its token ids and decoded text."""
    return round_trip(read_corpus(spark, data_dir, "documents"), rank_file=rank_file)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return with_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("bigint").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each vector whose id is divisible by `query_every`, excluding itself."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return HammingIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % query_every == 0), k
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing site boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = with_main_text(pages, infer_templates(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and the offending sentences."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return with_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), "offending_sentences"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the data mix samples from each document and the shards they are assigned to."""
    return Mix.plan(read_corpus(spark, data_dir, "documents")).usage()
