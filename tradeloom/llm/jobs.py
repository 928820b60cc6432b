"""Predefined jobs that each apply one operator, with production settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import (
    bpe,
    decontamination,
    line_dedup,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
)
from tradeloom.llm.documents import text_or_empty
from tradeloom.llm.spans import IDENTIFIER_KINDS
from tradeloom.plans.sizing import repartition_small_source

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition input read from a single small file, which would otherwise be processed by only one task."""
    return repartition_small_source(docs) if len(docs.inputFiles()) == 1 else docs


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a severity model (clean, mild, severe) on the documents and binary labels in ``data_dir``."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return toxicity.train_severity_model(
        docs, labels, "toxic", toxicity.TrainingConfig(top_grade_steps=2)
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.round_trip(docs, TOKENIZER_FILE, keep=["doc_id"]).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return with_token_digests(read_documents(spark, data_dir)).drop("token_ids")


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Build a manifest of equally weighted shards, including each document's assignment if one shard were added."""
    text = text_or_empty().cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(manifest, shards).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", shards + 1)
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and match locations."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 2 (severe), and whether it is rejected."""
    return toxicity.score_toxicity(
        read_documents(spark, data_dir),
        train_severity_model(spark, data_dir),
        keep=["doc_id"],
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, marking documents ``kept`` if they pass all rules and their source's failure rate is low."""
    evaluated = quality.evaluate_document_quality(read_documents(spark, data_dir))
    leading_columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return evaluated.select(
        *leading_columns, "rule_failed", "source", "host_failure_rate", "host_rejected"
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document's text."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans (identifiers and terms that reveal one), counts and digests, but no raw values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return pii.sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_KINDS),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("term"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )
