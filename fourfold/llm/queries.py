"""Queries that run the corpus operators on a data directory's `documents` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from fourfold.llm.expressions import words
from fourfold.llm.licenses import scan_licenses
from fourfold.llm.mixing import PLAN_COLUMNS, plan_mix, assign_schedules_round_robin
from fourfold.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from fourfold.llm.packing import tokenize_and_split, pack_pieces
from fourfold.llm.personal_data.model import default_span_model
from fourfold.llm.personal_data.redaction import find_personal_data
from fourfold.llm.quality import assess_quality
from fourfold.llm.substrings import remove_repeated_spans
from fourfold.llm.token_records import write_token_records
from fourfold.llm.toxicity import fit_toxicity, score_toxicity
from fourfold.llm.vocabulary import tokenizer_path
from fourfold.plans.lineage import scratch_path
from fourfold.plans.sizing import repartition_small_scan
from fourfold.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Mean weights of 5, 2 and 1. Late in training, high-weight sources are upweighted and the others downweighted.
CURRICULUM = ((4.5, 4.5, 6.5), (2.25, 2.25, 1.25), (1.25, 1.25, 0.25))

SEQUENCE_LENGTH = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
RECORDS_TOKENIZER = "byte_bpe_50k.json"
RECORDS_END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line rules and filter result."""
    report = assess_quality(read_documents(spark, data_dir).select("doc_id", "text"))
    return report.drop("text", "clean_text").withColumn(
        "failed_rules", array_join("failed_rules", ",")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    labels = spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a similarity threshold of 0.85 on three-word shingles."""
    return near_duplicate_classes(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 20+ words and return per-document counts and a hash of the remaining words."""
    cleaned = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), min_words=20
    )
    digest = sha2(array_join(words(col("clean_text")), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the format-validated spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span.is_proven)
    return find_personal_data(
        read_documents(spark, data_dir), default_span_model(spark)
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of high-confidence matches."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(firm_detections)) AS n_base",
        "bigint(array_min(firm_detections.start)) AS first_word",
        "bigint(array_max(firm_detections.start)) AS last_word",
        "array_join(sort_array(array_distinct(firm_detections.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first position in the mix."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(
        docs.select("doc_id", "text", "source"),
        assign_schedules_round_robin(docs, CURRICULUM),
    )
    first = array_min("positions").alias("first_position")
    last = array_max("positions").alias("last_position")
    report = plan.select("doc_id", *PLAN_COLUMNS, "source", first, last).drop(
        "positions"
    )
    return report.orderBy(col("first_position").asc_nulls_last(), "doc_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    docs = read_documents(spark, data_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_record_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token records, read them back, and return a checksum of each record."""
    docs = read_documents(spark, data_dir)
    path = scratch_path(spark, "token-records")
    records = write_token_records(
        docs, path, tokenizer_path(RECORDS_TOKENIZER), RECORDS_END_ID
    ).read()
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
