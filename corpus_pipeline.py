"""Build packed training sequences from raw documents: clean, deduplicate, redact, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. Stage results are materialized as Parquet in the shared directory, so losing an executor
recomputes at most part of one stage. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from fourfold.llm.mixing import mix_documents, assign_schedules_round_robin
from fourfold.llm.near_duplicates import drop_near_duplicates
from fourfold.llm.packing import tokenize_and_split, pack_pieces
from fourfold.llm.personal_data.model import default_span_model
from fourfold.llm.personal_data.redaction import redact_personal_data
from fourfold.llm.quality import keep_good_documents
from fourfold.llm.queries import (
    CURRICULUM,
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    read_documents,
)
from fourfold.llm.vocabulary import tokenizer_path
from fourfold.plans.lineage import materialize
from fourfold.session import build_session


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that fail the quality rules, including null or empty text."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their entity type. No rows are dropped."""
    return redact_personal_data(docs, default_span_model(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, in curriculum order. A null source is treated as its own source."""
    return mix_documents(docs, assign_schedules_round_robin(docs, CURRICULUM))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats; return one row per piece with its token ids and sequence position."""
    pieces = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("curriculum_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_path", help="where to write the packed pieces; must not exist"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_path)
