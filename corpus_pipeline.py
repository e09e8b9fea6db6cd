"""Pipeline that filters, deduplicates, redacts, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. Every stage except the
last preserves its input columns, regardless of their names. Texts are never truncated, rows are not dropped for having
a null id or language, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wattloom.llm.corpus import MIX_CONFIG, Corpus, chunk_with_checksums
from wattloom.llm.mixing import mix_documents
from wattloom.llm.packing import pack
from wattloom.llm.partitioning import steps
from wattloom.llm.quality_classifier import drop_low_quality, train_quality_classifier
from wattloom.llm.secret_scan import (
    REDACTED,
    label_findings_by_rule,
    redact_secrets,
    train_secret_model,
)
from wattloom.llm.simhash import drop_near_duplicates
from wattloom.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels. Keep all rows if there are no labels.

    Null text is scored as empty text, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, train_quality_classifier(docs, Corpus(spark, sf_dir).training("labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null and empty texts form a single group, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for rows that contain the redaction marker.

    All other rows, including those with null text, are unchanged.
    """
    redacted_df = redact_secrets(docs, train_secret_model(label_findings_by_rule(docs)))
    n_chars = when(col("text").contains(REDACTED), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice produces two identical rows.

    Null and empty texts are never sampled. Null is treated as its own source, and duplicate rows count separately.
    """
    return mix_documents(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence and its token ids.

    Null or empty text yields only the end-of-text token, and duplicate rows are packed separately.
    """
    packed_df = pack(chunk_with_checksums(docs))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage to read."""
    docs = Corpus(spark, sf_dir)["documents"]
    *upstream_stages, (_, final_stage) = STAGES
    with steps(spark) as materialize_step:
        for _, stage in upstream_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), bounded=False)
