"""Queries that apply each corpus operator to a full table. Each takes a SparkSession and the corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, sha2

from wattloom.llm.corpus import (
    COUNTING_VOCABULARY,
    MIX_CONFIG,
    Corpus,
    chunk_with_checksums,
)
from wattloom.llm.language import identify_language, train_language_profiles
from wattloom.llm.mixing import plan_mix
from wattloom.llm.neighbours import find_nearest_neighbours
from wattloom.llm.packing import pack
from wattloom.llm.quality_classifier import classify_quality, train_quality_classifier
from wattloom.llm.quality_rules import apply_quality_rules, train_logistic_model
from wattloom.llm.secret_scan import (
    label_findings_by_rule,
    scan_secrets,
    train_secret_model,
)
from wattloom.llm.simhash import near_duplicate_groups
from wattloom.llm.substrings import remove_repeated_passages
from wattloom.llm.subwords import tokenizer_file
from wattloom.llm.token_counts import Vocabulary, count_tokens
from wattloom.llm.training import is_held_out

QUERY_SAMPLE_INTERVAL = 50


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules and logistic regression."""
    corpus = Corpus(spark, corpus_dir)
    docs = corpus["documents"]
    return apply_quality_rules(
        docs, train_logistic_model(docs, corpus.training("labels"))
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, corpus_dir)["documents"])
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in long passages duplicated from earlier documents, and hash the remaining text."""
    cleaned = remove_repeated_passages(Corpus(spark, corpus_dir)["documents"])
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth embedding, excluding self-matches."""
    embeddings = Corpus(spark, corpus_dir)["embeddings"]
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using profiles built from the training split."""
    corpus = Corpus(spark, corpus_dir)
    predictions = identify_language(
        corpus["documents"], train_language_profiles(corpus.training("documents"))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a classifier fitted on the training split."""
    corpus = Corpus(spark, corpus_dir)
    docs = corpus["documents"]
    scored = classify_quality(
        docs, train_quality_classifier(docs, corpus.training("labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a packed training sequence."""
    return pack(
        chunk_with_checksums(
            Corpus(spark, corpus_dir)["documents"], tokenizer_dir
        ).drop("ids")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights 1, 2 and 3."""
    return plan_mix(Corpus(spark, corpus_dir)["documents"], MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def unigram_token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    vocabulary = Vocabulary.from_sentencepiece(
        tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(Corpus(spark, corpus_dir)["documents"], vocabulary)
