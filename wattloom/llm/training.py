"""Shared training utilities for quality models: holdout split, bounded sampling, fitting and calibration."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, octet_length, xxhash64

from wattloom.llm.arrays import sizes_to_offsets, run_sums
from wattloom.llm.calibration import Calibration
from wattloom.llm.ngrams import SparseRows
from wattloom.llm.text import chunk_slices, map_text_chunks, sanitize_text

CALIBRATION_FOLDS = 3
EXCERPT_WORDS = 64
# Longer texts would saturate the hashed feature space, so they are split into sections.
SECTION_CHARS = 1 << 14
# Counting n-grams uses about 50 bytes of memory per byte of text.
FEATURE_CHUNK_BYTES = 1 << 18

# The sparse feature vector of one text, as (column indices, values).
Example = tuple[np.ndarray, np.ndarray]


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% test split. Documents with a null id are never held out."""
    return (crc32(col(id_col).cast("string")) % 4).eqNullSafe(2)


@dataclass(frozen=True)
class SampleBound:
    """Size limits for the labelled training sample. They do not apply to scoring.

    Attributes:
        rows: the maximum number of documents, selected by a hash of their ids.
        text_bytes: the maximum total text size. Documents are never truncated; any over 5% of this limit are skipped.
    """

    rows: int = 4000
    text_bytes: int = 16 << 20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleBound
) -> pa.Table:
    """Return `text` and `is_good` for a deterministic sample of documents whose `quality` in `labels` is 0 or 1.

    Labels with a null id or no matching document are ignored, as are documents with conflicting labels.
    """
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = mean_labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = broadcast(valid_labels.orderBy(*sample_order).limit(limits.rows))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("text", sanitize_text("text"))
    )
    texts = texts.filter(octet_length("text") <= limits.text_bytes // 20)
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    cumulative_df = texts.withColumn(
        "so_far", F.sum(octet_length("text")).over(Window.orderBy(*sample_order))
    )
    sample_df = cumulative_df.filter(col("so_far") <= limits.text_bytes)
    return sample_df.select("text", (col("quality") == 1).alias("is_good")).toArrow()


class LinearModel(Protocol):
    """A fitted linear model."""

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the decision score of each row. Higher scores mean the text is more likely to be good."""


@dataclass(frozen=True)
class QualityModel:
    """A text quality classifier made up of a feature extractor, a linear model and a probability calibration."""

    features: Callable[[pa.Array], SparseRows]
    linear: LinearModel
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text in a chunk is good, based on the mean margin of its sections."""
        sections, counts = _split_sections(texts)
        batches = (
            self.features(sections[chunk])
            for chunk in chunk_slices(sections, FEATURE_CHUNK_BYTES)
        )
        margins = np.concatenate([self.linear.margins(batch) for batch in batches])
        return pa.array(
            self.calibration(
                run_sums(margins, sizes_to_offsets(counts), float) / counts
            )
        )

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that the full text is good. Null text is scored as an empty string."""
        return map_text_chunks(self.probabilities, "double", text_col)

    @classmethod
    def fit(
        cls,
        sample: pa.Table,
        featurize: Callable[[pa.Array], SparseRows],
        train_fn: Callable[[Sequence[Example], np.ndarray], LinearModel],
        with_excerpts: bool = False,
    ) -> QualityModel:
        """Train on the output of `sample_labelled_docs` and calibrate on out-of-fold margins.

        Short labelled texts are rare, so set `with_excerpts` to augment the sample if the model must score short texts.
        If the sample is empty or has no bad texts, every score is 1. If it has only bad texts, every score is 0.
        """
        labels = sample["is_good"].to_numpy()
        if labels.all() or not labels.any():
            return cls(
                featurize,
                train_fn([], labels[:0]),
                Calibration(0.0, np.inf if labels.all() else -np.inf),
            )
        sections, counts = _split_sections(sample["text"].combine_chunks())
        doc_indices = np.arange(len(labels)).repeat(counts)
        if with_excerpts:
            sections = pa.concat_arrays([sections, _sample_excerpts(sample["text"])])
            doc_indices = np.append(doc_indices, np.arange(len(labels)))
        batches = [
            featurize(sections[chunk])
            for chunk in chunk_slices(sections, FEATURE_CHUNK_BYTES)
        ]
        examples = [example for batch in batches for example in batch.each()]
        folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
        folds = folds[doc_indices]
        labels = labels[doc_indices]
        margins = np.zeros(len(examples))
        for fold in range(CALIBRATION_FOLDS):
            train_indices = np.flatnonzero(folds != fold)
            fold_model = train_fn(
                [examples[i] for i in train_indices], labels[train_indices]
            )
            margins[folds == fold] = np.concatenate(
                [fold_model.margins(batch) for batch in batches]
            )[folds == fold]
        return cls(
            featurize, train_fn(examples, labels), Calibration.fit(margins, labels)
        )


def _split_sections(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text evenly into sections of at most `SECTION_CHARS`. Return the sections and the count per text."""
    counts = np.maximum(-(-pc.utf8_length(texts).to_numpy() // SECTION_CHARS), 1)
    sections = (
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for text, count in zip(texts.to_pylist(), counts.tolist())
        for i in range(count)
    )
    return pa.array(sections, texts.type), counts


def _sample_excerpts(texts: pa.ChunkedArray) -> pa.Array:
    """Sample up to `EXCERPT_WORDS` consecutive words from each text, with a bias towards shorter excerpts."""
    rng = np.random.default_rng(0)

    def sample_excerpt(text: str) -> str:
        words = text.split(" ")
        length = round(EXCERPT_WORDS ** rng.random())
        start = rng.integers(max(len(words) - length, 0) + 1)
        return " ".join(words[start : start + length])

    return pa.array(map(sample_excerpt, texts.to_pylist()), texts.type)
