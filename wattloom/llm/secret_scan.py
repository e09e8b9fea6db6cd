"""Credential detection and redaction using fixed rules, plus a convolutional network for what the rules miss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    left,
    length,
    lit,
    right,
    xxhash64,
)

from wattloom.llm.calibration import Calibration, threshold_for_recall
from wattloom.llm.char_cnn import CharCnn
from wattloom.llm.secret_examples import generate_findings
from wattloom.llm.secret_rules import (
    CONTEXT_CHARS,
    WINDOW_CHARS,
    WORTH_SCANNING,
    Sighting,
    Span,
    candidates,
    coverage,
    merged,
    rule_spans,
    sightings,
)
from wattloom.llm.text import map_text_chunks

LEARNED_KIND = "learned"
REDACTED = "[REDACTED]"
CALIBRATION_FRACTION = 0.2
# Words and short numbers joined by punctuation, such as addresses, versions and paths.
ALLOWLIST_PATTERN = (
    r"^[/_.-]*+(?:(?:[A-Z]?[a-z]{1,20}+[0-9]{0,2}+|[0-9]{1,4}+)(?:[/_.-]++|$)){1,12}+$"
)

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)
FINDINGS_SCHEMA = "array<struct<before: string, candidate: string, after: string, is_secret: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({**dict.fromkeys(Sighting._fields, pa.string()), "is_secret": pa.bool_()})
)


@dataclass(frozen=True)
class SecretModel:
    """A network, its calibration, and the probability threshold for classifying a candidate as a secret."""

    network: CharCnn
    calibration: Calibration
    threshold: float

    def probabilities(self, inputs: Sequence[Sighting]) -> np.ndarray:
        """Return the calibrated probability that each input is a secret."""
        return self.calibration(self.network.logits(inputs))

    def find(self, texts: Sequence[str], values_only: bool = False) -> list[list[Span]]:
        """Return each text's `rule_spans`, plus network detections not fully covered by rule-matched values."""
        candidate_spans = [
            (row, *bounds)
            for row, text in enumerate(texts)
            for bounds in candidates(text)
        ]
        windows = [
            (i, window)
            for i, (row, *bounds) in enumerate(candidate_spans)
            for window in sightings(texts[row], *bounds)
        ]
        max_probabilities = np.zeros(len(candidate_spans))
        np.maximum.at(
            max_probabilities,
            [i for i, _ in windows],
            self.probabilities([window for _, window in windows]),
        )

        value_spans = [rule_spans(text, values_only=True) for text in texts]
        covered = list(map(coverage, texts, value_spans))
        detections = [
            rule_spans(text) if spans and not values_only else spans
            for text, spans in zip(texts, value_spans)
        ]
        for (row, start, end), probability in zip(
            candidate_spans, max_probabilities.tolist()
        ):
            if probability >= self.threshold and not all(covered[row][start:end]):
                detections[row].append(Span(LEARNED_KIND, start, end, probability))
        return [sorted(spans, key=lambda span: span.start) for spans in detections]


def label_findings_by_rule(docs: DataFrame) -> DataFrame:
    """Label findings in an unreviewed corpus using the rules, in the schema that `train_secret_model` expects.

    A candidate is positive if a rule covers it, and negative if it consists of words and short numbers and overlaps
    no rule match. The remaining candidates are for the network to classify, so they get no label and are dropped.
    """

    def label_texts(texts: Sequence[str]) -> list[list[tuple]]:
        return [list(_label_candidates(text)) for text in texts]

    findings = docs.select(
        inline(
            _scan_with_prefilter(label_texts, FINDINGS_SCHEMA, _FINDINGS_ARROW_TYPE, [])
        )
    )
    return findings.filter(col("is_secret") | col("candidate").rlike(ALLOWLIST_PATTERN))


def train_secret_model(
    findings: DataFrame,
    recall: float = 0.99,
    max_findings: int = 2000,
    num_synthetic: int = 8000,
) -> SecretModel:
    """Train on labelled findings with the columns `before`, `candidate`, `after` and `is_secret`.

    Uses at most `max_findings` distinct findings, sampled by hash, plus `num_synthetic` generated examples of common
    credential formats, so an empty table still produces a model. Null context is treated as empty, and findings
    without a candidate or a label are ignored. A fifth of all examples is held out to calibrate the probabilities
    and select the highest threshold that meets the target `recall`.
    """
    valid_findings = findings.filter(
        (length("candidate") > 0) & isnotnull("is_secret")
    ).fillna("", ["before", "after"])
    windows = valid_findings.select(
        right("before", lit(CONTEXT_CHARS)).alias("before"),
        left("candidate", lit(WINDOW_CHARS)).alias("candidate"),
        left("after", lit(CONTEXT_CHARS)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    sample = (
        windows.distinct()
        .orderBy(xxhash64(*windows.columns))
        .limit(max_findings)
        .collect()
    )
    examples = [
        (Sighting(*fields), is_secret) for *fields, is_secret in sample
    ] + generate_findings(num_synthetic)
    order = np.random.default_rng(0).permutation(len(examples))
    inputs = [examples[row][0] for row in order]
    is_secret = np.array([examples[row][1] for row in order], bool)

    holdout_size = int(len(inputs) * CALIBRATION_FRACTION)
    network = CharCnn().fit(inputs[holdout_size:], is_secret[holdout_size:])
    logits = network.logits(inputs[:holdout_size])
    calibration = Calibration.fit(logits, is_secret[:holdout_size])
    return SecretModel(
        network,
        calibration,
        threshold_for_recall(calibration(logits[is_secret[:holdout_size]]), recall),
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of its secrets: `kind`, `start`, `end` and `probability`.

    Offsets are zero-based code point positions, end-exclusive. The kind is either `learned` or one from `RULES`,
    whose matches are always reported. Spans are sorted by start, then by kind in `RULES` order with `learned` last.
    Spans of different kinds may overlap, and null text has no spans. Texts of any length are scanned in full, in
    one pass without a shuffle. Duplicate rows and rows with a null id are all scanned. Empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        _scan_with_prefilter(model.find, SPANS_SCHEMA, _SPANS_ARROW_TYPE, []).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = REDACTED
) -> DataFrame:
    """Replace the secrets that `scan_secrets` detects in `text` with `mask`, preserving all rows and columns.

    In an assignment, only the value is redacted and the keyword is kept. Null text stays null.
    """

    def redact_texts(texts: Sequence[str]) -> list[str | None]:
        detections = model.find(texts, values_only=True)
        return [
            _mask_spans(text, spans, mask) if spans else None
            for text, spans in zip(texts, detections)
        ]

    return docs.withColumn(
        "text",
        coalesce(
            _scan_with_prefilter(redact_texts, "string", pa.string(), None), "text"
        ),
    )


def _scan_with_prefilter(
    scan_fn: Callable[[Sequence[str]], list],
    return_type: str,
    arrow_type: pa.DataType,
    default: object,
) -> Column:
    """Apply `scan_fn` to each `text` that passes the regex prefilter, and return `default` for the rest.

    Most texts have no candidate, so they are never converted to Python strings.
    """

    def scan_chunk(texts: pa.Array) -> pa.Array:
        needs_scan = pc.match_substring_regex(texts, WORTH_SCANNING)
        results = iter(scan_fn(texts.filter(needs_scan).to_pylist()))
        return pa.array(
            [
                next(results) if scanned else default
                for scanned in needs_scan.to_pylist()
            ],
            arrow_type,
        )

    return map_text_chunks(scan_chunk, return_type, "text")


def _label_candidates(text: str) -> Iterator[tuple]:
    covered = coverage(text, rule_spans(text, values_only=True))
    for start, end in candidates(text):
        if all(covered[start:end]) or not any(covered[start:end]):
            yield *next(sightings(text, start, end)), bool(covered[start])


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    starts, ends = zip(*merged([(span.start, span.end) for span in spans]))
    return mask.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    )
