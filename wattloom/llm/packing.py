"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

The packing plan depends only on the histogram of chunk lengths. The histogram's size is bounded by the sequence
length regardless of corpus size, so a single plan is computed for all documents. Spark then ranks the chunks within
each length and joins each rank to its slot in the plan.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    reduce,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from wattloom.llm.arrays import sizes_to_offsets, run_ids, run_positions
from wattloom.llm.partitioning import running_total, steps
from wattloom.llm.subwords import WORD_CHUNK_BYTES, WordCache, splits_at_punctuation
from wattloom.llm.text import from_utf8_bytes, chunk_slices, sanitize_text, utf8_bytes
from wattloom.storage.scratch import materialize

SEQUENCE_LENGTH = 1024
TOKEN_DTYPE = np.dtype("<u4")
# The n chunks of a given length are ranked in blocks of about sqrt(n) rows, capped at roughly this size.
BLOCK_ROWS = 1 << 14
SLACK_TOLERANCES = (0, 1, 2, 4, 8, 32)
PLACEMENT_COLUMNS = ("sequence_id", "offset")
# Chunks of a given length ranked `first_rank` to `last_rank` fill consecutive sequences, `each` per sequence.
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "each",
    "first_sequence",
    "first_offset",
)

PackingPlan = list[tuple[Counter, int]]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text with a byte-level `tokenizers` file, append `eos_id`, and split it to fit `capacity`.

    Returns `doc_id`, the 0-based chunk index `piece`, `start`, `length`, and `ids` as little-endian uint32 values.
    Only a document's first chunk can be partial. Null or empty text produces just the EOS token. Duplicate rows and
    rows with a null id are each processed. Empty input returns no rows.
    """
    encoder = _CachingTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], WORD_CHUNK_BYTES):
                ids, offsets = encoder(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, packing contiguously into as few sequences as the heuristic can.

    Raises ValueError unless every `length` is between 1 and `capacity`. Existing `sequence_id` and `offset` columns
    are replaced and all others pass through. Chunks of equal length are ordered by a hash of the whole row, so the
    result is deterministic. Duplicate rows each get their own slot. Empty input returns no rows.
    """
    nested = chunks.drop(*PLACEMENT_COLUMNS).select(
        col("length").cast("long"), struct("*").alias("row")
    )
    with steps(chunks.sparkSession):
        materialized = materialize(
            nested.withColumn("draw", xxhash64("row")), bounded=False
        )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    counts = (histogram.get(length, 1) for length in range(capacity + 1))
    block_counts_sql = ", ".join(
        str(max(math.isqrt(count), count // BLOCK_ROWS)) for count in counts
    )
    bucketed = materialized.withColumn(
        "block", expr(f"pmod(draw, array({block_counts_sql})[length])")
    )
    ranked = running_total(bucketed, lit(1), ["length"], "block", ["draw"])
    # Each pattern at least halves the count of one length, so the plan grows with the capacity, not the corpus.
    slots = broadcast(
        chunks.sparkSession.createDataFrame(
            _build_slot_table(plan_bins(histogram, capacity))
        )
    )
    assigned = ranked.join(slots, "length").filter(
        "running_total BETWEEN first_rank AND last_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (running_total - first_rank) DIV each AS sequence_id",
        "first_offset + (running_total - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its chunks' `doc_ids` and `lengths` in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            reduce("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return (length pattern, bin count) pairs that together cover the length histogram.

    Filling early bins exactly can exhaust the short chunks that later bins need. If the zero-tolerance plan misses
    the lower bound, larger slack tolerances are tried (Fleszar and Hindi, 2002). The first plan with the fewest bins
    is returned.
    """
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    plans = {}
    for slack_tolerance in SLACK_TOLERANCES:
        plan = list(_pack_minimum_slack(histogram, capacity, slack_tolerance))
        plans.setdefault(sum(num_bins for _, num_bins in plan), plan)
        if min(plans) == lower_bound:
            break
    return plans[min(plans)]


def solve_subset_sum(
    available: Mapping[int, int], capacity: int, slack_tolerance: int = 0
) -> Counter:
    """Return the lengths with the largest sum that fits `capacity`, using a bitset of reachable sums.

    Any sum within `slack_tolerance` of the capacity counts as full. Ties favour the subset with the longest chunks,
    which saves short ones for later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(length for length in available if length <= capacity):
        for _ in range(min(available[length], capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask
    min_sum = max(min(reachable.bit_length() - 1, capacity - slack_tolerance), 0)
    selected = Counter()
    target_sums = capacity_mask >> min_sum << min_sum
    for length, prev_reachable in reversed(history):
        if target_sums >> length & prev_reachable:
            selected[length] += 1
            target_sums >>= length
    return selected


def _pack_minimum_slack(
    histogram: Mapping[int, int], capacity: int, slack_tolerance: int
) -> Iterator[tuple[Counter, int]]:
    """Seed a bin with the longest remaining chunk, fill it, and repeat that pattern as often as the counts allow."""
    remaining = {length: count for length, count in histogram.items() if count}
    while remaining:
        longest = max(remaining)
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1},
            capacity - longest,
            slack_tolerance,
        )
        pattern[longest] += 1
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= per_bin * num_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


class _CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word and only encodes cache misses."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = [token["content"] for token in config["added_tokens"]]
        splits_at_spaces = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config["normalizer"]
            or not splits_at_spaces
            or any(" " in token.strip() for token in added_tokens)
        ):
            raise ValueError(
                "packing needs a byte-level tokenizer that splits at spaces and has no normaliser"
            )
        self._definition = tokenizer_json
        self._words = WordCache(
            self._encode_words,
            splits_at_punctuation(added_tokens)
            and not pre_tokenizer["add_prefix_space"],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        encodings, word_indices, offsets = self._words(texts)
        ids, word_offsets = utf8_bytes(
            pa.array(encodings, pa.large_binary()).take(word_indices)
        )
        return ids.view(TOKEN_DTYPE), word_offsets[offsets] // TOKEN_DTYPE.itemsize

    def _encode_words(self, words: Sequence[str]) -> Sequence[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return from_utf8_bytes(
            np.array(encoding.ids, TOKEN_DTYPE), offsets * TOKEN_DTYPE.itemsize
        ).to_numpy(zero_copy_only=False)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    offsets = sizes_to_offsets(-(-doc_lengths // capacity))
    doc_idx = run_ids(offsets)
    chunk_idx = run_positions(offsets)
    end = (doc_lengths[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": from_utf8_bytes(
                token_ids, sizes_to_offsets(length) * TOKEN_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + per_bin * num_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )
