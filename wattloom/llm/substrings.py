"""Substring deduplication: remove long passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size. Shards are therefore partitioned by
content, so each passage only has to be searched in one shard:

1. A window's *anchor* is the minimum hash of its short word n-grams, so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *passage*.
2. A passage whose anchor occurs in no other document cannot match and is filtered out. Identical passages are
   searched only for their first and last documents, so a text with a million copies is searched twice.
3. Passages are partitioned into shards by anchor. Each shard is indexed and queried with its own passages, and
   their matching statistics against earlier documents give the repeated intervals of at least one window.
4. Boilerplate causes skew, with many distinct passages sharing one anchor. Those passages go through the same steps
   again with whole windows as anchors, which distributes them across all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattloom.llm.arrays import (
    hash_pairs,
    sizes_to_offsets,
    run_ids,
    run_offsets,
    run_positions,
    run_sums,
    sliding_window_reduce,
)
from wattloom.llm.fm_index import FMIndex
from wattloom.llm.partitioning import (
    Materializer,
    explode_salts,
    with_salt,
    salt_bitmask_agg,
    steps,
)
from wattloom.llm.text import (
    Words,
    from_utf8_bytes,
    chunk_slices,
    hash_phrases,
    sanitize_text,
)
from wattloom.storage.scratch import materialize

# Identifies a document or one of its passages. The hash in `part` distinguishes texts with the same id.
TEXT_KEY = ["doc_id", "part"]
PASSAGE_KEY = ["anchor", "digest"]
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SearchConfig:
    """Match length and partitioning settings for the search. Only `window` affects the result.

    Attributes:
        window: the minimum number of consecutive words that counts as a repeat.
        anchor_words: the length of the n-grams from which anchors are chosen.
        anchor_passages: the maximum number of distinct passages per anchor that may go to one shard.
        shard_passages: the target number of passages per shard. Each passage is shorter than two windows.
    """

    window: int = 50
    anchor_words: int = 16
    anchor_passages: int = 1024
    shard_passages: int = 4096


def remove_repeated_passages(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove every word inside a window that also occurs in a document with a smaller `doc_id`.

    Returns each row's `doc_id`, `n_words`, `n_removed`, the `removed` spans as end-exclusive word offsets, and the
    remaining words joined by single spaces as `text`. Windows are matched against the original input by exact word
    comparison. Repeats within one document, or between rows with the same id, are kept. Null text is treated as
    empty. Rows with a null id are returned but excluded from matching. Empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("part"),
        sanitize_text("text").alias("text"),
    )
    with steps(docs.sparkSession) as materializer:
        repeated_spans = materialize(
            _find_repeated_spans(
                texts.filter(isnotnull("doc_id")), config, materializer
            ),
            bounded=False,
        )
    with_spans = texts.join(repeated_spans, TEXT_KEY, "left")
    return with_spans.mapInArrow(
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, removed {SPANS_SCHEMA}, text string",
    )


def _find_repeated_spans(
    texts: DataFrame, config: SearchConfig, materializer: Materializer
) -> DataFrame:
    """Return the matching `spans` of each text that repeats part of an earlier document. Spans may overlap."""
    config = replace(config, anchor_words=min(config.anchor_words, config.window))
    locations = _find_shared_locations(texts, config, materializer)
    passages = materializer(
        _deduplicate_passages(texts, locations, config, materializer)
    )
    doc_ids = explode(array_distinct(array("first_doc", "last_doc"))).alias("doc_id")

    shards = passages.filter("NOT crowded").select(
        *PASSAGE_KEY, "first_doc", "last_doc", "text"
    )
    shards = shards.repartition("anchor").sortWithinPartitions("anchor")
    matches = shards.mapInArrow(
        lambda batches: (
            _search_shard(shard, config.window)
            for shard in _shards(batches, config.shard_passages)
        ),
        f"anchor long, digest long, doc_id long, spans {SPANS_SCHEMA}",
    )
    skewed_passages = passages.filter("crowded").select(
        doc_ids, struct(*PASSAGE_KEY).alias("part"), "text"
    )
    if not skewed_passages.isEmpty():
        window_matches = _find_repeated_spans(
            skewed_passages, replace(config, anchor_words=config.window), materializer
        )
        matches = matches.unionByName(
            window_matches.select("part.*", "doc_id", "spans")
        )

    # Matches for a passage's last document apply to every document containing it except the first.
    passage_matches = matches.join(
        passages.select(*PASSAGE_KEY, "first_doc", "salts"), PASSAGE_KEY
    )
    passage_matches = passage_matches.withColumn(
        "for_first", col("doc_id") == col("first_doc")
    ).drop("doc_id")
    matched_locations = locations.join(
        explode_salts(passage_matches), [*PASSAGE_KEY, "salt"]
    ).filter("for_first = (doc_id = first_doc)")
    spans = matched_locations.select(*TEXT_KEY, "at", inline("spans"))
    absolute_span = struct(
        (col("at") + col("start")).alias("start"), (col("at") + col("end")).alias("end")
    )
    return spans.groupBy(*TEXT_KEY).agg(collect_set(absolute_span).alias("spans"))


def _find_shared_locations(
    texts: DataFrame, config: SearchConfig, materializer: Materializer
) -> DataFrame:
    """Return the locations of passages whose anchor occurs in multiple documents, without shuffling any text."""
    location_fields = StructType.fromDDL("anchor long, digest long, at int, length int")
    schema = StructType([*texts.select(*TEXT_KEY).schema, *location_fields])
    locations = texts.mapInArrow(
        lambda batches: (
            _locate_passages(chunk, config) for chunk in _chunk_batches(batches)
        ),
        schema,
    )
    with steps(texts.sparkSession) as temp_materializer:
        locations = with_salt(temp_materializer(locations), "doc_id", "at")
        anchors = locations.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"), salt_bitmask_agg()
        )
        return materializer(
            locations.join(
                explode_salts(anchors.filter("shared")), ["anchor", "salt"], "left_semi"
            )
        )


def _deduplicate_passages(
    texts: DataFrame,
    locations: DataFrame,
    config: SearchConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return each distinct passage's `text`, `first_doc`, `last_doc` and `salts`. `crowded` flags skewed anchors."""
    first_location = F.min(struct(*TEXT_KEY, "at", "length")).alias("first")
    distinct = locations.groupBy(*PASSAGE_KEY).agg(
        first_location, F.max("doc_id").alias("last_doc"), salt_bitmask_agg()
    )
    distinct = with_salt(materializer(distinct), "digest")
    skewed_anchors = distinct.groupBy("anchor").agg(
        (count("*") > config.anchor_passages).alias("crowded"), salt_bitmask_agg()
    )
    skewed_anchors = skewed_anchors.filter(
        col("crowded") & lit(config.anchor_words < config.window)
    )
    flagged = distinct.join(
        explode_salts(skewed_anchors), ["anchor", "salt"], "left"
    ).fillna({"crowded": False})

    request = struct(
        "first.at", "first.length", *PASSAGE_KEY, "last_doc", "salts", "crowded"
    )
    requests_by_text = flagged.groupBy("first.doc_id", "first.part").agg(
        collect_list(request).alias("wanted")
    )
    return texts.join(requests_by_text, TEXT_KEY).mapInArrow(
        lambda batches: map(_extract_passages, _chunk_batches(batches)),
        "anchor long, digest long, last_doc long, salts long, crowded boolean, first_doc long, text string",
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in chunk_slices(batch["text"]))


def _locate_passages(texts: pa.RecordBatch, config: SearchConfig) -> pa.RecordBatch:
    """Split texts into passages so that each window belongs to exactly one passage."""
    words = Words.of(texts["text"])
    encoded = words.encoded()
    hashes = hash_phrases(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
    ngrams_per_window = config.window - config.anchor_words + 1
    anchors = sliding_window_reduce(
        sliding_window_reduce(hashes, config.anchor_words, hash_pairs),
        ngrams_per_window,
        np.minimum,
    )

    window_offsets = sizes_to_offsets(
        np.maximum(np.diff(words.offsets) - config.window + 1, 0)
    )
    rows = run_ids(window_offsets)
    positions = run_positions(window_offsets)
    anchors = anchors[words.offsets[rows] + positions]
    runs = np.union1d(window_offsets, run_offsets(anchors))
    # An anchor spans more than `ngrams_per_window` windows only in repetitive text, which is split at the same limit.
    first_windows = np.flatnonzero(run_positions(runs) % ngrams_per_window == 0)
    lengths = np.diff(first_windows, append=len(rows)) + config.window - 1
    starts = words.offsets[rows[first_windows]] + positions[first_windows]
    return pa.record_batch(
        {
            **{name: texts[name].take(rows[first_windows]) for name in TEXT_KEY},
            "anchor": anchors[first_windows].view(np.int64),
            "digest": hash_phrases(words.phrases(starts, starts + lengths)).view(
                np.int64
            ),
            "at": positions[first_windows].astype(np.int32),
            "length": lengths.astype(np.int32),
        }
    )


def _extract_passages(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Return the passages listed in each row's `wanted` column, along with their text."""
    words = Words.of(texts["text"])
    rows = pc.list_parent_indices(texts["wanted"]).to_numpy()
    requests = pa.RecordBatch.from_struct_array(texts["wanted"].flatten())
    starts = words.offsets[rows] + requests["at"].to_numpy()
    passage_texts = pa.array(
        words.phrases(starts, starts + requests["length"].to_numpy()), pa.string()
    )
    passages = requests.drop_columns(["at", "length"])
    return passages.append_column(
        "first_doc", texts["doc_id"].take(rows)
    ).append_column("text", passage_texts)


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup passages sorted by anchor into shards, each ending at the first anchor boundary after `size` rows."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > size:
            anchors = pending["anchor"].to_numpy()
            end = int(np.searchsorted(anchors, anchors[size - 1], side="right"))
            if end == len(pending):
                break
            yield pending[:end]
            pending = pending[end:]
    if pending is not None:
        yield pending


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index passages under their `first_doc`, then query each passage for both its first and last document."""
    words = Words.of(shard["text"])
    symbols = words.encoded().indices.to_numpy()
    first_docs = shard["first_doc"].to_numpy()
    last_docs = shard["last_doc"].to_numpy()
    index = FMIndex(symbols, words.offsets, first_docs)

    sizes = np.diff(words.offsets)
    is_duplicated = last_docs > first_docs
    query_rows = np.append(np.arange(len(shard)), np.flatnonzero(is_duplicated))
    doc_ids = np.append(first_docs, last_docs[is_duplicated])
    query_symbols = np.append(symbols, symbols[np.repeat(is_duplicated, sizes)])
    offsets = sizes_to_offsets(sizes[query_rows])
    matched, starts, ends = index.long_matches(query_symbols, offsets, doc_ids, window)
    spans = _mask_to_spans(
        _coverage_mask(
            offsets[matched] + starts, offsets[matched] + ends, len(query_symbols)
        ),
        offsets,
    )
    columns = {
        **{name: shard[name].take(query_rows) for name in PASSAGE_KEY},
        "doc_id": doc_ids,
        "spans": spans,
    }
    return pa.record_batch(columns).take(np.unique(matched))


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _mask_to_spans(covered: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each text's maximal runs of covered positions as a list of spans."""
    boundaries = np.union1d(run_offsets(covered), offsets)
    is_span = covered[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    ends = boundaries[1:][is_span]
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[run_ids(list_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _chunk_batches(batches):
        words = Words.of(texts["text"])
        text_starts = words.offsets[pc.list_parent_indices(texts["spans"]).to_numpy()]
        starts, ends = (
            text_starts + bound.to_numpy()
            for bound in texts["spans"].flatten().flatten()
        )
        is_removed = _coverage_mask(starts, ends, words.offsets[-1])
        sizes = np.diff(words.starts)
        remaining_text = from_utf8_bytes(
            words.data[np.repeat(~is_removed, sizes)],
            sizes_to_offsets(sizes * ~is_removed)[words.offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": run_sums(is_removed, words.offsets),
                "removed": _mask_to_spans(is_removed, words.offsets),
                "text": pc.ascii_rtrim(remaining_text.cast(pa.string()), " "),
            }
        )
