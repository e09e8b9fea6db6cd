"""Near-duplicate document detection using SimHash fingerprints bucketed by Golay-code keys.

Keys are generated only for distinct fingerprints, so exact duplicates cost one row. Fingerprints that share a key
are verified by Hamming distance, and each task emits a spanning forest of its matches instead of all matching pairs.

A large cluster of near duplicates produces oversized buckets. These are first split into tiles and linked within
each tile, which connects nearly all of the cluster. Only members outside it are then compared with their whole
bucket. The work is therefore linear rather than quadratic in cluster size, and the groups still match those of an
all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattloom.llm.arrays import (
    sizes_to_offsets,
    run_ids,
    run_offsets,
    run_positions,
    union_sets,
)
from wattloom.llm.components import connected_components
from wattloom.llm.golay import GolayKeyGenerator
from wattloom.llm.partitioning import (
    Materializer,
    explode_salts,
    row_key,
    deduplicate_by_row_key,
    with_salt,
    salt_bitmask_agg,
    steps,
)
from wattloom.llm.text import Words, hash_phrases, map_text_chunks
from wattloom.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 2048
# Rows with a key are members of an oversized bucket; rows with a null key are links.
LINKS_AND_OVERFLOW_SCHEMA = "node long, parent long, key long"


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than `shingle_words`
    words is a single shingle. The fingerprint is zero if the text is null or has no words.
    """
    return map_text_chunks(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Texts that are null or have no
    words are linked like any other, so they form one group. Duplicate rows are preserved. Rows with a null id are
    linked too, but `component_id` is null if no member of the group has an id. Empty input returns no rows.

    Buckets with more than `bucket_rows` fingerprints are split into tiles and compared across multiple tasks, which
    does not change the result.
    """
    with steps(docs.sparkSession) as materializer:
        fingerprints = _fingerprint_documents(docs, shingle_words, materializer)
        distinct = with_salt(
            materializer(
                _group_fingerprints(
                    fingerprints, max_distance, bucket_rows, materializer
                )
            ),
            "fingerprint",
        )
        component_ids = distinct.groupBy("group").agg(
            F.min("first.row_key.doc_id").alias("component_id"), salt_bitmask_agg()
        )
        labelled = distinct.join(
            explode_salts(component_ids), ["group", "salt"]
        ).select("fingerprint", "salts", "component_id")
        members = fingerprints.join(explode_salts(labelled), ["fingerprint", "salt"])
        return materialize(
            members.select("row_key.doc_id", "fingerprint", "component_id"),
            bounded=False,
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Identical rows are deduplicated too. A row with a null id is kept only if no row in its group has an id.
    """
    with steps(docs.sparkSession) as materializer:
        distinct = _group_fingerprints(
            _fingerprint_documents(docs, shingle_words, materializer),
            max_distance,
            BUCKET_ROWS,
            materializer,
        )
        representatives = distinct.groupBy("group").agg(F.min("first").alias("first"))
        retained_keys = materialize(
            representatives.select("first.row_key"), bounded=False
        )
    return (
        deduplicate_by_row_key(docs, row_key("text"))
        .join(retained_keys, "row_key")
        .select("row.*")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    offsets = sizes_to_offsets(shingle_counts)
    rows = run_ids(offsets)
    starts = words.offsets[rows] + run_positions(offsets)
    hashes = hash_phrases(
        words.phrases(starts, starts + np.minimum(word_counts, shingle_words)[rows])
    )

    # A histogram of each byte's values gives the counts for all eight of its bits at once.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(rows * 256 + values, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, materializer: Materializer
) -> DataFrame:
    fingerprints = docs.select(
        row_key("text"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    return with_salt(materializer(fingerprints), "row_key")


def _group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` row, its `salts` and its connected component as `group`."""
    first_row = F.min(struct(isnull("row_key.doc_id").alias("unnamed"), "row_key"))
    distinct = materializer(
        fingerprints.groupBy("fingerprint").agg(
            first_row.alias("first"), salt_bitmask_agg()
        )
    )
    roots = _find_components(
        distinct.select("fingerprint"), max_distance, bucket_rows, materializer
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.select(
        "fingerprint", "first", "salts", coalesce("root", "fingerprint").alias("group")
    )


def _find_components(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Compute the `connected_components` of distinct fingerprints, linking those within `max_distance` bits."""
    key_generator = GolayKeyGenerator(max_distance)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(key_generator(batch["fingerprint"].to_numpy())),
                names=["key", "node"],
            )

    def link_by_key(keyed_nodes: DataFrame, limit: float = np.inf) -> DataFrame:
        link_partition = partial(
            _link_within_buckets, max_distance=max_distance, limit=limit
        )
        return (
            keyed_nodes.repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(link_partition, LINKS_AND_OVERFLOW_SCHEMA)
        )

    def resolve_components(*link_dfs: DataFrame) -> DataFrame:
        all_links = reduce(
            DataFrame.union, (df.select("node", "parent") for df in link_dfs)
        )
        return connected_components(materializer(all_links.distinct()), materializer)

    first_pass = materializer(
        link_by_key(
            fingerprints.mapInArrow(generate_keys, "key long, node long"), bucket_rows
        )
    )
    links = first_pass.filter(isnull("key"))
    overflow = with_salt(first_pass.filter(isnotnull("key")), "node")
    if overflow.isEmpty():
        return resolve_components(links)
    roots = resolve_components(
        links, link_by_key(_split_oversized_buckets(overflow, bucket_rows))
    )
    return resolve_components(
        roots.withColumnRenamed("root", "parent"),
        link_by_key(_tile_pairs(overflow, roots, bucket_rows)),
    )


def _split_oversized_buckets(crowded: DataFrame, bucket_rows: int) -> DataFrame:
    """Hash-partition each oversized bucket into tiles of about `bucket_rows` rows."""
    tile_counts = crowded.groupBy("key").agg(
        ceil(count("*") / bucket_rows).alias("tiles"), salt_bitmask_agg()
    )
    tile_key = xxhash64("key", pmod(xxhash64("key", "node"), "tiles"))
    return crowded.join(explode_salts(tile_counts), ["key", "salt"]).select(
        tile_key.alias("key"), "node"
    )


def _tile_pairs(crowded: DataFrame, roots: DataFrame, bucket_rows: int) -> DataFrame:
    """Build buckets of about `bucket_rows` rows that pair each non-core node with the rest of its oversized bucket.

    A bucket's core is its largest component according to `roots`. Core and non-core nodes are hash-partitioned into
    separate tiles. Every pair of tiles forms a bucket, except pairs of core tiles, which are already connected.
    """
    members = crowded.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_sizes = members.groupBy("key", "root").agg(
        count("*").alias("size"), salt_bitmask_agg()
    )
    buckets = component_sizes.groupBy("key").agg(
        F.max(struct("size", "root"))["root"].alias("core"),
        ceil(F.max("size") * 2 / bucket_rows).alias("core_tiles"),
        ceil((F.sum("size") - F.max("size")) * 2 / bucket_rows).alias("stray_tiles"),
        bit_or("salts").alias("salts"),
    )
    # Non-core tiles are numbered first.
    is_non_core = col("root") != col("core")
    node_hash = xxhash64("key", "node")
    non_core_tiles = col("stray_tiles")
    tile = when(is_non_core, pmod(node_hash, non_core_tiles)).otherwise(
        non_core_tiles + pmod(node_hash, "core_tiles")
    )
    num_paired_tiles = non_core_tiles + when(is_non_core, col("core_tiles")).otherwise(
        0
    )
    paired = members.join(
        explode_salts(buckets.filter(non_core_tiles > 0)), ["key", "salt"]
    ).select(
        "key",
        "node",
        tile.alias("tile"),
        explode(sequence(lit(0), num_paired_tiles - 1)).alias("other"),
    )
    pair_key = xxhash64("key", least("tile", "other"), greatest("tile", "other"))
    return paired.filter("tile != other").select(pair_key.alias("key"), "node")


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int, limit: float
) -> Iterator[pa.RecordBatch]:
    """Link nodes within each bucket of a stream sorted by key. Buckets over `limit` rows pass through unbuffered."""
    keys = nodes = last_oversized_key = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch["key"])
        nodes = np.append(nodes, batch["node"])
        sizes = np.diff(run_offsets(keys))
        is_oversized = np.repeat(sizes > limit, sizes) | np.isin(
            keys, last_oversized_key
        )
        last_oversized_key = keys[is_oversized][-1:]
        null_parents = pa.nulls(is_oversized.sum(), pa.int64())
        yield pa.record_batch(
            {
                "node": nodes[is_oversized],
                "parent": null_parents,
                "key": keys[is_oversized],
            }
        )

        # The last bucket may continue in the next batch.
        is_pending = ~is_oversized & (keys == keys[-1])
        is_complete = ~is_oversized & ~is_pending
        yield _build_spanning_links(keys[is_complete], nodes[is_complete], max_distance)
        keys, nodes = keys[is_pending], nodes[is_pending]
    yield _build_spanning_links(keys, nodes, max_distance)


def _build_spanning_links(
    keys: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    sizes = np.diff(run_offsets(keys))
    nodes = nodes[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    rows = np.arange(len(nodes))
    bits = nodes.view(np.uint64)
    for offset in range(1, sizes.max(initial=0)):
        rows = rows[rows + offset < bucket_end[rows]]
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = union_sets(
            roots, node_indices[matched_rows], node_indices[matched_rows + offset]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(unique_nodes)))
    null_keys = pa.nulls(len(non_roots), pa.int64())
    return pa.record_batch(
        {
            "node": unique_nodes[non_roots],
            "parent": unique_nodes[roots[non_roots]],
            "key": null_keys,
        }
    )
