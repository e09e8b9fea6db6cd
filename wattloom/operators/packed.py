"""Shuffle large numbers of small rows as compressed Arrow blocks.

Spark's shuffle format is row-based and several times larger than the same readings in Parquet. Rows with the same
target partition can use a columnar format instead: each task packs them into blocks, and Spark shuffles the blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import BinaryType, StructField, StructType

from wattloom.operators.latest import latest_per_key
from wattloom.storage.sizing import INPUT_BYTES_PER_PARTITION, estimate_input_bytes

BLOCK_COLUMN = "_block"
# Below this input size, a regular shuffle is faster than packing.
MIN_PACKED_BYTES = 4 << 20
# Bytes a task buffers before packing, and rows per unpacked batch returned to Spark.
BUFFER_BYTES = 48 << 20
BATCH_ROWS = 20_000

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def should_pack(rows: DataFrame) -> bool:
    """Return whether the input tables are large enough to benefit from `pack`."""
    return estimate_input_bytes(rows) >= MIN_PACKED_BYTES


def pack(
    rows: DataFrame,
    group_by: Sequence[str],
    key: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Pack rows into blocks by group, returning each block with its `group_by` columns. A group may span many blocks.

    If `key` is given, each block is deduplicated to the latest row per key, as ranked by `order_by`.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in _coalesce_batches(batches):
            batch = (
                buffered.take(_latest_row_indices(buffered, key, order_by))
                if key
                else buffered
            )
            indices, group_starts = _sort_and_group_indices(batch, group_by)
            groups = (
                batch.take(indices[start:end])
                for start, end in pairwise([*group_starts, len(batch)])
            )
            group_keys = batch.select(group_by).take(indices[group_starts])
            yield group_keys.append_column(
                BLOCK_COLUMN, pa.array(map(_serialize_block, groups), pa.binary())
            )

    group_fields = [rows.schema[name] for name in group_by]
    return rows.mapInArrow(
        pack_batches,
        StructType([*group_fields, StructField(BLOCK_COLUMN, BinaryType())]),
    )


def unpack(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    """Unpack blocks into rows. `schema` must be the schema of the rows that were packed."""

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch[BLOCK_COLUMN]:
                yield _decode_dictionaries(_deserialize_block(block.as_py()))

    return blocks_df.mapInArrow(unpack_batches, schema)


def unpack_latest(
    blocks_df: DataFrame,
    schema: StructType,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Unpack and deduplicate blocks, like `unpack` followed by `latest_per_key` but without another shuffle.

    The key must functionally determine the grouping columns used for packing. All blocks of a group must be in
    the same partition, and their rows must fit in a single task's memory.
    """
    group_by = [name for name in blocks_df.columns if name != BLOCK_COLUMN]

    def unpack_and_deduplicate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(
            block_rows, lambda row: [row[name] for name in group_by]
        ):
            combined = pa.concat_batches(
                [_deserialize_block(row[BLOCK_COLUMN]) for row in group]
            )
            latest_indices = _latest_row_indices(combined, key, order_by)
            for offset in range(0, len(latest_indices), BATCH_ROWS):
                yield _decode_dictionaries(
                    combined.take(latest_indices[offset : offset + BATCH_ROWS])
                )

    return blocks_df.sortWithinPartitions(*group_by).mapInArrow(
        unpack_and_deduplicate, schema
    )


def packed_latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    spread_by: Sequence[Column],
) -> DataFrame:
    """Run `latest_per_key`, packing large inputs. They are partitioned by `spread_by`, which must depend only on the key."""
    if not should_pack(rows):
        return latest_per_key(rows, key, order_by)
    num_partitions = max(
        estimate_input_bytes(rows) // INPUT_BYTES_PER_PARTITION,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_df = rows.withColumn(
        "_place", pmod(F.hash(*spread_by), lit(num_partitions))
    )
    blocks_df = pack(bucketed_df, ["_place"], key, order_by).repartitionById(
        num_partitions, "_place"
    )
    return unpack_latest(blocks_df, bucketed_df.schema, key, order_by).drop("_place")


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _latest_row_indices(
    rows: pa.RecordBatch, key: Sequence[str], order_by: Sequence[str]
) -> np.ndarray:
    indices, group_starts = _sort_and_group_indices(rows, key, order_by)
    return indices[group_starts]


def _sort_and_group_indices(
    rows: pa.RecordBatch, key: Sequence[str], order_by: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by key, then by `order_by` descending, and each key's start offset in them."""
    key_codes = np.zeros(len(rows), np.int64)
    for name in key:
        if key_codes.max() > np.iinfo(np.int32).max:
            key_codes = _rank_values(pa.array(key_codes)).astype(np.int64)
        ranks = _rank_values(rows[name])
        key_codes = key_codes * (int(ranks.max()) + 1) + ranks
    indices = np.argsort(
        key_codes.astype(np.min_scalar_type(key_codes.max())), kind="stable"
    )
    is_group_start = np.diff(key_codes[indices], prepend=-1) != 0
    if order_by:
        is_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        duplicates = indices[is_duplicate]
        indices[is_duplicate] = duplicates[
            _argsort_descending(
                key_codes[duplicates], rows.select(order_by).take(duplicates)
            )
        ]
    return indices, np.flatnonzero(is_group_start)


def _argsort_descending(
    key_codes: np.ndarray, order_values: pa.RecordBatch
) -> np.ndarray:
    """Return indices sorted by key code, breaking ties in Spark's descending order: NaN first, nulls last."""
    sort_columns = [pa.array(-key_codes)]
    for column in _decode_dictionaries(order_values).columns:
        sort_columns += (
            [pc.is_nan(column), column]
            if pa.types.is_floating(column.type)
            else [column]
        )
    names = list(map(str, range(len(sort_columns))))
    return pc.sort_indices(
        pa.record_batch(sort_columns, names), [(name, "descending") for name in names]
    ).to_numpy()


def _rank_values(column: pa.Array) -> np.ndarray:
    """Return dense ranks, which preserve the order of the values but sort faster. Nulls get rank 0."""
    encoded = column.dictionary_encode()
    ranks = pc.rank(encoded.dictionary, tiebreaker="dense").cast(pa.int32())
    return ranks.take(encoded.indices).fill_null(0).to_numpy()


def _serialize_block(rows: pa.RecordBatch) -> bytes:
    encoded = pa.record_batch(
        list(map(_encode_column, rows.columns)), rows.column_names
    )
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
        stream, encoded.schema
    ) as writer:
        writer.write_batch(encoded)
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: bytes) -> pa.RecordBatch:
    encoded = pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(block), "zstd")
    ).read_next_batch()
    return pa.record_batch(
        list(map(_decode_numeric_column, encoded.columns)), encoded.column_names
    )


def _is_64bit_type(kind: pa.DataType) -> bool:
    return (
        pa.types.is_float64(kind)
        or pa.types.is_int64(kind)
        or pa.types.is_timestamp(kind)
    )


def _encode_column(column: pa.Array) -> pa.Array:
    """Encode a column so that it compresses well, even in a small block. The column must not be a slice.

    Strings are dictionary-encoded. Int64 values and timestamps are delta-encoded, wrapping on overflow.
    Deltas and doubles are then byte-stream split (grouped by byte position), since most of their bytes are zero.
    """
    if not _is_64bit_type(column.type):
        return column.dictionary_encode() if pa.types.is_string(column.type) else column
    validity, values = column.buffers()
    words = np.frombuffer(values, np.int64, len(column)).copy()
    if not pa.types.is_floating(column.type):
        words[1:] -= words[:-1]
    byte_planes = words.view(np.uint8).reshape(len(column), -1).T.tobytes()
    return pa.Array.from_buffers(
        column.type, len(column), [validity, pa.py_buffer(byte_planes)]
    )


def _decode_numeric_column(column: pa.Array) -> pa.Array:
    """Invert `_encode_column`, leaving strings dictionary-encoded."""
    if not _is_64bit_type(column.type):
        return column
    validity, values = column.buffers()
    byte_planes = np.frombuffer(values, np.uint8, len(column) * column.type.byte_width)
    words = byte_planes.reshape(-1, len(column)).T.flatten().view(np.int64)
    if not pa.types.is_floating(column.type):
        words = words.cumsum()
    return pa.Array.from_buffers(
        column.type, len(column), [validity, pa.py_buffer(words)]
    )


def _decode_dictionaries(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = [
        column.dictionary_decode() if pa.types.is_dictionary(column.type) else column
        for column in rows.columns
    ]
    return pa.record_batch(columns, rows.column_names)
