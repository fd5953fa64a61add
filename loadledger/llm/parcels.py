"""Compact serialization for shuffling billions of small records at a few bytes each.

A Spark row takes tens of bytes, several times the size of an n-gram. To amortize this overhead, a task packs its
records for a shard into a single row (a *parcel*), with each field stored as a binary column of varints.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadledger.llm import ragged
from loadledger.llm.workers import iter_chunk_slices

MAX_RECORDS_PER_BATCH = 1 << 18


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Varint-encode non-negative integers (seven bits per byte), with `sizes[i]` values in parcel i."""
    byte_lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << shift
    offsets = ragged.sizes_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        pending = np.flatnonzero(values > 127)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    data[offsets[1:] - 1] &= 127
    return ragged.to_binary(data, offsets[ragged.sizes_to_offsets(sizes)]).cast(
        pa.binary()
    )


def unpack(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a binary column of varints into one flat integer array."""
    data, _ = ragged.from_binary(pa.chunked_array(encoded).combine_chunks())
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    # Index -1 wraps to the last byte, which always terminates a value, so the backward scan needs no bounds check.
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        continuing = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[continuing]
        positions = positions[continuing] - 1
    return values


def pack_rising(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode values, then `pack` them. Values must be non-decreasing within each parcel."""
    deltas = np.diff(values, prepend=0)
    starts = ragged.sizes_to_offsets(sizes)[:-1]
    deltas[starts] = values[starts]
    return pack(deltas, sizes)


def unpack_sorted(encoded: pa.Array | pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Decode the delta-encoded integers produced by `pack_rising`."""
    prefix_sums = ragged.sizes_to_offsets(unpack(encoded))
    return prefix_sums[1:] - np.repeat(
        prefix_sums[ragged.sizes_to_offsets(sizes)[:-1]], sizes
    )


def build_request_batch(
    block: str, shards: np.ndarray, sizes: np.ndarray, **fields: pa.Array
) -> pa.RecordBatch:
    """Build a batch of parcels from one block to the given shards, with the columns defined by `schema`."""
    return pa.record_batch(
        {"block": pa.repeat(block, len(sizes)), "shard": shards, "size": sizes} | fields
    )


def build_response_batch(
    request_batch: pa.RecordBatch, **fields: pa.Array
) -> pa.RecordBatch:
    """Build a batch with the request's `block`, `shard` and `size` columns and new payload fields."""
    return pa.record_batch(
        {name: request_batch[name] for name in ("block", "shard", "size")} | fields
    )


def schema(*fields: str) -> str:
    """Return the DDL schema for parcels with the given payload fields."""
    return ", ".join(
        [
            "block string",
            "shard long",
            "size long",
            *(f"{field} binary" for field in fields),
        ]
    )


def iter_bounded_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each covers a single shard and holds a bounded number of records."""
    for batch in batches:
        for start, count in zip(*ragged.find_runs(batch["shard"].to_numpy())):
            shard_batch = batch.slice(start, count)
            for chunk_slice in iter_chunk_slices(
                shard_batch["size"].to_numpy(), MAX_RECORDS_PER_BATCH
            ):
                yield shard_batch[chunk_slice]


def rebalance_by_shard(requests: DataFrame) -> DataFrame:
    """Partition and sort requests by shard. Only for read-only requests, since AQE splits skewed shards."""
    return requests.hint("rebalance", "shard").sortWithinPartitions("shard")


def group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a partition produced by `rebalance_by_shard` into `(shard, batches)` pairs."""
    return groupby(
        iter_bounded_batches(batches), key=lambda batch: batch["shard"][0].as_py()
    )
