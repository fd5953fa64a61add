"""Tokenize each distinct text segment once and cache the result, since nearly all words in a corpus are repeats."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadledger.llm import ragged

CACHE_SCHEMA = pa.schema({"segment": pa.string(), "ids": pa.list_(pa.int32())})
MOST_REMEMBERED_BYTES, MOST_PARTS = 48 << 20, 256
SEGMENTS_PER_CALL = 4096


class BytePairs:
    """Lookup table of the adjacent byte pairs found within tokens. Any other pair is a guaranteed token boundary."""

    def __init__(self, tokens: Iterable[bytes]):
        self._apart = np.ones(1 << 16, bool)
        self._apart[
            [
                left << 8 | right
                for token in tokens
                for left, right in zip(token, token[1:])
            ]
        ] = False

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are guaranteed to start a new token."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary


def split_segments(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts, given as bytes and offsets, before each marked byte. Return the segments and the count per text."""
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return ragged.to_binary(data, starts), np.diff(np.searchsorted(starts, offsets))


class SegmentCache:
    """Memory-bounded cache of the token ids that an encoding function returns for text segments."""

    def __init__(self, encode_fn: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode = encode_fn
        self._parts: list[pa.RecordBatch] = []

    def encode(self, segments: pa.Array, counts: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where text i consists of `counts[i]` consecutive segments."""
        dict_array = segments.dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.string())
        # Build the hash table on this batch's few distinct segments. Building it on the cache would make it far larger.
        matches = pc.index_in(self._remembered()["segment"], distinct)
        hits = matches.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(distinct)), hits, assume_unique=True)
        cached_ids = self._remembered()["ids"].filter(matches.is_valid())
        ids = pa.concat_arrays([*cached_ids.chunks, self._learn(distinct.take(misses))])
        ids, sizes = ragged.from_list_array(
            ids.take(np.argsort(np.append(hits, misses))).take(dict_array.indices)
        )
        return ragged.to_list_array(ids, ragged.segment_sum(sizes, counts))

    def _remembered(self) -> pa.Table:
        return pa.Table.from_batches(self._parts, CACHE_SCHEMA)

    def _learn(self, segments: pa.Array) -> pa.ListArray:
        id_chunks = [pa.array([], CACHE_SCHEMA.field("ids").type)]
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            encoded = self._encode(
                segments.slice(start, SEGMENTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            sizes = np.fromiter(map(len, encoded), np.int64)
            id_chunks.append(
                ragged.to_list_array(
                    np.fromiter(chain.from_iterable(encoded), np.int32), sizes
                )
            )
        ids = pa.concat_arrays(id_chunks)
        self._parts.append(pa.record_batch([segments, ids], CACHE_SCHEMA))
        if (
            len(self._parts) > MOST_PARTS
            or self._remembered().nbytes > MOST_REMEMBERED_BYTES
        ):
            # Frequent segments tend to be cached early, so evict the newer half.
            del self._parts[len(self._parts) // 2 :]
        return ids
