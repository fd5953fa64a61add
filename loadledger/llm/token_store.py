"""Binary storage for token ids: one zstandard frame per document, all compressed with a shared dictionary.

Short documents compress poorly on their own, and a single compressed stream doesn't allow random access. A dictionary
trained on serialized documents gives small frames that decompress independently. A store is a directory containing:

- `dictionary.zstd`: the compression dictionary; empty if there was too little training data.
- `shard-*.bin`: the frames for a range of documents, sorted by ascending `doc_id`. Each frame holds little-endian ids.
- `shard-*.idx`: the SHA-256 of the dictionary, followed by one `INDEX_ENTRY_DTYPE` record per document.
- `manifest.json`: the token id dtype, the dictionary hash, and the ordered list of shards. It is written last, and
  only the shards that it lists belong to the store.
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import accumulate, chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from loadledger.llm import ragged, storage
from loadledger.llm.columns import null_as_empty
from loadledger.llm.segments import SegmentCache
from loadledger.llm.workers import (
    iter_chunk_slices,
    read_tokenizer_file,
    ship_library,
    iter_text_chunk_slices,
)

MANIFEST = "manifest.json"
DICTIONARY = "dictionary.zstd"
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("offset", "<i8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
        ("has_id", "?"),
    ]
)
HASH_BYTES = sha256().digest_size
# The dictionary targets short documents, so only those are used as training samples.
MAX_SAMPLE_LENGTH = 8192
CHUNK_BYTES = 3 << 20
IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class EncodingConfig:
    """Tokenization settings: a `tokenizers` definition and `end_id`, the only special id appended to each document.

    Set `by_word` if the tokenizer discards whitespace and encodes each word independently. Each worker then
    tokenizes each distinct word only once, which is several times faster.
    """

    definition: bytes
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Self:
        """Read the tokenizer's definition from a file."""
        return cls(read_tokenizer_file(path), end_id, by_word)


class _Serializer:
    """Tokenizes texts and serializes their token ids to bytes."""

    def __init__(self, encoding: EncodingConfig):
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoding, self._memory = encoding, SegmentCache(self._encode)
        self._tokenizer = Tokenizer.from_buffer(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = (
            "<u2"
            if max(encoding.end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def serialize(self, texts: pa.Array) -> list[bytes]:
        if self._encoding.by_word:
            words = pc.ascii_split_whitespace(texts)
            encoded = self._memory.encode(
                words.flatten(), words.value_lengths().to_numpy()
            )
        else:
            encoded = pa.array(self._encode(texts.to_pylist()), pa.list_(pa.int64()))
        ids, sizes = ragged.from_list_array(encoded)
        ids_with_eos = np.insert(
            ids.astype(self.id_type), np.cumsum(sizes), self._encoding.end_id
        )
        return ragged.to_binary(
            ids_with_eos, ragged.sizes_to_offsets(sizes + 1) * ids_with_eos.itemsize
        ).to_pylist()


@lru_cache(maxsize=1)
def _get_serializer(encoding: EncodingConfig) -> _Serializer:
    return _Serializer(encoding)


@dataclass(frozen=True)
class Shard:
    """Metadata for one pair of data and index files. `start` is the total token count of all preceding shards."""

    name: str
    first_id: int | None
    last_id: int | None
    documents: int
    tokens: int
    start: int


@dataclass(frozen=True)
class _ShardIO:
    """Reads and writes the individual shards of a store."""

    folder: str
    id_type: str
    dictionary: bytes

    def write(
        self, encoding: EncodingConfig, level: int, batches: Iterable[pa.RecordBatch]
    ) -> dict:
        compressor = zstandard.ZstdCompressor(
            level, self._dictionary(), write_checksum=True, write_dict_id=False
        )
        name = storage.generate_unique_filename("shard")
        doc_ids = []
        num_docs = 0
        num_tokens = 0
        with storage.create(f"{self.folder}/{name}.bin") as data_file, storage.create(
            f"{self.folder}/{name}.idx"
        ) as index_file:
            index_file.write(sha256(self.dictionary).digest())
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_chunk_slices(batch["text"], CHUNK_BYTES)
            ):
                serialized_docs = _get_serializer(encoding).serialize(rows["text"])
                frames = [compressor.compress(doc) for doc in serialized_docs]
                entries = np.zeros(len(frames), INDEX_ENTRY_DTYPE)
                entries["doc_id"], entries["has_id"] = (
                    rows["doc_id"].fill_null(0),
                    rows["doc_id"].is_valid(),
                )
                entries["n_bytes"] = [len(frame) for frame in frames]
                entries["offset"] = (
                    data_file.tell()
                    + ragged.sizes_to_offsets(entries["n_bytes"].astype(np.int64))[:-1]
                )
                entries["n_tokens"] = (
                    np.array([len(doc) for doc in serialized_docs])
                    // np.dtype(self.id_type).itemsize
                )
                data_file.write(b"".join(frames))
                index_file.write(entries.tobytes())
                doc_ids += rows["doc_id"].drop_null().to_pylist()
                del doc_ids[1:-1]
                num_docs, num_tokens = num_docs + len(entries), num_tokens + int(
                    entries["n_tokens"].sum()
                )
        first_id = min(doc_ids, default=None)
        last_id = max(doc_ids, default=None)
        return {
            "name": name,
            "first_id": first_id,
            "last_id": last_id,
            "documents": num_docs,
            "tokens": num_tokens,
        }

    def entries(self, name: str) -> np.ndarray:
        with storage.open_file(f"{self.folder}/{name}.idx") as index_file:
            if index_file.read(HASH_BYTES) != sha256(self.dictionary).digest():
                raise ValueError(f"{name} was compressed with another dictionary")
            return np.frombuffer(index_file.read_buffer(), INDEX_ENTRY_DTYPE)

    def ids(self, name: str, entries: np.ndarray) -> list[np.ndarray]:
        decompressor = zstandard.ZstdDecompressor(self._dictionary())
        with storage.open_file(f"{self.folder}/{name}.bin") as data_file:
            # The entries are contiguous, so a single read fetches all their frames.
            frames = memoryview(
                data_file.read_at(
                    int(entries["n_bytes"].sum()), int(entries["offset"][0])
                )
            )
        offsets = ragged.sizes_to_offsets(entries["n_bytes"].astype(np.int64)).tolist()
        return [
            np.frombuffer(decompressor.decompress(frames[start:end]), self.id_type)
            for start, end in zip(offsets, offsets[1:])
        ]

    def rows(self, name: str, start: int) -> Iterator[pa.RecordBatch]:
        entries = self.entries(name)
        for row_slice in iter_chunk_slices(
            entries["n_tokens"].astype(np.int64), IDS_PER_BATCH
        ):
            documents = self.ids(name, entries[row_slice])
            sizes = np.array([len(doc) for doc in documents])
            doc_ids = pa.array(
                entries["doc_id"][row_slice].copy(), mask=~entries["has_id"][row_slice]
            )
            starts = start + ragged.sizes_to_offsets(sizes)
            ids = ragged.to_list_array(
                np.concatenate(documents).astype(np.int32), sizes
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts[:-1], "n_tokens": sizes, "ids": ids}
            )
            start = starts[-1]

    def _dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


@dataclass(frozen=True)
class TokenStore:
    """Provides read access to a fully written token store."""

    spark: SparkSession
    folder: str
    id_type: str
    dictionary_sha256: str
    shards: list[Shard]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open a store by reading its manifest."""
        folder = storage.to_absolute_uri(spark, folder)
        manifest = json.loads(storage.read_bytes(f"{folder}/{MANIFEST}"))
        return cls(
            spark,
            folder,
            **manifest | {"shards": [Shard(**shard) for shard in manifest["shards"]]},
        )

    @cached_property
    def _files(self) -> _ShardIO:
        dictionary = storage.read_bytes(f"{self.folder}/{DICTIONARY}")
        if sha256(dictionary).hexdigest() != self.dictionary_sha256:
            raise ValueError(
                f"The dictionary in {self.folder} is not the one that the store was written with"
            )
        return _ShardIO(self.folder, self.id_type, dictionary)

    def read(self) -> DataFrame:
        """Return one row per document with its `doc_id`, `n_tokens`, `ids` and global token offset `start`."""
        ship_library(self.spark)
        shard_io, shards = self._files, self.shards

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from shard_io.rows(shards[shard_id].name, shards[shard_id].start)

        shard_ids = self.spark.range(len(shards), numPartitions=max(len(shards), 1))
        return shard_ids.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids array<int>"
        )

    def lookup(self, doc_id: int) -> list[np.ndarray]:
        """Return the token ids of each document with this `doc_id`, using the index to read only matching frames."""
        matches = []
        for shard in self.shards:
            if shard.first_id is not None and shard.first_id <= doc_id <= shard.last_id:
                entries = self._files.entries(shard.name)
                entries = entries[entries["has_id"] & (entries["doc_id"] == doc_id)]
                matches += self._files.ids(shard.name, entries) if len(entries) else []
        return matches


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoding: EncodingConfig,
    max_samples: int = 2000,
    dictionary_bytes: int = 1 << 16,
    level: int = 3,
) -> TokenStore:
    """Tokenize all documents and write them in ascending `doc_id` order, one shard per shuffle partition.

    The dictionary is trained on at most `max_samples` short documents, sampled by hash. A null or empty text is stored
    as just `end_id`. Every row is stored: null `doc_id` values sort first, and ties are broken by a hash of the text.
    Empty input produces a store with no shards. Raises `FileExistsError` if `folder` already contains a store.
    """
    spark = docs.sparkSession
    uri = storage.to_absolute_uri(spark, folder)
    if storage.exists(f"{uri}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds a token store already")
    ship_library(spark)
    texts = docs.select(col("doc_id").cast("long"), null_as_empty("text").alias("text"))
    serializer = _Serializer(encoding)
    shard_io = _ShardIO(
        uri,
        serializer.id_type,
        _train_dictionary(texts, serializer, max_samples, dictionary_bytes),
    )
    storage.write_bytes(f"{uri}/{DICTIONARY}", shard_io.dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            metadata = shard_io.write(encoding, level, chain([first_batch], batches))
            yield pa.record_batch(
                {"place": first_batch["place"][:1], "shard": [json.dumps(metadata)]}
            )

    sort_keys = ["doc_id", "tie"]
    sorted_texts = (
        texts.withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with_partition_id = sorted_texts.select(
        "doc_id", "text", spark_partition_id().alias("place")
    )
    write_results = with_partition_id.mapInArrow(
        write_shard, "place int, shard string"
    ).collect()
    shard_metadata = [json.loads(row.shard) for row in sorted(write_results)]
    starts = accumulate((shard["tokens"] for shard in shard_metadata), initial=0)
    manifest = {
        "id_type": shard_io.id_type,
        "dictionary_sha256": sha256(shard_io.dictionary).hexdigest(),
        "shards": [
            asdict(Shard(**shard, start=start))
            for shard, start in zip(shard_metadata, starts)
        ],
    }
    storage.write_bytes(f"{uri}/{MANIFEST}", json.dumps(manifest, indent=1).encode())
    return TokenStore.open(spark, folder)


def _train_dictionary(
    texts: DataFrame, serializer: _Serializer, max_samples: int, dictionary_bytes: int
) -> bytes:
    # Downsample first so that each task doesn't return a full `max_samples` rows of its own.
    row_hash = xxhash64("doc_id", "text")
    is_sampled = (
        pmod(row_hash, lit(max(texts.count() // (2 * max_samples + 1), 1))) == 0
    )
    short_texts = texts.filter(is_sampled & (octet_length("text") <= MAX_SAMPLE_LENGTH))
    samples = [
        row.text for row in short_texts.orderBy(row_hash).limit(max_samples).collect()
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, serializer.serialize(pa.array(samples, pa.string()))
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train a dictionary.
        return b""
