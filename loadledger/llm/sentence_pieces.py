"""SentencePiece encoding and decoding, with long documents encoded across tasks using a max-plus parallel scan.

A long text is split into chunks at arbitrary positions. Each chunk yields a small transfer matrix of the best path
scores between the pieces that could cross its two boundaries. Combining a text's matrices determines the piece at every
boundary, and each chunk is then backtraced independently. The ids match those from encoding the text in a single pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from loadledger.llm import ragged
from loadledger.llm.columns import null_as_empty, get_unused_column_name
from loadledger.llm.piece_lattice import SPACE_MARKER, Chunk, Lattice, find_best_states
from loadledger.llm.workers import (
    CHUNK_BYTES,
    append_computed_columns,
    kept_between_tasks,
    iter_chunk_slices,
    read_tokenizer_file,
    ship_library,
)
from loadledger.operators.keyed import join_lookup

MAX_IDS_PER_BATCH = 1 << 18
CHUNK_TYPE = pa.struct(
    {"text": pa.string(), "is_first": pa.bool_(), "is_last": pa.bool_()}
)


@kept_between_tasks
def _get_lattice(model: bytes) -> Lattice:
    return Lattice(model)


def encode(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = 1 << 15,
    and_decode: bool = False,
) -> DataFrame:
    """Add an `ids` column with each full text encoded by a unigram or BPE model, without BOS or EOS ids.

    Texts longer than `chunk_chars` are deduplicated and distributed across tasks in chunks of up to that length. Null
    and empty texts produce no ids. Every row is returned, regardless of its other columns. If a unigram model gives two
    encodings the same score, either may be chosen. An out-of-vocabulary character falls back to its bytes, or to a
    single unknown id if the model has no byte pieces.

    Set `and_decode` to also add the `decoded` column. Compared with calling `decode` separately, this avoids a second
    Python process per task.
    """
    model = read_tokenizer_file(model_path)
    ship_library(docs.sparkSession)
    added_schema = StructType.fromDDL(
        "ids array<int>, decoded string" if and_decode else "ids array<int>"
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        lattice = _get_lattice(model)
        ids = lattice.encode(
            [lattice.normalize(text or "") for text in texts.to_pylist()]
        )
        return [ids, _get_decoder(model).spell(ids)] if and_decode else [ids]

    docs, join_key = docs.drop(*added_schema.names), get_unused_column_name(
        docs, "digest"
    )
    is_long = length(null_as_empty("text")) > chunk_chars
    short_docs = append_computed_columns(
        docs.filter(~is_long), "text", encode_batch, added_schema
    )
    long_docs = docs.filter(is_long).withColumn(join_key, sha2("text", 256))
    ids_by_digest = _encode_in_chunks(
        long_docs.select(col(join_key).alias("digest"), "text").dropDuplicates(
            ["digest"]
        ),
        model,
        chunk_chars,
    )
    long_docs = join_lookup(
        long_docs, ids_by_digest.withColumnRenamed("digest", join_key), join_key
    ).drop(join_key)
    return short_docs.unionByName(
        decode(long_docs, model_path) if and_decode else long_docs
    )


def _encode_in_chunks(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """Encode each `text` in parallel chunks and return its `ids`, keyed by `digest`."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lattice = _get_lattice(model)
        for row in _iter_rows(batches):
            chunks = pa.array(
                list(lattice.chunks(lattice.normalize(row["text"]), chunk_chars)),
                CHUNK_TYPE,
            )
            digests = pa.repeat(row["digest"], len(chunks))
            yield pa.record_batch(
                {"digest": digests, "number": np.arange(len(chunks)), "chunk": chunks}
            )

    @arrow_udf("array<array<double>>")
    def compute_transfer_matrix(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [
                _get_lattice(model).transfer_matrix(Chunk(**chunk.as_py())).tolist()
                for chunk in chunks
            ]
        )

    def resolve_boundary_states(matrices: pa.Table) -> pa.Table:
        matrices = matrices.sort_by("number")
        states = find_best_states(
            [np.array(matrix) for matrix in matrices["matrix"].to_pylist()]
        )
        return (
            matrices.drop("matrix")
            .append_column("entry", [states[:-1]])
            .append_column("exit", [states[1:]])
        )

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunk_slices(
                np.full(len(batch), chunk_chars), CHUNK_BYTES
            ):
                rows = batch[row_slice]
                chunks = [Chunk(**chunk) for chunk in rows["chunk"].to_pylist()]
                ids = _get_lattice(model).backtrace(
                    chunks, rows["entry"].to_pylist(), rows["exit"].to_pylist()
                )
                yield rows.select(["digest", "number"]).append_column("ids", ids)

    chunks = texts.mapInArrow(
        split_into_chunks,
        "digest string, number long, chunk struct<text: string, is_first: boolean, is_last: boolean>",
    ).repartition("digest", "number")
    matrices = chunks.select(
        "digest", "number", compute_transfer_matrix("chunk").alias("matrix")
    )
    # Groups stay small: each holds a few dozen values per chunk of a single text.
    states = matrices.groupBy("digest").applyInArrow(
        resolve_boundary_states, "digest string, number long, entry long, exit long"
    )
    chunks_with_states = chunks.join(states, ["digest", "number"])
    encoded_chunks = chunks_with_states.mapInArrow(
        backtrace, "digest string, number long, ids array<int>"
    )
    sorted_chunks = sort_array(collect_list(struct("number", "ids")))
    return encoded_chunks.groupBy("digest").agg(
        flatten(sorted_chunks["ids"]).alias("ids")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, which holds the original text as normalized by the model.

    Null or empty `ids` decode to an empty string. Control ids produce no output, null or out-of-range ids are treated
    as the unknown id, and invalid UTF-8 bytes become U+FFFD.
    """
    model = read_tokenizer_file(model_path)
    ship_library(encoded.sparkSession)
    return append_computed_columns(
        encoded,
        "ids",
        lambda ids: [_get_decoder(model).spell(ids)],
        StructType.fromDDL("decoded string"),
    )


class _PieceDecoder:
    """Decodes a model's piece ids using an id-to-bytes lookup table."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(len(processor))
        self._unknown = processor.unk_id()
        self._spellings = pa.array(
            [_decode_piece(processor, piece_id) for piece_id in ids], pa.large_binary()
        )
        # The model's dummy prefix (a leading space) is stripped when decoding, unless it was encoded as a byte piece.
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        self._has_added_blank = np.array(
            [
                adds_dummy_prefix
                and processor.id_to_piece(piece_id).startswith(SPACE_MARKER)
                for piece_id in ids
            ]
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                self._spell_few(id_lists[row_slice])
                for row_slice in iter_chunk_slices(sizes, MAX_IDS_PER_BATCH)
            ]
        )

    def _spell_few(self, id_lists: pa.Array) -> pa.Array:
        ids, sizes = ragged.from_list_array(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._unknown
        ).astype(np.int32)
        data, offsets = ragged.from_binary(self._spellings.take(ids))
        starts = offsets[ragged.sizes_to_offsets(sizes)]
        ends = starts[1:].copy()
        non_empty_rows = np.flatnonzero(np.diff(starts))
        starts[non_empty_rows] += self._has_added_blank[
            ids[np.searchsorted(offsets, starts[non_empty_rows], side="right") - 1]
        ]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )


@kept_between_tasks
def _get_decoder(model: bytes) -> _PieceDecoder:
    return _PieceDecoder(model)


def _decode_piece(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(SPACE_MARKER, " ").encode()
