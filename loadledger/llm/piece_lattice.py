"""SentencePiece tokenization as a best-path search over a segmentation lattice in the (max, +) semiring.

For a unigram model, a path's weight is the sum of its piece scores. For a BPE model, a piece sequence is the encoding
of its text if and only if every adjacent pair is the encoding of its own text (cf. Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Transitions between such pairs have weight 0 and all others have weight -inf.
In both cases, the maximum-weight path is the model's encoding.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from loadledger.llm import ragged, segments

# SentencePiece's whitespace marker. This module replaces it with a plain space, which takes one byte instead of three.
SPACE_MARKER = "▁"
# Sentinel for removed text. A lone surrogate cannot occur in any piece or input text.
GAP = "\ud800"
# A unigram model scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 17
STRETCH, REMEMBERED_STRETCHES = 512, 64

Step = tuple[float, str]


class BoundaryState(NamedTuple):
    """A lattice state at a chunk boundary: the `piece` that covers the boundary and its `start` offset."""

    start: int
    piece: str

    @property
    def end(self) -> int:
        return self.start + len(self.piece)


class Chunk(NamedTuple):
    """A slice of normalized text that extends into each adjacent chunk by the maximum piece length."""

    text: str
    is_first: bool
    is_last: bool


class Lattice:
    """Segmentation lattice over a model's pieces and weights. Models with user-defined symbols aren't supported."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self._ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        self._byte_ids = [i for i in range(len(processor)) if processor.is_byte(i)]
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self.reach = max(map(len, self._ids))
        if _is_unigram(processor):
            weights = self._scores
            self._unknown = min(self._scores.values()) - UNKNOWN_PENALTY
            self._may_follow = lambda left, right: True
        else:
            weights = dict.fromkeys(self._ids, 0.0)
            self._unknown = 0.0
            self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._merges_back)
        # Include piece prefixes with weight -inf so that a prefix search can stop at the first missing key.
        self._weights = {
            piece[:end]: -inf for piece in self._ids for end in range(2, len(piece))
        } | weights
        self._stretch_matrix = lru_cache(REMEMBERED_STRETCHES)(self._solve_stretch)
        self._byte_pairs = segments.BytePairs(piece.encode() for piece in self._ids)
        self._memory = segments.SegmentCache(
            lambda texts: [self._encode_segment(text) for text in texts]
        )

    def normalize(self, text: str) -> str:
        """Apply the model's normalization and replace whitespace markers with plain spaces."""
        return self._model.normalize(text).replace(SPACE_MARKER, " ")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode normalized texts to token ids, splitting them into independent segments that no piece can cross."""
        data, offsets = ragged.from_binary(pa.array(texts, pa.large_string()))
        return self._memory.encode(
            *segments.split_segments(
                data, offsets, self._byte_pairs.cuts(data) & _is_utf8_start_byte(data)
            )
        )

    def chunks(
        self, text: str, chunk_size: int, is_first: bool = True, is_last: bool = True
    ) -> Iterator[Chunk]:
        """Split a normalized text or chunk about every `chunk_size` characters, regardless of token boundaries."""
        offset = 0 if is_first else self.reach
        length = len(text) - offset - (0 if is_last else self.reach)
        n_chunks = max(min(-(-length // chunk_size), length // (2 * self.reach)), 1)
        for i in range(n_chunks):
            start = offset + length * i // n_chunks
            end = offset + length * (i + 1) // n_chunks
            chunk_text = text[max(start - self.reach, 0) : end + self.reach]
            yield Chunk(chunk_text, is_first and i == 0, is_last and i == n_chunks - 1)

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the best path weight from each of the chunk's entry states to each of its exit states.

        Complete interior segments add the same weight to every path, so they are skipped. The remainder is long only
        if it has no guaranteed token boundary, as in a run of spaces. It is then processed in subchunks, which repeat
        in such a run and so hit the cache.
        """
        trimmed, _ = self._split(chunk)
        return reduce(
            multiply,
            map(self._stretch_matrix, self.chunks(trimmed.text, STRETCH, *trimmed[1:])),
        )

    def _solve_stretch(self, subchunk: Chunk) -> np.ndarray:
        entry_states, exit_states = self._borders(subchunk)
        matrix = np.full((len(entry_states), len(exit_states)), -inf)
        for row, entry_state in enumerate(entry_states):
            best = self._forward(subchunk.text, entry_state)
            for column, (start, piece) in enumerate(exit_states):
                if best[start] and (
                    not piece or self._may_follow(best[start][1], piece)
                ):
                    matrix[row, column] = best[start][0] + (
                        self._weights.get(piece, self._unknown) if piece else 0.0
                    )
        return matrix

    def backtrace(
        self, chunks: list[Chunk], entry_indices: list[int], exit_indices: list[int]
    ) -> pa.ListArray:
        """Return each chunk's best-path token ids, from its entry state (inclusive) to its exit state (exclusive)."""
        splits = [self._split(chunk) for chunk in chunks]
        interiors = self.encode([interior for _, interior in splits])
        chunk_token_ids = []
        for (trimmed, _), interior, entry_index, exit_index in zip(
            splits, interiors, entry_indices, exit_indices
        ):
            entry_states, exit_states = self._borders(trimmed)
            first = entry_states[entry_index]
            last = exit_states[exit_index]
            pieces = [
                first.piece,
                *_backtrack(self._forward(trimmed.text, first), first.end, last.start),
            ]
            gap = pieces.index(GAP) if GAP in pieces else len(pieces)
            chunk_token_ids.append(
                np.concatenate(
                    [
                        self._to_ids(pieces[:gap]),
                        interior.values,
                        self._to_ids(pieces[gap + 1 :]),
                    ]
                )
            )
        return ragged.to_list_array(
            np.concatenate(chunk_token_ids).astype(np.int32),
            np.array([len(ids) for ids in chunk_token_ids]),
        )

    def _split(self, chunk: Chunk) -> tuple[Chunk, str]:
        """Replace the chunk's interior with `GAP`, and return the trimmed chunk and the removed text.

        The interior lies between the first and last guaranteed token boundaries outside the overlap regions.
        """
        text = chunk.text
        data = np.frombuffer(chunk.text.encode(), np.uint8)
        splits = np.flatnonzero(self._byte_pairs.cuts(data)[_is_utf8_start_byte(data)])
        splits = splits[
            (splits >= 2 * self.reach) & (splits <= len(text) - 2 * self.reach)
        ]
        if not len(splits):
            return chunk, ""
        return (
            chunk._replace(text=text[: splits[0]] + GAP + text[splits[-1] :]),
            text[splits[0] : splits[-1]],
        )

    def _borders(self, chunk: Chunk) -> tuple[list[BoundaryState], list[BoundaryState]]:
        text = chunk.text
        entry_states = (
            [BoundaryState(0, "")]
            if chunk.is_first
            else self._covering(text, self.reach)
        )
        return entry_states, (
            [BoundaryState(len(text), "")]
            if chunk.is_last
            else self._covering(text, len(text) - self.reach)
        )

    def _covering(self, text: str, boundary: int) -> list[BoundaryState]:
        states = (
            BoundaryState(start, text[start:end])
            for start in range(boundary - self.reach + 1, boundary + 1)
            for end in range(boundary + 1, start + self.reach + 1)
        )
        return [
            state
            for state in states
            if state.piece in self._ids or len(state.piece) == 1
        ]

    def _forward(self, text: str, entry_state: BoundaryState) -> list[Step | None]:
        """Run the Viterbi forward pass, returning the best path's weight and last piece at each position.

        One path per position is sufficient: BPE has only one valid path, and in a unigram model the next piece
        doesn't depend on the preceding ones.
        """
        get_weight = self._weights.get
        is_valid_pair = self._may_follow
        length = len(text)
        best: list[Step | None] = [None] * (length + 1)
        best[entry_state.end] = 0.0, entry_state.piece
        for start in range(entry_state.end, length):
            if best[start] is None:
                continue
            (path_weight, prev_piece), piece, end = best[start], text[start], start + 1
            weight = get_weight(piece, self._unknown)
            while weight is not None:
                if path_weight + weight > (
                    best[end][0] if best[end] else -inf
                ) and is_valid_pair(prev_piece, piece):
                    best[end] = path_weight + weight, piece
                end += 1
                weight = get_weight(piece := text[start:end]) if end <= length else None
        return best

    def _encode_segment(self, text: str) -> list[int]:
        return self._to_ids(
            _backtrack(self._forward(text, BoundaryState(0, "")), 0, len(text))
        )

    def _to_ids(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif piece:
                ids += (
                    [self._byte_ids[byte] for byte in piece.encode()]
                    if self._byte_ids
                    else [self._model.unk_id()]
                )
        return ids

    def _merges_back(self, left: str, right: str) -> bool:
        """Check whether BPE encodes `left + right` as exactly these pieces. `left` is empty at the start of a text."""
        symbols = list(left + right)
        while scores := [
            self._scores.get(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]:
            merge_index = scores.index(max(scores))
            if scores[merge_index] == -inf:
                break
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent chunks using the (max, +) matrix product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state index at each chunk boundary, from the start of the text to its end.

    The product is associative, so adjacent matrices are combined in a tree reduction. As the recursion unwinds,
    each product's entry and exit states determine the state between its two factors.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [multiply(left, right) for left, right in pairs]
    outer_states = find_best_states(products + matrices[2 * len(pairs) :])
    states = []
    for (left, right), entry_index, exit_index in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_index,
            int(np.argmax(left[entry_index] + right[:, exit_index])),
        ]
    return states + outer_states[len(pairs) :]


def _backtrack(best: list[Step | None], start: int, end: int) -> list[str]:
    pieces = []
    while end > start:
        pieces.append(best[end][1])
        end -= len(pieces[-1])
    return pieces[::-1]


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since SentencePiece doesn't expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
