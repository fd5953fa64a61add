"""Byte-level BPE token counting using vectorized merges over ragged arrays.

A batch of texts is split into pre-tokens, which are deduplicated and flattened into one symbol array. Each vectorized
pass merges the lowest-ranked pair in every pre-token, until no mergeable pairs remain. The remaining symbols are the
tokens. The counts match those of the `tokenizers` library.
"""

import json
import re
import sys
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from loadledger.llm import ragged, segments
from loadledger.llm.workers import map_texts, read_tokenizer_file, ship_library

OTHER, LETTER, NUMBER, SPACE = range(4)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
NO_MERGE = np.iinfo(np.uint32).max
CHUNK_BYTES = 1 << 22


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an `n_tokens` column with each text's token count, using the byte-level BPE in a `tokenizers` file.

    No BOS or EOS tokens are added, and a special token appearing in a text counts as one token. Null and empty
    texts have 0 tokens. Each row is counted independently, without truncation or a shuffle.
    """
    definition = read_tokenizer_file(tokenizer_path)
    _require_plain_byte_bpe(json.loads(definition))
    ship_library(docs.sparkSession)
    counts = map_texts(
        "text",
        lambda texts: pa.array(_get_token_counter(definition).count(texts)),
        "long",
        CHUNK_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


def _require_plain_byte_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[name]
        for token in tokenizer["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE with the standard pre-tokenizer and no normalizer can be counted"
        )


class TokenCounter:
    """Counts tokens using a tokenizer's merge table, stored as arrays for vectorized lookups."""

    def __init__(self, definition: bytes):
        tokenizer = json.loads(definition)
        vocab = tokenizer["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        byte_chars = _bytes_to_unicode()
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = "|".join(map(re.escape, special_tokens))
        self._byte_symbols = np.array([vocab[char] for char in byte_chars], np.int32)
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._byte_pairs = segments.BytePairs(
            "".join(pair).translate(unicode_to_byte).encode("latin-1")
            for pair in merges
        )
        self._classes = _build_character_classes()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. `texts` must not contain nulls."""
        if not self._special:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._special)
        part_counts = parts.value_lengths().to_numpy()
        return (
            ragged.segment_sum(self._count_ordinary(parts.flatten()), part_counts)
            + part_counts
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = ragged.from_binary(texts)
        # Also split at boundaries that no token can span. Counts are unchanged, and very long words need fewer passes.
        is_start = self._pre_token_starts(data, offsets) | self._byte_pairs.cuts(data)
        pre_tokens, pre_tokens_per_text = segments.split_segments(
            data, offsets, is_start
        )
        dict_encoded = pre_tokens.dictionary_encode()
        data, offsets = ragged.from_binary(dict_encoded.dictionary)
        counts = self._surviving_symbols(self._byte_symbols[data], np.diff(offsets))
        return ragged.segment_sum(
            counts[dict_encoded.indices.to_numpy()], pre_tokens_per_text
        )

    def _pre_token_starts(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the bytes that start a pre-token.

        A pre-token is a contraction or a run of characters of the same class. The last character of a whitespace run
        is split off unless it ends the text, and is attached to the next run if it is an ASCII space.
        """
        classes = self._classes[data]
        non_ascii_positions = np.flatnonzero(data > 127)
        is_lead_byte = data[non_ascii_positions] >= 0xC0
        char_indices = np.cumsum(is_lead_byte) - 1
        classes[non_ascii_positions] = self._classes[
            _to_code_points(data[non_ascii_positions].tobytes().decode())
        ][char_indices]
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_start = np.append(ragged.mark_run_starts(classes), True)

        is_space = classes == SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        )
        is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
        is_multibyte = data[last_spaces] > 127
        last_spaces[is_multibyte] = non_ascii_positions[is_lead_byte][
            char_indices[
                np.searchsorted(non_ascii_positions, last_spaces[is_multibyte])
            ]
        ]
        is_start[last_spaces] = True
        is_start |= is_text_boundary

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == contraction[offset]]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return is_start[:-1]

    def _surviving_symbols(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply all BPE merges and return each sequence's final symbol count. Sequences must be non-empty."""
        counts = sizes.copy()
        active_rows = np.arange(len(sizes))
        ranks = np.empty(len(symbols), np.uint32)
        stale_positions = np.arange(len(symbols))
        while len(active_rows):
            offsets = ragged.sizes_to_offsets(sizes)
            pairs = symbols[stale_positions].astype(np.int64) << 32 | symbols.take(
                stale_positions + 1, mode="wrap"
            )
            # `get_indexer` returns -1 for pairs missing from the merge table, which wraps to NO_MERGE as uint32.
            ranks[stale_positions] = self._pairs.get_indexer(pairs).astype(np.uint32)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            repeated_min_ranks = np.repeat(min_ranks, sizes)
            keep_mask = repeated_min_ranks != NO_MERGE
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == repeated_min_ranks) & keep_mask)
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = is_stale[merge_positions - 1] = True
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale_positions = np.flatnonzero(is_stale[keep_mask])
            is_active = min_ranks != NO_MERGE
            active_rows = active_rows[is_active]
            sizes = ragged.segment_sum(keep_mask, sizes)[is_active]
            counts[active_rows] = sizes
        return counts


@lru_cache(maxsize=1)
def _get_token_counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in `aaaa`), starting from the left."""
    starts, sizes = ragged.find_runs(positions - np.arange(len(positions)))
    return positions[(positions - np.repeat(positions[starts], sizes)) & 1 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_character_classes() -> np.ndarray:
    """Classify every code point using `tokenizers`, since Python may use a different Unicode version."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        SPACE: r"\s",
    }.items():
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for chunk in np.array_split(code_points, 16):
            classes[
                _to_code_points(
                    class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
                )
            ] = char_class
    return classes
