"""Exact self-join of documents on the Jaccard similarity of their word n-grams (*shingles*).

1. Compute the document frequency of every shingle. Shingles that occur once only contribute to set sizes, and documents
   with too many of them are pruned because they cannot reach the threshold. This eliminates most of a corpus.
2. Deduplicate identical shingle sets. Each set is sorted by ascending frequency to keep boilerplate out of its prefix
   (the first few shingles). Prefix filtering relies on similar sets sharing at least one prefix shingle.
3. Partition the sets into *cells* of bounded size, co-locating likely matches. Sets whose prefixes overlap, within one
   cell or across a pair of cells, are sent to the same task and joined with a `SetIndex`.
4. Tasks return per-set link counts and a spanning forest instead of the matching pairs. The forests are then merged.

Shingles are compared by 64-bit hashes. Exact duplicates add no cost. Counting the links in a cluster of n distinct
near-duplicates takes O(n^2) array operations, distributed over as many tasks as needed. If only connected components
are required, sets already known to be connected are not compared, which reduces the cost of such a cluster to O(n).
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    md5,
    pmod,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from loadledger.llm import parcels, ragged
from loadledger.llm.blocks import Block, Corpus, workspace
from loadledger.llm.columns import get_unused_column_name
from loadledger.llm.set_index import SetIndex, TokenSets
from loadledger.llm.workers import release_memory
from loadledger.operators.graph import connected_components
from loadledger.operators.keyed import greatest_per_key, join_lookup
from loadledger.scratch import Scratch, checkpoint

SHINGLES_PER_SHARD = 1 << 21
# Hash bits, after the shard bits, that identify a shingle's counter. A collision only overestimates its frequency.
COUNTER_BITS = 28
SETS_PER_CELL, SHINGLES_PER_CELL = 2048, 1 << 19


def link_documents(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links` for every row.

    A text's shingles are its distinct word n-grams, after splitting on ASCII whitespace and lowercasing A-Z. A text
    with fewer than n words forms a single shingle. Two rows are linked if their Jaccard similarity is at least
    `threshold`. `n_links` is the row's degree, and `component_id` is the smallest id in its connected component.
    Null texts and texts without words have no links. Duplicate rows are linked like any other identical texts.
    Rows with a null id are included, and `component_id` is null only if every id in the component is null.
    """
    with workspace(docs.sparkSession) as scratch:
        rows = docs.select(col("doc_id").cast("long").alias("key"), "text")
        clustered = _cluster_similar_texts(rows, n, threshold, count_links, scratch)
        return checkpoint(
            scratch.stage(
                clustered.withColumnsRenamed(
                    {"key": "doc_id", "least_key": "component_id"}
                )
            )
        )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per connected component of `link_documents`, preserving the input columns.

    The row with the smallest `doc_id` is kept, with nulls last and ties broken by a hash of the text. Rows with the
    same id and text are always deduplicated, even if they have no words.
    """
    key_col = get_unused_column_name(docs, "row_key")
    drop_key_col = get_unused_column_name(docs, "surplus_key")
    row_key = struct(isnull("doc_id"), "doc_id", md5("text"))
    keyed = docs.withColumn(
        key_col, row_key.cast("struct<lacks_id: boolean, doc_id: long, digest: string>")
    )
    with workspace(docs.sparkSession) as scratch:
        clustered = _cluster_similar_texts(
            keyed.select(col(key_col).alias("key"), "text"),
            n,
            threshold,
            False,
            scratch,
        )
        duplicates = (
            clustered.filter("key != least_key")
            .select(col("key").alias(drop_key_col))
            .distinct()
        )
        duplicates = checkpoint(scratch.stage(duplicates))
    # An outer join is not pushed below the aggregate, so duplicate rows are partially aggregated before the shuffle.
    flagged = keyed.dropDuplicates([key_col]).join(
        duplicates, col(key_col) == col(drop_key_col), "left"
    )
    return flagged.filter(isnull(drop_key_col)).drop(key_col, drop_key_col)


def _cluster_similar_texts(
    rows: DataFrame, n: int, threshold: float, count_links: bool, scratch: Scratch
) -> DataFrame:
    """Cluster (`key`, `text`) rows. Return `key`, `n_shingles`, the component's `least_key` and optional `n_links`."""
    if n < 1 or not 0.001 <= threshold <= 1:
        raise ValueError("n must be positive and the threshold between 0.001 and 1")
    rational_threshold = Fraction(threshold).limit_denominator(1_000_000)
    shingled_docs = scratch.stage(
        _build_shingle_sets(rows, n, rational_threshold, scratch)
    )
    sets = scratch.stage(_assign_cells(shingled_docs))
    matches, labels = (_compare_all if count_links else _compare_unconnected)(
        sets, rational_threshold, scratch
    )
    set_stats = (
        sets.select("set_id", "least_key", (col("copies") - 1).alias("n_links"))
        .unionByName(matches.drop("root"), allowMissingColumns=True)
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            F.min("least_key").alias("least_key"),
            F.sum("n_links").alias("n_links"),
            F.max("label").alias("label"),
        )
        .withColumn("label", coalesce("label", "set_id"))
    )
    min_keys = set_stats.groupBy("label").agg(F.min("least_key").alias("least_key"))
    set_stats = join_lookup(set_stats.drop("least_key"), min_keys, "label")
    members = shingled_docs.select("key", "n_shingles", "set_id")
    pruned = members.filter(isnull("set_id")).withColumns(
        {"least_key": col("key"), "n_links": lit(0).cast("long")}
    )
    candidates = join_lookup(
        members.filter(isnotnull("set_id")), set_stats, "set_id"
    ).drop("label")
    return pruned.unionByName(candidates).drop(
        "set_id", *([] if count_links else ["n_links"])
    )


class _Shingles(NamedTuple):
    """A block's sorted distinct `hashes`. `places` holds each document's sorted indices into them, split by `sizes`."""

    hashes: np.ndarray
    places: np.ndarray
    sizes: np.ndarray


def _build_shingles(block: Block, n: int) -> _Shingles:
    token_hashes = block.word_hashes[block.tokens]
    doc_offsets = ragged.sizes_to_offsets(block.sizes)
    counts = np.minimum(block.sizes, np.maximum(block.sizes - n + 1, 1))
    starts = ragged.concat_ranges(doc_offsets[:-1], counts)
    lengths = np.repeat(np.minimum(block.sizes, n).astype(np.int32), counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n):
        hashes = ragged.splitmix64(
            hashes
            + token_hashes.take(starts + offset, mode="clip") * (offset < lengths)
        )
    del token_hashes, starts, lengths
    release_memory()
    hashes, hash_indices = np.unique(hashes, return_inverse=True)
    packed_pairs = np.sort(ragged.sizes_to_row_ids(counts) << 32 | hash_indices)
    packed_pairs = packed_pairs[ragged.mark_run_starts(packed_pairs)]
    return _Shingles(
        hashes,
        packed_pairs & 0xFFFFFFFF,
        np.bincount(packed_pairs >> 32, minlength=len(counts)),
    )


def _build_shingle_sets(
    rows: DataFrame, n: int, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each row's `n_shingles` and, for match candidates, `set_id`. One row per block and set has `shingles`."""
    corpus = Corpus.write(rows, ["key"], scratch)
    hash_bits = COUNTER_BITS + (corpus.tokens // SHINGLES_PER_SHARD).bit_length()

    def build_count_requests(path: str) -> pa.RecordBatch:
        shingles = _build_shingles(Block.load(path), n)
        counter_ids = (shingles.hashes >> 64 - hash_bits).view(np.int64)
        starts, sizes = ragged.find_runs(counter_ids >> COUNTER_BITS)
        counts = parcels.pack(np.bincount(shingles.places), sizes)
        packed = parcels.pack_rising(counter_ids & (1 << COUNTER_BITS) - 1, sizes)
        return parcels.build_request_batch(
            path,
            counter_ids[starts] >> COUNTER_BITS,
            sizes,
            counters=packed,
            counts=counts,
        )

    def compute_freq_buckets(requests: pa.Table) -> pa.Table:
        release_memory()
        sizes = requests["size"].to_numpy()
        _, counter_ids = ragged.factorize_rows(
            [parcels.unpack_sorted(requests["counters"], sizes)]
        )
        freq_buckets = np.log2(
            np.bincount(counter_ids, parcels.unpack(requests["counts"]))
        ).astype(np.uint8)
        return requests.select(["block", "shard", "size"]).append_column(
            "levels", parcels.pack(freq_buckets[counter_ids], sizes)
        )

    def build_block_sets(responses: pa.Table) -> pa.Table:
        block = Block.load(responses["block"][0].as_py())
        freq_buckets = parcels.unpack(responses.sort_by("shard")["levels"].drop_null())
        shingled_docs = _build_block_shingle_sets(
            block, _build_shingles(block, n), freq_buckets, threshold
        )
        release_memory()
        return shingled_docs

    requests = corpus.map_blocks(
        build_count_requests, parcels.schema("counters", "counts")
    )
    responses = requests.groupBy("shard").applyInArrow(
        compute_freq_buckets, parcels.schema("levels")
    )
    # Blocks without words get no response, so union in all blocks to preserve their rows.
    return corpus.by_block(
        responses.unionByName(corpus.blocks, allowMissingColumns=True)
    ).applyInArrow(
        build_block_sets,
        f"key {rows.schema['key'].dataType.simpleString()}, n_shingles long, set_id binary, "
        "shingles array<long>, prefix_count long, anchor long",
    )


def _build_block_shingle_sets(
    block: Block, shingles: _Shingles, freq_buckets: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Build the shingle sets of one block. `freq_buckets` holds floor(log2(document frequency)) for each shingle."""
    hashes, hash_indices, sizes = shingles
    is_shared = freq_buckets[hash_indices] > 0
    offsets = ragged.sizes_to_offsets(sizes)
    counts = ragged.segment_sum(is_shared, sizes)
    prefix_counts = TokenSets(hash_indices, counts, sizes).prefix_counts(threshold) * (
        sizes > 0
    )
    set_ids = [None] * len(sizes)
    first_row_by_set = {}
    for row in np.flatnonzero(prefix_counts):
        set_ids[row] = xxhash.xxh3_128_digest(
            hashes[hash_indices[offsets[row] : offsets[row + 1]]]
        )
        first_row_by_set.setdefault(set_ids[row], row)
    is_representative = np.isin(np.arange(len(sizes)), list(first_row_by_set.values()))
    hash_indices = hash_indices[is_shared & np.repeat(is_representative, sizes)]
    counts = counts * is_representative
    sorted_keys = np.sort(
        ragged.sizes_to_row_ids(counts) << 40
        | freq_buckets[hash_indices] << 32
        | hash_indices
    )
    ordered_hashes = hashes[sorted_keys & 0xFFFFFFFF].view(np.int64)
    # Near-duplicates differ in their rarest shingles, but usually share the first one in the prefix's last bucket.
    prefix_end_keys = sorted_keys[
        (ragged.sizes_to_offsets(counts)[:-1] + prefix_counts - 1)[is_representative]
    ]
    anchors = np.zeros(len(sizes), np.int64)
    anchors[is_representative] = ordered_hashes[
        np.searchsorted(sorted_keys, prefix_end_keys >> 32 << 32)
    ]
    return block.rows(
        n_shingles=sizes,
        set_id=pa.array(set_ids, pa.binary()),
        shingles=ragged.to_list_array(ordered_hashes, counts),
        prefix_count=prefix_counts,
        anchor=pa.array(anchors, mask=~is_representative),
    )


def _assign_cells(shingled_docs: DataFrame) -> DataFrame:
    """Deduplicate the candidate sets and assign them to cells by anchor, salting anchors too large for one cell."""
    is_representative = isnotnull("anchor")
    sets = (
        shingled_docs.filter(isnotnull("set_id"))
        .groupBy("set_id", "n_shingles", "prefix_count")
        .agg(
            F.count("*").alias("copies"),
            F.min("key").alias("least_key"),
            F.max("anchor").alias("anchor"),
            first(when(is_representative, col("shingles")), ignorenulls=True).alias(
                "shingles"
            ),
        )
    )
    cell_load = F.sum(
        greatest(col("n_shingles") / SHINGLES_PER_CELL, lit(1 / SETS_PER_CELL))
    )
    representatives = (
        shingled_docs.filter(is_representative)
        .select("set_id", "anchor", "n_shingles")
        .distinct()
    )
    skewed_anchors = (
        representatives.groupBy("anchor")
        .agg(ceil(cell_load).alias("cells"))
        .filter("cells > 1")
    )
    salt = pmod(xxhash64("set_id"), coalesce("cells", lit(1)))
    return join_lookup(sets, skewed_anchors, "anchor", "left").withColumn(
        "cell", xxhash64("anchor", salt)
    )


def _compare_all(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Find every link exactly once. Return the join results and the component `label` of each linked set."""
    postings = _holders(sets)
    candidates = _find_candidate_cell_pairs(
        postings,
        postings,
        "cell < other.cell OR cell = other.cell AND size(members) > 1",
    )
    matches = scratch.stage(_join_cells(sets, candidates, threshold))
    return matches, _label_components(matches)


def _compare_unconnected(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Like `_compare_all`, but find only enough links to determine the connected components.

    Pass 1 joins all cells sharing a shingle with just one of the largest, connecting most of any large cluster. Pass 2
    joins the sets outside the shingle's largest component with all its postings, so no cross-component link is missed.
    """
    postings = _holders(sets)
    # Bucket the sizes so that the shingles of one cluster pick the same cell.
    largest_cells = greatest_per_key(
        postings, ["shingle"], [floor(log2(size("members"))), "cell"]
    )
    candidates = _find_candidate_cell_pairs(
        postings, largest_cells, "cell != other.cell OR size(members) > 1"
    )
    matches = scratch.stage(_join_cells(sets, candidates, threshold))
    labels = _label_components(matches)

    labelled_sets = sets.join(labels, "set_id", "left").withColumn(
        "label", coalesce("label", "set_id")
    )
    labelled_postings = _holders(labelled_sets, "label")
    component_sizes = labelled_postings.groupBy("shingle", "label").agg(
        F.sum(size("members")).alias("size")
    )
    largest_components = greatest_per_key(
        component_sizes, ["shingle"], ["size", "label"]
    )
    remaining = join_lookup(
        labelled_postings, largest_components, ["shingle", "label"], "left_anti"
    )
    remaining_by_cell = remaining.groupBy("shingle", "cell").agg(
        flatten(collect_list("members")).alias("members")
    )
    new_matches, count = scratch.stage_counted(
        _join_cells(
            sets, _find_candidate_cell_pairs(postings, remaining_by_cell), threshold
        )
    )
    return matches, (
        _label_components(matches.unionByName(new_matches)) if count else labels
    )


def _label_components(matches: DataFrame) -> DataFrame:
    edges = matches.selectExpr("set_id AS src", "root AS dst")
    return connected_components(edges).selectExpr(
        "node AS set_id", "component AS label"
    )


def _holders(sets: DataFrame, *by: str) -> DataFrame:
    """Build an inverted index from prefix `shingle` to `members` per cell. Even a huge cluster yields few rows."""
    shingle = explode(F.slice("shingles", 1, col("prefix_count").cast("int"))).alias(
        "shingle"
    )
    prefixes = sets.select("set_id", "cell", *by, shingle)
    return prefixes.groupBy("shingle", "cell", *by).agg(
        collect_list("set_id").alias("members")
    )


def _find_candidate_cell_pairs(
    postings: DataFrame, other_postings: DataFrame, condition: str = "true"
) -> DataFrame:
    """Join postings to `other` on shingle and `condition`. Return each cell pair's (`low`, `high`) distinct set ids."""
    joined = postings.join(
        other_postings.select("shingle", struct("*").alias("other")), "shingle"
    ).filter(condition)
    pairs = joined.groupBy(
        least("cell", "other.cell").alias("low"),
        greatest("cell", "other.cell").alias("high"),
    )
    # Hex-encode the ids: array_distinct hashes strings, but compares binary values pairwise.
    members = array_distinct(
        transform(flatten(collect_list(concat("members", "other.members"))), F.hex)
    )
    return pairs.agg(explode(transform(members, unhex)).alias("set_id"))


def _join_cells(
    sets: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each cell pair. Return every linked `set_id` with its `n_links` and component `root` within that pair."""

    def join_group(group: pa.Table) -> pa.Table:
        return _join_cell_pair(group, threshold)

    members = candidates.join(
        sets.select("set_id", "cell", "n_shingles", "copies", "shingles"), "set_id"
    )
    return members.groupBy("low", "high").applyInArrow(
        join_group, "set_id binary, n_links long, root binary"
    )


def _join_cell_pair(group: pa.Table, threshold: Fraction) -> pa.Table:
    group = group.sort_by(
        [("cell", "ascending"), ("n_shingles", "ascending"), ("set_id", "ascending")]
    )
    cells = group["cell"].to_numpy()
    copies = group["copies"].to_numpy()
    num_indexed = int((cells == cells[0]).sum())
    sets = TokenSets(
        *ragged.from_list_array(group["shingles"].combine_chunks()),
        group["n_shingles"].to_numpy(),
    )
    index = SetIndex(sets, num_indexed, threshold)
    link_counts = np.zeros(len(group), np.int64)
    roots = np.arange(len(group))
    for probe_row in range(num_indexed if num_indexed < len(group) else 1, len(group)):
        matched_rows = index.similar(probe_row)
        if len(matched_rows):
            link_counts[matched_rows] += copies[probe_row]
            link_counts[probe_row] += copies[matched_rows].sum()
            is_matched_root = np.zeros(len(group), bool)
            is_matched_root[roots[matched_rows]] = True
            roots[is_matched_root[roots]] = roots[probe_row]
    matches = pa.table(
        {
            "set_id": group["set_id"],
            "n_links": link_counts,
            "root": group["set_id"].take(roots),
        }
    )
    return matches.filter(link_counts > 0)
