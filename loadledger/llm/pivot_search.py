"""Exact top-k inner product search with pivot-based pruning.

By the triangle inequality, |d(q, p) - d(x, p)| is a lower bound on d(q, x) for every pivot p (Micó, Oncina and Vidal,
1994). Since 2 q.x = |q|² + |x|² - d(q, x)², the largest of these gives an upper bound on the score. Candidates are
scored in descending order of that bound until no remaining candidate can reach the top k. Queries near the same pivot
are batched: they share the bounds and scan order, are scored by matrix multiplication, and each terminates early once
its top k is final.

Queries and candidates are each hash-partitioned into blocks of bounded size, and each block pair is processed as one
group. Neither side is broadcast, and a group returns at most k rows per query. A vector is shuffled once per block of
the other side, so blocks are as large as task memory allows.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from loadledger.llm import ragged
from loadledger.llm.workers import ship_library
from loadledger.scratch import checkpoint, compute_aggregates

# Below this squared norm, every partial sum of an inner product fits in a long.
MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
# Tolerance for rounding error in float32 distances, relative to the squared norms.
PRUNING_TOLERANCE = 1e-5
# Target number of values per block, counting vector components and pivot distances.
BLOCK_NUMBERS = 3 << 20
# Maximum queries and candidates per matrix product. Keeps memory usage low even if all scores tie.
BATCH_QUERIES, STEP_CANDIDATES = 256, 256


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or to null if it is null, non-finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    pivots: int = 32,
    block_size: int | None = None,
) -> DataFrame:
    """Return each query's top k candidates by inner product, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Candidates with the query's own id are excluded, and ties go
    to the smaller id. If there are fewer than k candidates, all are returned. Shorter vectors are zero-padded. A row
    is dropped if its id, its vector or any component is null, or if its norm is large enough to overflow a score.
    Both inputs are deduplicated, and queries with the same id share one result list.

    `block_size` is the number of vectors per block and doesn't affect results. Its default depends on their dimension.
    """
    if min(k, pivots) < 1 or (block_size is not None and block_size < 1):
        raise ValueError("k, pivots and block_size must be positive")
    spark = queries.sparkSession
    ship_library(spark)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks, n_candidate_blocks = count_blocks(
        queries, candidates, pivots, block_size
    )
    query_blocks = _assign_block_pairs(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    ).withColumn("is_query", lit(True))
    candidate_blocks = _assign_block_pairs(
        candidates, "column", n_candidate_blocks, "row", n_query_blocks
    ).withColumn("is_query", lit(False))

    def search_block_pair(group: pa.Table) -> pa.Table:
        return _search_group(group, k, pivots)

    # Groups are few and equally expensive, so assign them round-robin. Hash partitioning would leave some tasks idle.
    n_tasks = min(
        n_query_blocks * n_candidate_blocks,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    task_id = (
        (col("row").cast("long") * n_candidate_blocks + col("column")) % n_tasks
    ).cast("int")
    partitioned = (
        query_blocks.unionByName(candidate_blocks)
        .withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
    )
    local_top_k = partitioned.groupBy("task", "row", "column").applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def count_blocks(
    queries: DataFrame, candidates: DataFrame, pivots: int, block_size: int | None
) -> tuple[int, int]:
    """Return the query and candidate block counts, adding candidate blocks if cores would otherwise be idle."""
    stats = [
        compute_aggregates(df, F.count("*"), F.max(F.size("vector")))
        for df in (queries, candidates)
    ]
    dimension = max(max_dimension or 0 for _, max_dimension in stats)
    vectors_per_block = block_size or max(BLOCK_NUMBERS // (dimension + pivots), 1)
    n_query_blocks, n_candidate_blocks = (
        count // vectors_per_block + 1 for count, _ in stats
    )
    return n_query_blocks, max(
        n_candidate_blocks,
        queries.sparkSession.sparkContext.defaultParallelism // n_query_blocks,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return checkpoint(
        vectors.filter(
            isnotnull("vec_id") & (squared_norm < MAX_SQUARED_NORM)
        ).distinct()
    )


def _assign_block_pairs(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each vector into a block and replicate it for every block of the other side."""
    bucketed = vectors.withColumn(
        block_col, pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).cast("int")
    )
    return bucketed.withColumn(
        other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
    )


def _search_group(group: pa.Table, k: int, pivots: int) -> pa.Table:
    components, sizes = ragged.from_list_array(group["vector"].combine_chunks())
    vectors = np.zeros((len(sizes), sizes.max()), np.int64)
    vectors[np.arange(sizes.max()) < sizes[:, None]] = components
    vectors = vectors.astype(_choose_exact_dtype(vectors), copy=False)
    ids, is_query = group["vec_id"].to_numpy(), group["is_query"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    if not is_query.all():
        table = PivotTable(ids[~is_query], vectors[~is_query], pivots)
        ids, vectors = ids[is_query], vectors[is_query]
        results += [
            table.best(ids[batch], vectors[batch], k)
            for batch in table.batches(vectors)
        ]
    candidate_ids, scores, query_ids = np.concatenate(results, axis=1)
    return pa.table({"query_id": query_ids, "vec_id": candidate_ids, "score": scores})


def _choose_exact_dtype(vectors: np.ndarray) -> type:
    """Return the fastest dtype to multiply that represents every partial sum of the inner products exactly."""
    max_squared_norm = np.vecdot(vectors, vectors).max()
    if max_squared_norm < 1 << 24:
        return np.float32
    return np.float64 if max_squared_norm < 1 << 53 else np.int64


def _keep_top_k(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k matches and, separately, its k-th match if any. Each column is (id, score, query)."""
    ids, scores, query_indices = matches
    matches = matches.take(np.lexsort((ids, -scores, query_indices)), axis=1)
    ranks = np.arange(len(ids)) - np.repeat(*ragged.find_runs(matches[2]))
    return matches.compress(ranks < k, axis=1), matches.compress(ranks == k - 1, axis=1)


class PivotTable:
    """Index of candidates and their distances to pivots, which are selected by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self.ids, self.vectors = ids, vectors
        self.scored = 0
        points = vectors.astype(np.float64)
        self._squares = np.square(points).sum(axis=1)
        pivot_indices = [self._squares.argmax()]
        distances = []
        min_distances = np.inf
        for _ in range(min(pivots, len(ids))):
            distances.append(np.linalg.norm(points - points[pivot_indices[-1]], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
            pivot_indices.append(min_distances.argmax())
        self._pivots = points[pivot_indices[:-1]]
        self._distances = np.array(distances, np.float32)

    def batches(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of query indices, grouped by nearest pivot and distance so that their bounds are similar."""
        points = queries.astype(np.float64)
        partial_distances = np.vecdot(self._pivots, self._pivots) - 2 * (
            points @ self._pivots.T
        )
        nearest_pivots = partial_distances.argmin(axis=1)
        order = np.lexsort(
            (partial_distances.min(axis=1) + np.vecdot(points, points), nearest_pivots)
        )
        for start, size in zip(*ragged.find_runs(nearest_pivots[order])):
            yield from np.array_split(
                order[start : start + size], ceil(size / BATCH_QUERIES)
            )

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's inner product with a query, or with any query in a batch."""
        points = np.atleast_2d(queries).astype(np.float64)
        lower_bounds = np.zeros(len(self.ids), np.float32)
        for pivot, distances in zip(self._pivots, self._distances):
            offsets = points - pivot
            query_distances = np.sqrt(np.vecdot(offsets, offsets)).astype(np.float32)
            lower_bounds = np.maximum(
                lower_bounds,
                np.maximum(
                    distances - query_distances.max(), query_distances.min() - distances
                ),
            )
        squared_norm_sums = self._squares + np.vecdot(points, points).max()
        return (
            squared_norm_sums - np.square(lower_bounds, dtype=np.float64)
        ) / 2 + PRUNING_TOLERANCE * squared_norm_sums.max()

    def best(
        self, query_ids: np.ndarray | int, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the top k candidates for a query, or each query in a batch, as three rows: ids, scores and query ids.

        Increments `scored` by the number of inner products computed.
        """
        query_ids = np.atleast_1d(query_ids)
        queries = np.atleast_2d(queries)
        bounds = self.upper_bounds(queries)
        squared_norms = np.vecdot(queries, queries).astype(np.float64)
        # The bounds assume the largest query norm. For a query with a smaller norm, they are lower by this margin.
        margins = (squared_norms.max() - squared_norms) / 2
        thresholds = np.full(
            len(queries), np.iinfo(np.int64).min, np.result_type(queries, self.vectors)
        )
        pending = np.argsort(-bounds)
        matches = np.zeros((3, 0), np.int64)
        batch_size = min(2 * k, STEP_CANDIDATES)
        while len(pending):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            active = np.flatnonzero(bounds[candidates[0]] >= thresholds + margins)
            batch_scores = queries[active] @ self.vectors.take(candidates, axis=0).T
            self.scored += batch_scores.size
            rows, columns = np.divmod(
                np.flatnonzero(batch_scores >= thresholds[active, None]),
                len(candidates),
            )
            hits = np.stack(
                [
                    self.ids[candidates[columns]],
                    batch_scores[rows, columns].astype(np.int64),
                    active[rows],
                ]
            )
            matches = np.hstack(
                [matches, hits.compress(hits[0] != query_ids[active[rows]], axis=1)]
            )
            # Defer ranking until it can discard at least half of the matches.
            if matches.shape[1] >= 2 * k * len(queries):
                matches, (_, kth_scores, filled_queries) = _keep_top_k(matches, k)
                thresholds[filled_queries] = kth_scores
                pending = pending[bounds[pending] >= (thresholds + margins).min()]
            batch_size = min(2 * batch_size, STEP_CANDIDATES)
        (ids, scores, query_indices), _ = _keep_top_k(matches, k)
        return np.stack([ids, scores, query_ids[query_indices]])
