"""Exact nearest-neighbour search by inner product, as a block matrix join on int8 codes.

Vectors are packed into blocks and quantised to int8 with a per-vector scale. For each tile of
queries by candidates, the product of the codes estimates every score, and the norms of the
quantisation errors bound the error of each estimate. Only pairs that may still be in a query's top
k are rescored in double precision and pushed to its heap. No true neighbour is ever pruned, so the
result matches a brute-force search.

Each task holds one query block and its heaps in memory and streams a shard of the candidate blocks.
Rows are hash-partitioned into blocks, so clusters of equal or similar vectors do not cause skew.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import RaggedArray, dictionary_encode, concat_ranges
from tillbook.scratch import Store, materialize, workspace

# Target number of vector components per block, and the approximate limit on its rows.
BLOCK_COMPONENTS = 2**19
BLOCK_ROWS = 2048

# Query blocks are larger because the candidates are shuffled once per query block.
QUERY_BLOCK_FACTOR = 8

# Multiply queries and rescore the unpruned pairs in chunks that fit in the CPU cache.
TILE_QUERIES = 256
RESCORED_COMPONENTS = 2**18

INT8_MAX = 127


class Block(NamedTuple):
    """Vectors of equal dimension. Each is ``scales * codes`` plus a residual of norm ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    def rows(self, index: slice | np.ndarray) -> "Block":
        """Return a block containing the selected rows."""
        return Block(*(field[index] for field in self))


def search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find up to ``k`` candidates with the largest inner product for each query.

    Both inputs have an integer ``vec_id`` and an ``embedding``. Returns ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``; ties go to the smaller id. A query never matches its own id
    and is compared only with vectors of the same dimension. Rows are dropped if their id is null or
    their vector is null, all zeros, or has a null or non-finite component. Duplicate rows count
    once, and queries with the same id share one ranking. Other columns are ignored. If either input
    is empty, the result is empty.
    """
    spark = queries.sparkSession
    with workspace(spark) as store:
        query_blocks, num_query_blocks = _build_blocks(
            queries, QUERY_BLOCK_FACTOR, store
        )
        candidate_blocks, num_candidate_blocks = _build_blocks(candidates, 1, store)

    # When there are few query blocks, shard the candidates to keep all cores busy.
    num_shards = min(
        num_candidate_blocks,
        math.ceil(spark.sparkContext.defaultParallelism / num_query_blocks),
    )
    block = F.col("block")
    query_tasks = F.sequence(block * num_shards, block * num_shards + num_shards - 1)
    candidate_tasks = F.sequence(
        block % num_shards, F.lit(num_query_blocks * num_shards - 1), F.lit(num_shards)
    )

    def replicate_to_tasks(
        blocks: DataFrame, tasks: Column, is_query: bool
    ) -> DataFrame:
        task = F.explode(tasks).alias("task")
        query_flag = F.lit(is_query).alias("is_query")
        return blocks.select(task, "width", query_flag, "ids", "vectors")

    local_top_k = (
        replicate_to_tasks(query_blocks, query_tasks, True)
        .union(replicate_to_tasks(candidate_blocks, candidate_tasks, False))
        .repartitionById(num_query_blocks * num_shards, F.col("task").cast("int"))
        .sortWithinPartitions("task", "width", F.desc("is_query"))
        .mapInArrow(
            lambda batches: _search_top_k(batches, k),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = local_top_k.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> Block:
    """Quantise each vector to int8, mapping its largest-magnitude component to 127 or -127."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * INT8_MAX
    codes = np.rint(scaled)
    scales = max_abs / INT8_MAX
    norms, errors = (
        scales * np.linalg.norm(matrix, axis=1) for matrix in (scaled, scaled - codes)
    )
    # Add a margin for floating-point rounding error.
    return Block(
        ids, vectors, codes.astype(np.int8), scales, norms, errors + 1e-9 * norms
    )


def score_bounds(queries: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of every query-candidate pair."""
    # Floats represent these integer sums exactly and, unlike integers, are multiplied by BLAS.
    dtype = np.float32 if queries.codes.shape[1] * INT8_MAX**2 < 2**24 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * candidates.scales * queries.scales[:, None]
    # With q = q' + e and c = c' + f, the error q.c - q'.c' is e.c + q'.f, and |q'| <= |q| + |e|.
    query_terms = np.stack([queries.errors, queries.norms + queries.errors], axis=1)
    error_bounds = query_terms @ np.stack([candidates.norms, candidates.errors])
    return estimates - error_bounds, estimates + error_bounds


def _build_blocks(
    vectors: DataFrame, size_factor: int, store: Store
) -> tuple[DataFrame, int]:
    """Pack valid rows by ``block`` and ``width``, and return them with the number of blocks."""
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    valid_rows = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        embedding,
        F.size(embedding).alias("width"),
    )
    valid_rows = store(valid_rows, "vectors")
    num_rows, num_components = valid_rows.agg(F.count("*"), F.sum("width")).first()
    num_blocks = math.ceil(
        max(1, num_rows / BLOCK_ROWS, (num_components or 0) / BLOCK_COMPONENTS)
        / size_factor
    )
    packed = (
        valid_rows.distinct()
        .groupBy(
            F.pmod(F.xxhash64("vec_id", embedding), F.lit(num_blocks)).alias("block"),
            "width",
        )
        .agg(F.collect_list(F.struct("vec_id", embedding)).alias("rows"))
        .select("block", "width", F.col("rows.vec_id"), F.flatten("rows.embedding"))
    )
    return (
        materialize(packed.toDF("block", "width", "ids", "vectors"), "blocks"),
        num_blocks,
    )


def _search_top_k(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's local top ``k``. Each query block must be sorted before its candidates."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, group in groupby(
        rows, key=lambda row: (row["task"].as_py(), row["width"].as_py())
    ):
        first_row = next(group)
        if not first_row["is_query"].as_py():
            continue
        heaps = _TopKHeaps(_unpacked(first_row), k)
        for row in group:
            heaps.search(_unpacked(row))
        yield heaps.contents()


def _unpacked(row: pa.StructScalar) -> Block:
    ids = row["ids"].values.to_numpy()
    return quantise(ids, row["vectors"].values.to_numpy().reshape(len(ids), -1))


class _TopKHeaps:
    """One min-heap per query in a block, holding the top ``k`` candidates seen so far."""

    def __init__(self, queries: Block, k: int):
        self._queries, self._k = queries, k
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        # The minimum score a candidate needs to enter each heap.
        self._floors = np.full(len(queries.ids), -np.inf)

    def search(self, candidates: Block) -> None:
        """Score a candidate block against all queries and update their heaps."""
        # Identical vectors tie and the smallest ids win. Keep k + 1, as one may be a self-match.
        candidates = _limit_duplicates(candidates, self._k + 1)
        for start in range(0, len(self._heaps), TILE_QUERIES):
            query_idx, cand_idx = self._survivors(
                slice(start, start + TILE_QUERIES), candidates
            )
            scores = _inner_products(
                self._queries.vectors, query_idx, candidates.vectors, cand_idx
            )
            self._merge(query_idx, candidates.ids[cand_idx], scores)

    def contents(self) -> pa.RecordBatch:
        """Return a record batch with one row per heap entry."""
        entries = [entry for heap in self._heaps for entry in heap]
        return pa.record_batch(
            {
                "query_id": np.repeat(self._queries.ids, list(map(len, self._heaps))),
                "vec_id": pa.array(
                    [~inverted_id for _, inverted_id in entries], pa.int64()
                ),
                "score": pa.array([score for score, _ in entries], pa.float64()),
            }
        )

    def _survivors(
        self, query_slice: slice, candidates: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = self._queries.rows(query_slice)
        thresholds = self._floors[query_slice].copy()
        lower, upper = score_bounds(queries, candidates)
        is_self_match = queries.ids[:, None] == candidates.ids
        if len(candidates.ids) >= self._k and np.isinf(thresholds).any():
            # Until the heaps are full, prune against the tile's k-th largest lower bound.
            lower[is_self_match | np.isnan(lower)] = -np.inf
            thresholds = np.maximum(
                thresholds, np.partition(lower, -self._k, axis=1)[:, -self._k]
            )
        query_idx, cand_idx = np.nonzero(
            ~((upper < thresholds[:, None]) | is_self_match)
        )
        return query_idx + query_slice.start, cand_idx

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        top_k_idx = _first_n_per_group(query_idx, (-scores, ids), self._k)
        # Invert the ids bitwise so that the larger id is evicted first when scores tie.
        entries = zip(scores[top_k_idx].tolist(), (~ids[top_k_idx]).tolist())
        for query, entry in zip(query_idx[top_k_idx].tolist(), entries):
            heap = self._heaps[query]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(heap, entry)
            if len(heap) == self._k:
                self._floors[query] = heap[0][0]


def _limit_duplicates(block: Block, most: int) -> Block:
    """Keep up to ``most`` rows per distinct vector, preferring the smallest ids."""
    vectors = RaggedArray.sized(block.vectors.ravel(), np.full(*block.vectors.shape))
    group_ids, _ = dictionary_encode(vectors.binary())
    return block.rows(_first_n_per_group(group_ids, (block.ids,), most))


def _first_n_per_group(
    groups: np.ndarray, keys: tuple[np.ndarray, ...], most: int
) -> np.ndarray:
    """Return the indices of the first ``most`` entries per group id, ordered by ``keys``."""
    ordered = RaggedArray.sized(np.lexsort((*keys[::-1], groups)), np.bincount(groups))
    return ordered.values[
        concat_ranges(ordered.bounds[:-1], np.minimum(ordered.sizes, most))
    ]


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing in strict component order so equal pairs get equal scores."""
    scores = np.empty(len(left_idx))
    chunk_size = RESCORED_COMPONENTS // left.shape[1] + 1
    for start in range(0, len(scores), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.cumsum(
            left[left_idx[chunk]] * right[right_idx[chunk]], axis=1
        )[:, -1]
    return scores
