"""Approximate nearest neighbour search by cosine similarity, using stable projections (Sun et al., "SRS", 2014).

Unit vectors are projected onto a few Gaussian directions. The ratio of projected to original squared distance then
follows a chi-square distribution. The search retrieves candidates from a kd-tree over the projections with an
expanding radius and rescores them on the original vectors. It stops once any vector closer than the current k-th
best would, with the configured confidence, have been projected within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wattloom.llm.arrays import run_offsets, run_positions

LEAF_SIZE = 256
QUERY_BATCH_SIZE = 256
MIN_SHARDS = 8
# Tolerance for floating-point error in distances computed from matrix products.
EPSILON = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest neighbour search.

    Attributes:
        neighbours: number of neighbours to return per query.
        confidence: minimum probability of finding each true neighbour. At 1 the search is exact.
        projections: number of random projections, which must be even.
        shard_rows: approximate maximum number of vectors per kd-tree.
        block_rows: approximate maximum number of queries per task.
        seed: random seed for the projection matrices.
    """

    neighbours: int = 5
    confidence: float = 0.97
    projections: int = 16
    shard_rows: int = 32768
    block_rows: int = 32768
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate neighbours: `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. A query's candidates are all vectors with the same dimension
    and a different id; if there are too few, all are returned. Ties are broken by the smaller id. Rows with a null
    id, and vectors that are null, zero or contain a null or non-finite component, are ignored. Rows are deduplicated
    by id, keeping the smallest embedding. Empty input returns no rows.

    Every vector is indexed. Vectors are hash-partitioned by id into shards and queries into blocks, and each task
    searches one shard for one block. This bounds task size and prevents duplicate vectors from causing skew.
    """
    num_shards = max(MIN_SHARDS, math.ceil(vectors.count() / config.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / config.block_rows))
    stop_ratio = chi_square_quantile(config.confidence, config.projections)

    def hash_bucket(count: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(count)).cast("int")

    def explode_buckets(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def group_by_cell(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        bucketed = _clean_vectors(df).select(
            "*", shard.alias("shard"), block.alias("block")
        )
        return bucketed.withColumn("width", size("embedding")).groupBy(
            "width", "shard", "block"
        )

    cogrouped = group_by_cell(
        vectors, hash_bucket(num_shards), explode_buckets(num_blocks)
    ).cogroup(
        group_by_cell(queries, explode_buckets(num_shards), hash_bucket(num_blocks))
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _search_cell(shard, block, config, stop_ratio),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= config.neighbours
    )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours present in `retrieved`, or 1 if `ground_truth` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection, for an even number of degrees of freedom."""
    if degrees <= 0 or degrees % 2 or not 0 < probability <= 1:
        raise ValueError(
            "degrees must be even and positive, and the probability above 0 and at most 1"
        )
    if probability == 1:
        return math.inf
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > EPSILON:
        half_mid = (low + high) / 4
        tail_prob = sum(
            math.exp(k * math.log(half_mid) - half_mid - math.lgamma(k + 1))
            for k in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail_prob < probability else (low, 2 * half_mid)
        )
    return high


class KdTree:
    """A kd-tree that splits each node at the median of its widest dimension."""

    def __init__(self, points: np.ndarray, row_indices: np.ndarray) -> None:
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.children = []
        if len(row_indices) <= LEAF_SIZE:
            self.points, self.rows = points, row_indices
        else:
            order = np.argsort(
                points[:, np.argmax(self.high - self.low)], kind="stable"
            )
            self.children = [
                KdTree(points[half], row_indices[half])
                for half in np.array_split(order, 2)
            ]

    def _gaps(self, queries: np.ndarray) -> np.ndarray:
        return ((queries - queries.clip(self.low, self.high)) ** 2).sum(axis=1)

    def _distances(self, queries: np.ndarray) -> np.ndarray:
        return (
            (queries**2).sum(axis=1)[:, None]
            - 2 * queries @ self.points.T
            + (self.points**2).sum(axis=1)
        )

    def radius_holding(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return the squared radius around each query that covers `count` points of its leaf, or all if fewer."""
        if not self.children:
            return np.sort(self._distances(queries), axis=1)[
                :, min(count, len(self.rows)) - 1
            ]
        left, right = self.children
        left_mask = left._gaps(queries) <= right._gaps(queries)
        radii = np.empty(len(queries))
        radii[left_mask] = left.radius_holding(queries[left_mask], count)
        radii[~left_mask] = right.radius_holding(queries[~left_mask], count)
        return radii

    def shell(
        self,
        queries: np.ndarray,
        inner_sq: np.ndarray,
        outer_sq: np.ndarray,
        active: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per leaf the matching `active` queries, row indices and a mask of pairs between the squared radii."""
        active = active[self._gaps(queries[active]) <= outer_sq[active]]
        if not len(active):
            return
        for child in self.children:
            yield from child.shell(queries, inner_sq, outer_sq, active)
        if not self.children:
            distances = self._distances(queries[active])
            in_range = (distances > inner_sq[active, None] - EPSILON) & (
                distances <= outer_sq[active, None]
            )
            has_match = in_range.any(axis=1)
            yield active[has_match], self.rows, in_range[has_match]


class _ProjectedVectors:
    """Vectors of the same dimension, sorted by id, with their norms and projections."""

    def __init__(self, table: pa.Table, projection_matrix: np.ndarray) -> None:
        table = table.sort_by("vec_id")
        values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring extreme components.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.ids = table["vec_id"].to_numpy()
        self.norms = np.sqrt((self.values**2).sum(axis=1))
        self.projected = self.values @ projection_matrix / self.norms[:, None]


class _TopKCandidates:
    """Row indices and exact cosine similarities of each query's current top-k candidates."""

    def __init__(
        self, queries: _ProjectedVectors, shard: _ProjectedVectors, count: int
    ) -> None:
        self.queries = queries
        self.shard = shard
        self.count = count
        self.scores = np.full((len(queries.ids), count), -np.inf)
        self.rows = np.full((len(queries.ids), count), -1)

    def verify(
        self, active: np.ndarray, leaf_rows: np.ndarray, candidate_mask: np.ndarray
    ) -> None:
        """Merge candidates into the top k. Shortlisted pairs are rescored individually so duplicates tie exactly."""
        queries, shard = self.queries, self.shard
        approx_scores = (
            queries.values[active]
            @ shard.values[leaf_rows].T
            / np.outer(queries.norms[active], shard.norms[leaf_rows])
        )
        approx_scores[
            ~candidate_mask | (queries.ids[active, None] == shard.ids[leaf_rows])
        ] = -np.inf
        threshold = np.sort(approx_scores, axis=1)[
            :, -min(self.count, len(leaf_rows))
        ].clip(min=self.scores[active, -1])
        query_idx, row_idx = np.nonzero(approx_scores > threshold[:, None] - EPSILON)
        query_idx = active[query_idx]
        row_idx = leaf_rows[row_idx]
        is_new = (self.rows[query_idx] != row_idx[:, None]).all(axis=1)
        query_idx = query_idx[is_new]
        row_idx = row_idx[is_new]
        scores = (queries.values[query_idx] * shard.values[row_idx]).sum(axis=1) / (
            queries.norms[query_idx] * shard.norms[row_idx]
        )

        updated = np.unique(query_idx)
        query_idx = np.append(query_idx, np.repeat(updated, self.count))
        row_idx = np.append(row_idx, self.rows[updated])
        scores = np.append(scores, self.scores[updated])
        order = np.lexsort((row_idx, -scores, query_idx))
        top_k = order[
            run_positions(run_offsets(query_idx[order])) < self.count
        ].reshape(-1, self.count)
        self.rows[updated], self.scores[updated] = row_idx[top_k], scores[top_k]


def _search_cell(
    vectors: pa.Table, query_block: pa.Table, config: SearchConfig, stop_ratio: float
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if len(vectors) and len(query_block):
        shape = (vectors["width"][0].as_py(), config.projections)
        projection_matrix = np.random.default_rng(
            [config.seed, vectors["shard"][0].as_py()]
        ).standard_normal(shape)
        shard = _ProjectedVectors(vectors, projection_matrix)
        tree = KdTree(shard.projected, np.arange(len(vectors)))
        for start in range(0, len(query_block), QUERY_BATCH_SIZE):
            queries = _ProjectedVectors(
                query_block.slice(start, QUERY_BATCH_SIZE), projection_matrix
            )
            results.append(
                _search_tree(
                    tree, _TopKCandidates(queries, shard, config.neighbours), stop_ratio
                )
            )
    return pa.concat_tables(results)


def _search_tree(tree: KdTree, top_k: _TopKCandidates, stop_ratio: float) -> pa.Table:
    queries = top_k.queries.projected
    active = np.arange(len(queries))
    inner_sq = np.full(len(queries), -1.0)
    outer_sq = np.maximum(tree.radius_holding(queries, top_k.count + 1), EPSILON)
    max_radius_sq = (np.maximum(queries - tree.low, tree.high - queries) ** 2).sum(
        axis=1
    ) + EPSILON
    while len(active):
        for candidates in tree.shell(queries, inner_sq, outer_sq, active):
            top_k.verify(*candidates)
        # Chi-square test: stop when the squared search radius reaches `stop_ratio` times the k-th squared distance.
        stop_radius_sq = np.minimum(
            stop_ratio * np.maximum(2 - 2 * top_k.scores[:, -1], EPSILON), max_radius_sq
        )
        active = active[outer_sq[active] < stop_radius_sq[active]]
        inner_sq = outer_sq
        outer_sq = np.minimum(
            np.maximum(2 * outer_sq, stop_radius_sq / 4), stop_radius_sq
        )
    query_idx, rank_idx = np.nonzero(top_k.rows >= 0)
    ids = top_k.shard.ids[top_k.rows[query_idx, rank_idx]]
    return pa.table(
        {
            "query_id": top_k.queries.ids[query_idx],
            "vec_id": ids,
            "score": top_k.scores[query_idx, rank_idx],
        }
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid = typed.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
