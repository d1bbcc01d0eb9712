"""Approximate nearest neighbours using multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

On unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance, which
Gaussian projections preserve. The index is sharded by row rather than by bucket, so large buckets
do not cause skew. Each task searches one shard for a block of queries and emits the top k per query.

With many shards, most contain none of a query's neighbours and would waste probes on their local
top k. The search therefore runs in two passes. The first probes only the query's own buckets, and
its k-th best score across all shards is a lower bound that limits probing in the second.
"""

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbflow.llm.batches import prepare_workers
from kerbflow.operators.joins import join_lookup
from kerbflow.sources.scratch import materialize

_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# Exceeds any floating-point difference in cosine similarity between machines.
_ROUNDING_TOLERANCE = 1e-9
# Lookup table for the standard normal CDF from -6 to 6, in steps of 0.001.
_NORMAL_CDF = np.array(
    [math.erfc(-x / 1000 / math.sqrt(2)) / 2 for x in range(-6000, 6001)]
)


@dataclass(frozen=True)
class LshConfig:
    """Settings for ``tables`` hash tables, each keyed by ``projections`` quantised to ``width``.

    Probing stops once a neighbour as distant as the current k-th best would have been found with
    probability ``recall``. If ``probes`` buckets per table are not enough, the search falls back
    to scanning the rest of the shard.
    """

    tables: int = 48
    projections: int = 12
    width: float = 2.5
    probes: int = 256
    recall: float = 0.95
    seed: int = 0


def nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 5,
    config: LshConfig = LshConfig(),
    shard_rows: int = 2**16,
    block_queries: int = 2**13,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Scores are exact double-precision cosine
    similarities, with ties broken by the smaller id. Any vector with the query's dimension and a
    different id is eligible, and fewer than ``k`` are returned only if fewer are eligible. Rows
    with a null id or a null, zero or non-finite vector are dropped. Duplicate ids keep their
    highest score. Each task handles about ``shard_rows`` vectors and ``block_queries`` queries.
    """
    spark = vectors_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(vectors_df.count() / shard_rows), math.isqrt(parallelism)
    )
    num_blocks = math.ceil(
        max(queries_df.count() / block_queries, parallelism / num_shards)
    )
    group_keys = ("dimensions", "shard", "block")

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int")
        )
        return bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search_all_shards(df: DataFrame) -> DataFrame:
        candidates_df = (
            bucket_and_replicate(df, "block", num_blocks, "shard", num_shards)
            .groupBy(*group_keys)
            .cogroup(
                bucket_and_replicate(
                    _filter_valid_vectors(vectors_df),
                    "shard",
                    num_shards,
                    "block",
                    num_blocks,
                ).groupBy(*group_keys)
            )
            .applyInArrow(
                lambda left, right: _search_shard(left, right, k, config),
                from_arrow_schema(_NEIGHBOURS_SCHEMA),
            )
        )
        return _rank_neighbours(candidates_df, k)

    prepare_workers(spark)
    kth_best_df = search_all_shards(_filter_valid_vectors(queries_df)).where(
        F.col("rank") == k
    )
    min_scores_df = kth_best_df.select(
        "query_id", F.col("score") - _ROUNDING_TOLERANCE
    ).toDF("vec_id", "floor")
    return search_all_shards(
        join_lookup(
            _filter_valid_vectors(queries_df),
            materialize(min_scores_df),
            ["vec_id"],
            "left",
        )
    )


def _search_shard(
    queries: pa.Table, vectors: pa.Table, k: int, config: LshConfig
) -> pa.Table:
    """Return each query's top ``k`` in a shard. Without ``floor``, probe only its own buckets."""
    if not len(queries) or not len(vectors):
        return _NEIGHBOURS_SCHEMA.empty_table()
    index = LshIndex(vectors["vec_id"].to_numpy(), _to_scaled_matrix(vectors), config)
    query_ids = queries["vec_id"].to_numpy()
    if "floor" in queries.column_names:
        min_scores = queries["floor"].fill_null(-math.inf).to_numpy()
        results = map(
            index.search, query_ids, _to_scaled_matrix(queries), repeat(k), min_scores
        )
    else:
        results = map(
            index.search_own_buckets, query_ids, _to_scaled_matrix(queries), repeat(k)
        )
    ids, scores = zip(*results)
    repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
        schema=_NEIGHBOURS_SCHEMA,
    )


def _rank_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


class LshIndex:
    """LSH index for one shard, with all hash tables stored in one sorted array of bucket keys."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self.compared = 0
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        self._norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self._units = (vectors / self._norms[:, None]).astype(np.float32)
        rng = np.random.default_rng(config.seed)
        shape = (config.tables, config.projections)
        self._directions = rng.normal(size=(*shape, vectors.shape[1])) / config.width
        self._shifts = rng.random(shape)
        # Keys are random linear combinations of cell indices, so an adjacent key takes one addition.
        self._factors = rng.integers(2**62, size=shape)
        self._salts = rng.integers(2**62, size=config.tables)
        keys = np.empty((config.tables, len(ids)), np.int64)
        for table, directions in enumerate(self._directions):
            projected = (
                vectors @ directions.T / self._norms[:, None] + self._shifts[table]
            )
            keys[table] = np.floor(projected).astype(np.int64) @ self._factors[table]
        keys = (keys + self._salts[:, None]).ravel()
        order = keys.argsort()
        self._keys = keys[order]
        self._rows = (order % len(ids)).astype(np.int32)
        self._steps = _generate_perturbations(config.projections, config.probes).T
        # One-hot encoding per probe: each projection crosses the far boundary, none or the near one.
        self._moves = np.vstack([self._steps == step for step in (-1, 0, 1)]).astype(
            float
        )

    def search_own_buckets(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors that share a bucket with the query."""
        _, query_keys = self._locate(query)
        rows = np.flatnonzero(self._members(query_keys) & (self._ids != query_id))
        return _select_top_k(*self._compare(rows, query, -math.inf), k)

    def search(
        self, query_id: int, query: np.ndarray, k: int, floor: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, probing in batches of growing size.

        The first batch covers the query's own buckets. Scores below ``floor`` are excluded.
        """
        keys, margins, probe_order = self._probes(query)
        seen = self._ids == query_id
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        num_probed, min_score = 0, floor
        while not seen.all():
            batch = probe_order[
                num_probed : num_probed + max(num_probed // 2, self._hashing.tables)
            ]
            num_probed += len(batch)
            rows = np.flatnonzero(
                (self._members(keys[batch]) if len(batch) else True) & ~seen
            )
            seen[rows] = True
            new_ids, new_scores = self._compare(rows, query, min_score)
            if len(new_ids):
                ids, scores = _select_top_k(
                    np.append(ids, new_ids), np.append(scores, new_scores), k
                )
            min_score = max(floor, scores[-1]) if len(ids) == k else floor
            if min_score > -math.inf and self._is_enough(
                margins, probe_order[:num_probed], min_score
            ):
                break
        return ids[scores >= floor], scores[scores >= floor]

    def _compare(
        self, rows: np.ndarray, query: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact cosine similarities of the ``rows`` that may reach ``min_score``.

        Rows are prefiltered in single precision, allowing for the worst-case rounding error.
        """
        self.compared += len(rows)
        norm = _norm(query)
        max_error = (len(query) + 2) * np.finfo(np.float32).eps
        if min_score > -math.inf:
            unit_query = (query / norm).astype(np.float32)
            approx_scores = np.einsum(
                "ij,j->i", self._units.take(rows, axis=0), unit_query
            )
            rows = rows[approx_scores >= min_score - max_error]
        dot_products = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        return self._ids[rows], dot_products / (self._norms[rows] * norm)

    def _locate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's fractional offset in each cell and its bucket key in each table."""
        cells, offsets = np.divmod(
            self._directions @ (query / _norm(query)) + self._shifts, 1
        )
        return (
            offsets,
            (cells.astype(np.int64) * self._factors).sum(axis=1) + self._salts,
        )

    def _probes(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the perturbed bucket keys, the margins to the nearest boundaries and the probe order.

        Buckets are ordered by the sum of squared distances to the boundaries crossed to reach
        them. The lower this cost, the more likely a bucket is to contain a neighbour.
        """
        offsets, query_keys = self._locate(query)
        margins = np.minimum(offsets, 1 - offsets)
        margin_order = margins.argsort(axis=1)
        margins = np.take_along_axis(margins, margin_order, 1)
        key_deltas = np.take_along_axis(
            np.where(offsets < 0.5, -1, 1) * self._factors, margin_order, 1
        )
        costs = np.hstack([1 - margins, 0 * margins, margins]) ** 2 @ self._moves
        return (
            (query_keys[:, None] + key_deltas @ self._steps).ravel(),
            margins,
            costs.argsort(axis=None),
        )

    def _members(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any of the given buckets."""
        keys = np.sort(keys)
        ends = self._keys.searchsorted(keys, "right")
        sizes = ends - self._keys.searchsorted(keys)
        mask = np.zeros(len(self._ids), bool)
        mask[
            self._rows[np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())]
        ] = True
        return mask

    def _is_enough(self, margins: np.ndarray, probed: np.ndarray, score: float) -> bool:
        """Check whether the probed buckets meet the target recall at this cosine similarity."""
        stddev = math.sqrt(max(2 - 2 * score, 1e-12)) / self._hashing.width
        boundaries = (margins + np.arange(-2, 2)[:, None, None]) / stddev
        cdf = _NORMAL_CDF.take(
            (1000 * boundaries + 6000.5).astype(np.int64), mode="clip"
        )
        bucket_probs = np.exp(
            np.log(np.hstack(np.diff(cdf, axis=0)) + 1e-12) @ self._moves
        )
        table_probs = np.bincount(
            probed // bucket_probs.shape[1], bucket_probs.ravel()[probed]
        )
        return 1 - np.prod(1 - table_probs) >= self._hashing.recall


def _generate_perturbations(num_projections: int, num_probes: int) -> np.ndarray:
    """Return the perturbation vectors with the lowest expected cost.

    Columns are projections sorted by query margin: 1 crosses the near boundary, -1 the far one.
    """
    margins = np.arange(1, num_projections + 1) / (2 * num_projections + 2)
    beam = [(0.0, ())]
    for margin in margins:
        choices = ((0, 0), (1, margin**2), (-1, (1 - margin) ** 2))
        candidates = (
            (cost + step_cost, (*steps, step))
            for cost, steps in beam
            for step, step_cost in choices
        )
        beam = sorted(candidates)[:num_probes]
    return np.array([steps for _, steps in beam])


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest-scoring distinct ids and their scores."""
    num_candidates = k
    while True:
        cutoff = (
            np.partition(scores, -num_candidates)[-num_candidates]
            if num_candidates < len(scores)
            else -np.inf
        )
        top = np.flatnonzero(scores >= cutoff)
        top = top[np.lexsort((ids[top], -scores[top]))]
        top = top[np.sort(np.unique(ids[top], return_index=True)[1])][:k]
        if len(top) == k or num_candidates >= len(scores):
            return ids[top], scores[top]
        num_candidates *= 2


def _norm(vector: np.ndarray) -> float:
    return math.sqrt(np.einsum("i,i", vector, vector))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    return df.where(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.size("embedding").alias("dimensions"),
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return float64 embeddings, scaled by powers of two to avoid overflow or underflow in norms."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(table), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
