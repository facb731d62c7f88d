"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is encoded as a binary code. Indexed rows are hash-partitioned into shards and queries into blocks,
both of bounded size. Partitioning by id keeps identical vectors from causing skew. For each (shard, block) pair,
a task indexes the shard's codes, retrieves those within a Hamming radius of each query's code, and scores the
candidate vectors exactly.

The radius adapts to each query. It grows until a better vector is unlikely to lie outside it, given the angle
that vector would need. A shard holds only a fraction of a query's neighbours, so with more shards, fewer of each
shard's top rows must meet this stopping criterion. Searches stop early on clustered data and expand further on
unclustered data, so recall holds for both and only the cost differs.

Tables have an integer `vec_id` and an `embedding`; other columns are ignored. A row is dropped if its id is null,
or its vector is null, empty, all zeros or contains a null or non-finite value. Rows are deduplicated by id,
keeping the smallest vector in sort order. Shorter vectors are zero-padded. Empty input produces an empty result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.batches import split_batch
from dealflow.llm.hamming import (
    BITS,
    SUBSTRINGS,
    HammingBall,
    HammingIndex,
    binary_codes,
    learn_rotation,
)
from dealflow.sources.scratch import materialize

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Above this limit, a task processes several (shard, block) pairs sequentially.
_MAX_TASKS = 1 << 17


@dataclass(frozen=True)
class IndexOptions:
    """Settings for building and searching the index.

    The rotation is trained for `iterations` steps on at most `sample_rows` rows, but all rows are indexed.
    The search radius extends `deviations` standard deviations beyond the expected Hamming distance. Raising it
    improves recall, as does lowering `crowding` (see `top_k_per_shard`). Each task holds about `shard_rows`
    indexed rows and `block_queries` queries.
    """

    sample_rows: int = 8192
    iterations: int = 20
    seed: int = 0
    deviations: float = 1.5
    crowding: float = 0.005
    shard_rows: int = 16384
    block_queries: int = 4096


class NeighbourIndex:
    """A reusable search index over a table's materialized vectors and binary codes."""

    def __init__(self, vectors: DataFrame, options: IndexOptions = IndexOptions()):
        self.options = options
        valid_vectors = materialize(_clean_vectors(vectors))
        self.size, width = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        is_sampled = (
            _hash_bucket(math.ceil(self.size / options.sample_rows), options.seed) == 0
        )
        sample = (
            valid_vectors.filter(is_sampled)
            .orderBy("vec_id")
            .limit(options.sample_rows)
            .toArrow()
        )
        self.rotation = learn_rotation(
            _to_matrix(sample["embedding"], width or 1),
            options.iterations,
            options.seed,
        )
        self.rows = self._coded(valid_vectors)
        self.shards = self._parts(self.size, options.shard_rows)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query: `query_id`, `rank`, `vec_id` and `score`.

        The query's own id is excluded. Scores are double-precision inner products. Ranks start at 1, and ties
        go to the smaller id.
        """
        depth = top_k_per_shard(k, self.shards, self.options.crowding)
        return self._best(
            queries,
            k,
            partial(_Shard.probe, depth=depth, deviations=self.options.deviations),
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force version of `search`, providing the ground truth for `recall`."""
        return self._best(queries, k, _Shard.scan)

    def _parts(self, num_rows: int, rows_per_partition: int) -> int:
        """Return the number of shards or blocks to use. Their cross product gives at least one task per core."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(max(math.sqrt(cores), num_rows / rows_per_partition))

    def _coded(self, valid_vectors: DataFrame) -> DataFrame:
        rotation = self.rotation

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from (
                    pa.array(binary_codes(_to_matrix(chunk, len(rotation)), rotation))
                    for chunk in split_batch(batch)
                )

        return materialize(
            valid_vectors.withColumn("code", F.arrow_udf(encode, "bigint")("embedding"))
        )

    def _best(self, queries: DataFrame, k: int, search_fn: Callable) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = self._coded(_clean_vectors(queries))
        width = len(self.rotation)
        num_shards = self.shards
        num_blocks = self._parts(queries.count(), self.options.block_queries)

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("bigint")))

        def group_by_cell(df: DataFrame, shard: Column, block: Column):
            assigned = df.withColumns({"shard": shard, "block": block})
            cells = assigned.withColumn(
                "cell", (F.col("shard") * num_blocks + F.col("block")).cast("int")
            )
            return cells.repartitionById(
                min(num_shards * num_blocks, _MAX_TASKS), "cell"
            ).groupBy("cell")

        def search_cell(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
            return _Shard(shard_rows, width).best_for_each(query_block, k, search_fn)

        query_cells = group_by_cell(
            queries, explode_range(num_shards), _hash_bucket(num_blocks, -1)
        )
        candidates = query_cells.cogroup(
            group_by_cell(
                self.rows, _hash_bucket(num_shards, -2), explode_range(num_blocks)
            )
        ).applyInArrow(search_cell, _RESULT_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    num_expected, num_hits = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return num_hits / num_expected if num_expected else 1.0


def top_k_per_shard(k: int, num_shards: int, crowding: float) -> int:
    """Return the smallest per-shard cutoff expected to miss at most a fraction `crowding` of the `k` neighbours.

    Rows are assigned to shards at random, so the neighbour count per shard is binomial. Neighbours ranked below
    the cutoff are still retrieved if they lie within the search radius, but they do not expand it.
    """
    pmf = np.ones(1)
    for _ in range(k):
        pmf = np.convolve(pmf, (1 - 1 / num_shards, 1 / num_shards))
    counts = np.arange(len(pmf))
    return next(
        (
            depth
            for depth in range(1, k)
            if pmf @ np.maximum(counts - depth, 0) <= crowding * k / num_shards
        ),
        k,
    )


class _Shard:
    """The indexed rows searched by one task. Rows are sorted by id, so ties can be broken by row index."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("vec_id")
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"], width)
        self._index = HammingIndex(rows["code"].to_numpy())
        norms = np.linalg.norm(self._vectors, axis=1)
        self._shortest = norms.min(initial=math.inf)
        self._longest = norms.max(initial=0.0)

    def best_for_each(self, queries: pa.Table, k: int, search_fn: Callable) -> pa.Table:
        ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["embedding"], self._vectors.shape[1])
        neighbours = [
            search_fn(self, *query, k)
            for query in zip(ids, vectors, queries["code"].to_numpy(), strict=True)
        ]
        query_indices = np.repeat(
            np.arange(len(ids)), [len(indices) for indices in neighbours]
        )
        row_indices = np.concatenate([np.empty(0, np.int64), *neighbours])
        # Sum from left to right so that scores are bit-identical to a naive inner product.
        scores = np.zeros(len(row_indices))
        for query_values, row_values in zip(vectors.T, self._vectors.T, strict=True):
            scores += query_values[query_indices] * row_values[row_indices]
        return pa.table(
            {
                "query_id": ids[query_indices],
                "vec_id": self._ids[row_indices],
                "score": scores,
            }
        )

    def scan(
        self, query_id: int, vector: np.ndarray, _code: np.int64, k: int
    ) -> np.ndarray:
        indices = np.flatnonzero(self._ids != query_id)
        return _top_k(indices, np.einsum("ij,j->i", self._vectors, vector)[indices], k)[
            0
        ]

    def probe(
        self,
        query_id: int,
        vector: np.ndarray,
        code: np.int64,
        k: int,
        depth: int,
        deviations: float,
    ) -> np.ndarray:
        """Return the top `k` row indices, expanding the Hamming radius until it likely covers the top `depth`."""
        ball = HammingBall(self._index, code)
        target_radius = BITS
        query_norm = np.linalg.norm(vector)
        top_indices = np.empty(0, np.int64)
        top_scores = np.empty(0)
        while ball.radius < target_radius:
            indices = ball.widen(
                min(max(ball.radius + SUBSTRINGS, 2 * SUBSTRINGS - 1), target_radius)
            )
            indices = indices[self._ids[indices] != query_id]
            scores = np.einsum("ij,j->i", self._vectors.take(indices, axis=0), vector)
            top_indices, top_scores = _top_k(
                np.append(top_indices, indices), np.append(top_scores, scores), k
            )
            if len(top_indices) == k:
                target_radius = self._radius_to_beat(
                    top_scores[depth - 1] / query_norm, deviations
                )
        return top_indices

    def _radius_to_beat(self, projection: float, deviations: float) -> int:
        """Estimate the Hamming radius needed to find a vector with a larger projection onto the query.

        Each bit differs with probability angle / pi, and a better vector's angle is bounded by its norm.
        """
        cosine = projection / (self._longest if projection > 0 else self._shortest)
        flip_prob = math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        return min(
            BITS,
            math.ceil(
                BITS * flip_prob
                + deviations * math.sqrt(BITS * flip_prob * (1 - flip_prob))
            ),
        )


def _top_k(
    indices: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(indices) > k:
        is_candidate = ~(scores < np.partition(scores, -k)[-k])
        indices = indices[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((indices, -scores))[:k]
    return indices[order], scores[order]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _hash_bucket(num_buckets: int, salt: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(max(num_buckets, 1)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `width`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
