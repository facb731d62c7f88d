import math
from itertools import pairwise

import numpy as np
import pytest

from dealflow.llm import jobs
from dealflow.llm.hamming import (
    BITS,
    HammingBall,
    HammingIndex,
    binary_codes,
    learn_rotation,
)
from dealflow.llm.neighbours import (
    IndexOptions,
    NeighbourIndex,
    top_k_per_shard,
    recall,
)
from dealflow.llm.tables import read_corpus_table
from dealflow.session import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors, query_id, k):
    scores = vectors.astype(float) @ vectors[query_id].astype(float)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def generate_random_vectors(kind):
    rng = np.random.default_rng(5)
    if kind == "clustered and wide":
        return (
            rng.normal(size=(30, 200))[rng.integers(30, size=3000)]
            + rng.normal(size=(3000, 200)) / 2
        )
    if kind == "narrow and off centre":
        return rng.normal(size=(3000, 6)) + 2
    return rng.normal(size=(3000, 64)) * rng.lognormal(size=(3000, 1))


def test_hamming_index_returns_exactly_the_codes_within_each_radius():
    rng = np.random.default_rng(0)
    flip_masks = (rng.random((3000, BITS)) < rng.random((3000, 1))) @ (
        1 << np.arange(BITS)
    )
    query_code = np.int64(0x0ABC_DEF0_1234_5678)
    index = HammingIndex(flip_masks ^ query_code)
    for radius in range(BITS + 1):
        assert (
            index.within(query_code, radius).tolist()
            == np.flatnonzero(np.bitwise_count(flip_masks) <= radius).tolist()
        )


def test_widening_hamming_ball_returns_only_newly_covered_codes():
    codes = np.random.default_rng(0).integers(2**BITS, size=3000)
    ball = HammingBall(HammingIndex(codes), codes[0])
    distances = np.bitwise_count(codes ^ codes[0]).astype(int)
    for prev_radius, radius in pairwise([-1, 0, 9, 21, 22, 23, 30, 44, BITS]):
        assert (
            ball.widen(radius).tolist()
            == np.flatnonzero(
                (distances > prev_radius) & (distances <= radius)
            ).tolist()
        )


@pytest.mark.parametrize("shards", [1, 3, 20, 80, 5000])
def test_top_k_per_shard_covers_nearly_all_neighbours_for_any_shard_count(shards):
    shard_k = top_k_per_shard(20, shards, crowding=0.005)
    shard_assignments = np.sort(
        np.random.default_rng(0).integers(shards, size=(20_000, 20))
    )
    num_missed = (
        shard_assignments[:, shard_k:] == shard_assignments[:, :-shard_k]
    ).sum()
    assert num_missed / shard_assignments.size <= 0.006
    assert shard_k <= 20 / shards + 5
    assert top_k_per_shard(20, shards, crowding=0) == 20


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    vectors = generate_random_vectors("clustered and wide")
    initial, learned = (
        learn_rotation(vectors, iterations, seed=0) for iterations in (0, 20)
    )
    assert np.allclose(learned.T @ learned, np.eye(BITS))
    assert np.abs(vectors @ learned).mean() > 1.5 * np.abs(vectors @ initial).mean()
    assert (
        binary_codes(vectors, learned) ^ binary_codes(-vectors, learned) == 2**BITS - 1
    ).all()


@pytest.mark.parametrize(
    "kind", ["clustered and wide", "narrow and off centre", "of very different lengths"]
)
def test_recall_meets_target_across_vector_distributions(spark, kind):
    vectors = generate_random_vectors(kind).astype(np.float32)
    embeddings_df = create_literal_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = NeighbourIndex(
        embeddings_df, IndexOptions(sample_rows=500, shard_rows=800, block_queries=60)
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    ground_truth_df = index.search_exactly(queries_df, 10).cache()
    assert_same_rows(
        ground_truth_df.drop("score"),
        [
            (query_id, rank, vec_id)
            for query_id in range(0, 3000, 20)
            for rank, vec_id in enumerate(
                brute_force_neighbours(vectors, query_id, 10), 1
            )
        ],
    )
    assert recall(index.search(queries_df, 10), ground_truth_df) >= 0.95
    assert recall(ground_truth_df.filter("rank <= 3"), ground_truth_df) == 0.3


def test_job_finds_neighbours_of_sample_embeddings_with_exact_scores(
    spark, larger_sample_dir
):
    rows = (
        read_corpus_table(spark, larger_sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    neighbours = jobs.nearest_embeddings(spark, larger_sample_dir).collect()
    assert len(neighbours) == len(vectors)
    assert (
        np.mean(
            [
                row.vec_id in brute_force_neighbours(vectors, row.query_id, 20)
                for row in neighbours
            ]
        )
        >= 0.95
    )
    assert all(
        row.score == np.cumsum(vectors[row.query_id] * vectors[row.vec_id])[-1]
        for row in neighbours
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (9, [1, 0]),
        (3, [1, 0]),
        (3, [1, 0]),
        (3, [7, 7]),
        (4, [-2, 1]),
        (5, [0, 1]),
        (6, [3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    embeddings_df = create_literal_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=20), (None, [5, 5])],
        SCHEMA,
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "code", "shard", "score", "rank"
    )
    neighbours_df = NeighbourIndex(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 20"), 20
    )
    assert_same_rows(
        neighbours_df,
        [
            (0, 1, 6, 3.0),
            (0, 2, 3, 1.0),
            (0, 3, 9, 1.0),
            (0, 4, 5, 0.0),
            (0, 5, 4, -2.0),
        ],
    )


def test_ties_between_identical_vectors_are_broken_by_lowest_id(spark):
    vector = np.random.default_rng(1).normal(size=33).tolist()
    embeddings_df = create_literal_df(spark, [(n, vector) for n in range(500)], SCHEMA)
    neighbours_df = NeighbourIndex(embeddings_df).search(
        embeddings_df.filter("vec_id = 2"), 3
    )
    assert_same_rows(neighbours_df.select("rank", "vec_id"), [(1, 0), (2, 1), (3, 3)])


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_input_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = create_literal_df(spark, rows, SCHEMA)
    assert NeighbourIndex(embeddings_df).search(embeddings_df, 5).collect() == []
