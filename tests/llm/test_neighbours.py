"""Tests for approximate nearest neighbour search against a brute-force baseline."""

from math import inf, nan

import numpy as np
import pytest

from kerbflow.llm import queries
from kerbflow.llm.neighbours import LshConfig, LshIndex, nearest_neighbours
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import read_table_rows, add_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def validate_and_compute_recall(results, embeddings, query_ids):
    """Validate scores and ranks, and return recall@5 against brute-force search."""
    ids = np.array(list(embeddings))
    unit_vectors = np.array(list(embeddings.values()), float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0]))
        del cosines[query_id]
        ranks, neighbours, scores = zip(
            *sorted(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx([cosines[n] for n in neighbours], abs=1e-12)
        hits += len(set(neighbours) & set(sorted(cosines, key=cosines.get)[-5:]))
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    results = collect_rows(queries.embedding_neighbours(spark, data_dir))
    assert (
        validate_and_compute_recall(
            results, embeddings, [n for n in embeddings if n % 50 == 0]
        )
        >= 0.9
    )


def test_shards_and_query_blocks_merge_into_one_ranking(spark):
    embeddings = dict(
        enumerate(np.random.default_rng(1).normal(size=(600, 16)).tolist())
    )
    embeddings_df = make_embeddings_df(spark, list(embeddings.items()))
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id < 40"),
        embeddings_df,
        shard_rows=200,
        block_queries=15,
    )
    assert (
        validate_and_compute_recall(collect_rows(neighbours_df), embeddings, range(40))
        >= 0.9
    )


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(500, 64)), 10, axis=0)
    points += rng.normal(0, 0.4, points.shape)
    index = LshIndex(np.arange(5000), points, LshConfig())

    neighbours = {
        query_id: index.search(query_id, points[query_id], 5)[0]
        for query_id in range(0, 5000, 100)
    }

    assert (
        np.mean([ids // 10 == query_id // 10 for query_id, ids in neighbours.items()])
        >= 0.95
    )
    assert index.compared < 0.1 * len(neighbours) * len(points)


def test_similarity_floor_limits_probing_in_shard_without_true_neighbours():
    rng = np.random.default_rng(3)
    query = rng.normal(size=64)
    distractors = rng.normal(size=(5000, 64))
    true_neighbours = query + rng.normal(0, 0.5, (5, 64))
    full_index = LshIndex(
        np.arange(5005), np.vstack([distractors, true_neighbours]), LshConfig()
    )
    shard_without_floor, shard_with_floor = (
        LshIndex(np.arange(5000), distractors, LshConfig()) for _ in range(2)
    )

    ids, scores = full_index.search(-1, query, 5)

    assert (
        set(ids) == set(range(5000, 5005))
        and len(shard_without_floor.search(-1, query, 5)[0]) == 5
    )
    assert len(shard_with_floor.search(-1, query, 5, floor=scores[-1])[0]) == 0
    assert (
        shard_with_floor.compared < full_index.compared < shard_without_floor.compared
    )


def test_cosines_indistinguishable_in_float32_are_ranked_exactly():
    rng = np.random.default_rng(4)
    query = rng.normal(size=64)
    points = query + rng.normal(0, 1e-4, (500, 64))
    cosines = points @ query / np.linalg.norm(points, axis=1) / np.linalg.norm(query)
    index = LshIndex(np.arange(500), points, LshConfig())
    neighbour_ids, _ = index.search(-1, query, 5, floor=np.median(cosines))
    assert neighbour_ids.tolist() == np.argsort(-cosines)[:5].tolist()


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    rows = [
        (0, [1.0, 0.0]),
        *[(3, [2.0, 0.0])] * 2,
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(
            [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]], start=10
        ),
    ]
    embeddings_df = add_conflicting_columns(make_embeddings_df(spark, rows))
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 OR vec_id > 3"), embeddings_df
    )
    assert_same_rows(
        collect_rows(neighbours_df), [(0, 1, 1, 1.0), (0, 2, 3, 1.0), (0, 3, 2, -1.0)]
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(n, [0.3, -0.7, 0.1]) for n in range(300)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 2"), embeddings_df, shard_rows=100
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_empty_corpus_returns_no_neighbours(spark):
    assert nearest_neighbours(
        make_embeddings_df(spark, [(0, [1.0])]), make_embeddings_df(spark, [])
    ).isEmpty()
