import math

import numpy as np
import pytest

from cupel.llm.embeddings import GraphIndexConfig, cluster_embeddings
from cupel.llm.vector_graph import build_graph, greedy_search, find_medoids
from tests.llm.corpora import documents, sort_rows, listed, compute_component_ids

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosines):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def generate_near_duplicate_vectors(base_size, cluster_size):
    """Generate random unit vectors, neighbors on both sides of the threshold, and a dense cluster."""
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(base_size, 48)))
    neighbors = make_vectors_at_cosine(
        rng, base[: base_size // 2], rng.uniform(0.94, 0.98, base_size // 2)
    )
    cluster = make_vectors_at_cosine(
        rng, base[[-1] * cluster_size], rng.uniform(0.96, 0.999, cluster_size)
    )
    return rng.permutation(
        np.vstack([base, neighbors, cluster, base[:20], cluster[:5]])
    )


def test_search_finds_neighbors_despite_dense_cluster():
    vectors = generate_near_duplicate_vectors(600, 500).astype(np.float32)
    queries = make_vectors_at_cosine(
        np.random.default_rng(1), vectors, np.full(len(vectors), 0.96)
    )
    graph = build_graph(vectors, degree=16, beam=16)
    nearest = greedy_search(vectors, graph, queries, find_medoids(vectors), beam=16)[
        :, 0
    ]
    is_outside_cluster = (vectors @ vectors.T > 0.9).sum(axis=1) < 5
    assert ((vectors[nearest] * queries).sum(axis=1) > 0.95)[
        is_outside_cluster
    ].mean() > 0.9


@pytest.mark.parametrize(
    "index", [GraphIndexConfig(), GraphIndexConfig(shard_rows=120)]
)
def test_edges_have_no_false_positives_and_high_recall(spark, index):
    vectors = generate_near_duplicate_vectors(1200, 700)
    rows = list(enumerate(vectors.tolist()))
    results = sorted(
        cluster_embeddings(documents(spark, rows, SCHEMA), index=index).collect()
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    counts = np.array([row.n_links for row in results])
    true_counts = adjacency.sum(axis=1)
    assert (counts <= true_counts).all()
    assert (counts[true_counts > 0] / true_counts[true_counts > 0]).mean() > 0.98
    assert results[0].recall > 0.95

    expected = compute_component_ids(
        list(range(len(rows))), zip(*np.nonzero(np.triu(adjacency)))
    )
    assert all(expected[row.vec_id] == expected[row.component_id] for row in results)
    assert np.mean([expected[row.vec_id] == row.component_id for row in results]) > 0.98


def test_edges_are_counted_once_across_cells(spark):
    vectors = generate_near_duplicate_vectors(800, 5)
    df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    # A graph this sparse often misses a pair in one cell and finds it in another.
    sparse_index = GraphIndexConfig(shard_rows=200, degree=3, beam=1)
    results = sorted(cluster_embeddings(df, min_recall=0, index=sparse_index).collect())
    duplicate_edge_counts = [
        row.n_links for row in results if row.component_id != row.vec_id
    ]
    assert len(duplicate_edge_counts) > 100 and duplicate_edge_counts.count(0) == 0

    component_ids = np.array([row.component_id for row in results])
    adjacency = (vectors @ vectors.T >= 0.95) & (
        component_ids[:, None] == component_ids
    )
    assert [row.n_links for row in results] == list(adjacency.sum(axis=1) - 1)


def test_failed_recall_audit_widens_search(spark):
    rows = [
        (50 * n, vector)
        for n, vector in enumerate(generate_near_duplicate_vectors(800, 5).tolist())
    ]
    df = documents(spark, rows, SCHEMA)
    narrow_index = GraphIndexConfig(shard_rows=40, overlap=1)
    assert cluster_embeddings(df, min_recall=0, index=narrow_index).first().recall < 0.9
    assert cluster_embeddings(df, index=narrow_index).first().recall >= 0.9


def test_recall_audit_covers_every_fiftieth_id_regardless_of_sample_size(
    spark, monkeypatch
):
    vectors = np.unique(generate_near_duplicate_vectors(2000, 5), axis=0)
    is_audited = np.arange(len(vectors)) % 10 > 0
    rows = [
        (50 * n + (n % 10 == 0), vector) for n, vector in enumerate(vectors.tolist())
    ]
    df = documents(spark, rows, SCHEMA)
    narrow_index = GraphIndexConfig(shard_rows=200, overlap=1)
    true_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    query_mask = is_audited & (true_counts > 0)

    def assert_recall_is_exact():
        results = sorted(
            cluster_embeddings(df, min_recall=0, index=narrow_index).collect()
        )
        counts = np.array([row.n_links for row in results])[query_mask]
        expected = true_counts[query_mask]
        recall = min((counts / expected).mean(), counts.sum() / expected.sum())
        assert recall < 1 and results[0].recall == pytest.approx(recall)

    assert_recall_is_exact()
    monkeypatch.setattr("cupel.llm.embeddings.AUDIT_BLOCK_BYTES", vectors[:1000].nbytes)
    assert_recall_is_exact()


def test_handles_edge_case_vectors(any_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    cases = [
        (3, [1.0, 0.0, 0.0], 5, 3),
        (3, [1.0, 0.0, 0.0], 5, 3),
        (4, [1e300, 1e299, 0.0], 5, 3),
        (5, [1e-300, 0.0, 0.0], 5, 3),
        (6, [2.0], 5, 3),
        (None, [1.0, 0.01, 0.0], 5, 3),
        (None, [0.0, 0.0, 1.0], 0, None),
        (7, [-1.0, 0.0, 0.0], 0, 7),
        *(
            (vec_id, vector, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors * 2, start=10)
        ),
    ]
    clusters_df = cluster_embeddings(
        documents(any_spark, [case[:2] for case in cases], SCHEMA)
    )
    assert listed(
        clusters_df, "vec_id", "n_links", "component_id", "kept"
    ) == sort_rows(
        (vec_id, n_links, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, _, n_links, component_id in cases
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(60, 48)))
    # Rounding leaves each neighbor's similarity within 1e-8 of the threshold, on either side.
    neighbors = make_vectors_at_cosine(rng, base, np.full(len(base), 0.95))
    vectors = (
        np.vstack([base, neighbors, 4 * base[:5]]).astype(np.float32).astype(np.float64)
    )
    rows = [*enumerate(vectors.tolist()), (900, None), (901, [0.0]), (902, [1.0, None])]
    clusters_df = cluster_embeddings(
        documents(spark, rows, "vec_id long, embedding array<float>")
    )
    expected = (normalize(vectors) @ normalize(vectors).T >= 0.95).sum(axis=1) - 1
    assert 10 < np.count_nonzero(expected[60:120]) < 50
    assert [row.n_links for row in sorted(clusters_df.collect())] == [
        *expected,
        0,
        0,
        0,
    ]


def test_empty_table(spark):
    assert cluster_embeddings(documents(spark, [], SCHEMA)).count() == 0
