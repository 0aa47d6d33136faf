from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import queries
from flowlens.llm.embedding_dedup import EmbeddingDedup, spherical_kmeans
from flowlens.sources.tables import create_local_dataframe
from tests.llm.support import sort_rows_by_repr, components
from tests.support import INFINITY, NAN

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_groups(rows, min_cosine=0.98) -> list[tuple]:
    """Compute duplicate groups by brute-force pairwise comparison. Each row's ID must equal its index."""
    normalized = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if rows[a][2] == rows[b][2]
        and len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= min_cosine
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    return [
        (n, degrees[n], root, n == root)
        for n, root in enumerate(components(len(rows), edges))
    ]


def generate_dense_embeddings() -> list[tuple]:
    """Generate 4-D vectors that match across every cell boundary, plus a hot cluster, duplicates and edge cases."""
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(500, 4)).tolist(),
        *(1 + rng.normal(size=(250, 4)) / 12).tolist(),
    ]
    rows = [(vector, int(rng.random() < 0.3)) for vector in vectors]
    rows += rows[:20] * 3 + [
        ([1.0, 1.0], 0),
        ([3.0, 3.1], 0),
        ([0.0] * 5 + [1.0], 0),
        ([0.0] * 5 + [2.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [NAN] * 4,
        [INFINITY, 1.0, 1.0, 1.0],
    ]
    rows += [(vector, 0) for vector in invalid_vectors] * 2 + [([1.0] * 4, None)] * 2
    return [
        (vec_id, *rows[index])
        for vec_id, index in enumerate(rng.permutation(len(rows)))
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"block_rows": 40, "sample_rows": 50}],
    ids=["default", "split cells"],
)
def test_finds_each_similar_pair_exactly_once(spark, settings, either_join):
    rows = generate_dense_embeddings()
    groups = EmbeddingDedup(**settings).groups(
        create_local_dataframe(spark, rows, SCHEMA)
    )
    assert sorted(groups.collect()) == expected_groups(rows)


def test_half_boundary_margin_keeps_recall_at_least_90_percent(spark):
    rows = generate_dense_embeddings()
    degree_sum = (
        EmbeddingDedup(reach=0.5)
        .groups(create_local_dataframe(spark, rows, SCHEMA))
        .agg(F.sum("n_links"))
        .first()[0]
    )
    assert (
        0.9
        <= degree_sum / sum(degree for _, degree, _, _ in expected_groups(rows))
        <= 1
    )


@pytest.mark.parametrize("dimensions", [3, 64, 1024])
def test_near_threshold_pairs_use_exact_vectors_instead_of_sketches(spark, dimensions):
    rng, rows = np.random.default_rng(dimensions), []
    for pair in range(200):
        # Heavy tails produce vectors with one dominant component, the worst case for sketch quantization error.
        first, orthogonal = np.linalg.qr(
            rng.standard_t(1 + pair % 5, size=(dimensions, 2))
        )[0].T
        cosine = 0.98 + (1e-9 if pair % 2 else -1e-9)
        second = cosine * first + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair, first.tolist(), pair),
            (2 * pair + 1, second.tolist(), pair),
        ]
    groups = sorted(
        EmbeddingDedup().groups(create_local_dataframe(spark, rows, SCHEMA)).collect()
    )
    assert [row.n_links for row in groups] == [0, 0, 1, 1] * 100


def test_group_by_embedding_matches_brute_force(spark, data_dir):
    rows = sorted(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert sorted(
        queries.group_by_embedding(spark, data_dir).collect()
    ) == expected_groups(rows)


def test_handles_null_and_duplicate_ids_extreme_magnitudes_and_column_name_collisions(
    spark,
):
    rows = [
        (None, [1e200, 1e200], 1),
        (5, [1e-200, 1e-200], 1),
        (5, [1e-200, 1e-200], 1),
        (5, [1.0, -1.0], 1),
    ]
    rows += [(7, [2.0, -2.0], 1), (None, [1.0, 0.0], 1)]
    df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS node", "'x' AS kept", "3 AS vector"
    )
    expected = [
        (None, 2, 5, False),
        *[(5, 2, 5, True)] * 2,
        (5, 1, 5, True),
        (7, 1, 5, False),
        (None, 0, None, True),
    ]
    assert sort_rows_by_repr(
        EmbeddingDedup().groups(df).collect()
    ) == sort_rows_by_repr(expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        EmbeddingDedup().groups(create_local_dataframe(spark, [], SCHEMA)).collect()
        == []
    )


def test_spherical_kmeans_converges_to_cluster_centers():
    points = (
        np.tile(np.eye(3), (50, 1))
        + np.random.default_rng(2).normal(size=(150, 3)) / 10
    )
    centroids = spherical_kmeans(
        points / np.linalg.norm(points, axis=1, keepdims=True), 3
    )
    assert np.allclose(centroids, np.eye(3), atol=0.05) and np.allclose(
        np.linalg.norm(centroids, axis=1), 1
    )
