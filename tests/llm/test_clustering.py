import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillcast.llm.clustering import Bisectors, Clustering, ClusterSettings
from tillcast.llm.queries import embedding_clusters


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(point, centroids):
    """Return the (squared distance, index) of the nearest centroid by exhaustive search."""
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def plain_k_means(rows, clusters=8):
    points = [
        (vec_id, [math.floor(1024 * Fraction(x)) for x in vector])
        for vec_id, vector in rows
    ]
    centroids = [
        point
        for _, point in sorted(points, key=lambda row: digest(f"3:{row[0]}"))[:clusters]
    ]
    for _ in range(10):
        labels = [nearest(point, centroids)[1] for _, point in points]
        groups = [
            [point for (_, point), label in zip(points, labels) if label == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*group)] or prev
            for group, prev in zip(groups, centroids)
        ]
    return [
        (vec_id, *nearest(point, centroids)[::-1]) for vec_id, point in points
    ], centroids


@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=2, max_size=20),
    st.sampled_from([1, 3 * 10**8, 10**30]),
)
def test_nearest_centroid_matches_brute_force(rows, scale):
    points = [[scale * x for x in row] for row in rows]
    centroids = points[::2]
    matrix = np.array(points, np.int64 if scale < 10**9 else object)
    labels, distances = Bisectors(np.array(centroids, object)).nearest(matrix)
    assert list(zip(distances.tolist(), labels.tolist())) == [
        nearest(point, centroids) for point in points
    ]


def test_embedding_clusters_match_reference_k_means(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    assignments, centroids = plain_k_means(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())
    )
    inertias = [
        sum(distance for _, label, distance in assignments if label == i)
        for i in range(8)
    ]
    expected = [
        (
            vec_id,
            label,
            distance,
            inertias[label],
            sum(inertias),
            digest(",".join(map(str, centroids[label]))),
        )
        for vec_id, label, distance in assignments
    ]
    assert sorted(
        map(tuple, embedding_clusters(spark, corpus_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("largest", [3.0, 2e6, 1.7e308])
def test_excludes_invalid_vectors_and_keeps_large_values_exact(frame, largest):
    valid = [
        (1, [0.0, -1e-9]),
        (2, [0.0, -1e-9]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [0.5, 0.5]),
        (5, [-2.0, 7.0]),
    ]
    valid += [(6, [largest, -largest]), (7, [largest / 3, 0.0]), (8, [-largest, 0.25])]
    invalid = [
        (10, None),
        (11, []),
        (12, [1.0]),
        (13, [1.0, None]),
        (14, [math.nan, 1.0]),
        (15, [1.0, -math.inf]),
    ]
    df = frame(
        "vec_id bigint, embedding array<double>, cluster string",
        *((*row, "clash") for row in valid + invalid),
    )
    model = Clustering.fit(df.repartition(3), ClusterSettings(clusters=4, dimensions=2))
    assignments, centroids = plain_k_means(valid, clusters=4)
    assert model.centroids.tolist() == centroids
    expected = [
        (vec_id, label, distance if distance < 2**63 else None)
        for vec_id, label, distance in assignments
    ]
    assert (
        sorted(map(tuple, model.assign().collect()))
        == sorted(map(tuple, model.assign(df).collect()))
        == expected
    )
    inertia = sum(distance for *_, distance in assignments)
    assert {row.inertia for row in model.clusters().collect()} == {
        inertia if inertia < 2**63 else None
    }


def test_centroid_count_is_capped_by_input_size_and_duplicate_centroid_stays_empty(
    frame,
):
    df = frame(
        "vec_id bigint, embedding array<float>", (1, [1.0]), (2, [1.0]), (None, [5.0])
    )
    model = Clustering.fit(df, ClusterSettings(dimensions=1))
    assert (model.centroids.tolist(), model.sizes) == (
        [[1024], [1024], [5120]],
        [2, 0, 1],
    )
    empty_model = Clustering.fit(df.limit(0), ClusterSettings(dimensions=1))
    assert (
        empty_model.assign().collect()
        == empty_model.assign(df).collect()
        == empty_model.clusters().collect()
        == []
    )
