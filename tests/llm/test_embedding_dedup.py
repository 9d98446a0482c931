import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.graphs import brute_force_roots
from tests.spark_tools import override_conf
from tillcast.llm import queries
from tillcast.llm.cells import CellSettings, place_in_cells
from tillcast.llm.embedding_dedup import find_candidate_members, find_duplicate_groups
from tillcast.llm.vector_sketches import VectorSketches, quantize_vectors

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def perturb_vectors(vectors, cosines, rng):
    """Rotate each unit vector in a random direction so that it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def get_actual_and_expected(frame, vectors, **options):
    rows = sorted(
        find_duplicate_groups(
            frame(VECTORS_SCHEMA, *enumerate(vectors.tolist())), **options
        ).collect()
    )
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return rows, adjacency


@pytest.mark.parametrize("pairs, length", [(3000, 64), (1000, 768)])
def test_high_recall_near_threshold_without_false_positives(frame, pairs, length):
    rng = np.random.default_rng(0)
    originals = unit(rng.normal(size=(pairs, length)))
    vectors = np.vstack(
        [originals, perturb_vectors(originals, rng.uniform(0.89, 0.91, pairs), rng)]
    )
    rows, adjacency = get_actual_and_expected(frame, vectors)
    degrees = np.array([row.n_links for row in rows])
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() / adjacency.sum() >= 0.98


@pytest.mark.parametrize("bits", [1, 4, 5, 8])
@pytest.mark.parametrize("length", [2, 7, 768])
def test_sketches_have_no_false_negatives_at_threshold(bits, length):
    rng = np.random.default_rng(length)
    originals = unit(
        np.vstack([rng.standard_cauchy(size=(198, length)), np.eye(2, length)])
    )
    for threshold in (0.01, 0.9, 1.0):
        vectors = np.vstack(
            [originals, perturb_vectors(originals, np.full(200, threshold), rng)]
        )
        sketches = VectorSketches.read(quantize_vectors(vectors, bits), length, bits)
        for i in range(200):
            assert sketches.may_link(
                np.array([i]), np.array([i + 200]), threshold
            ).all()


def test_full_vectors_are_shuffled_only_for_near_duplicates_and_to_one_cell_each(frame):
    rng = np.random.default_rng(3)
    originals, centroids = (unit(rng.normal(size=(count, 64))) for count in (1000, 50))
    vectors = np.vstack(
        [originals, perturb_vectors(originals[:100], np.full(100, 0.97), rng)]
    )
    df = frame(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    keyed_df = df.selectExpr(
        "vec_id AS id", "struct(vec_id AS low) AS digest", "embedding"
    )
    members = find_candidate_members(
        place_in_cells(keyed_df, centroids, 0.9, CellSettings()),
        64,
        CellSettings(),
        0.9,
        100,
    )
    assert sorted(row.id for row in members.select("id").collect()) == [
        *range(100),
        *range(1000, 1100),
    ]


def test_distinct_vectors_with_same_id_have_separate_link_counts(frame):
    vectors = np.random.default_rng(4).normal(size=(300, 6))
    df = frame(
        VECTORS_SCHEMA, *((i % 7, vector) for i, vector in enumerate(vectors.tolist()))
    )
    actual = find_duplicate_groups(
        df, settings=CellSettings(exact=True, sketch_bits=2)
    ).collect()
    degrees = (unit(vectors) @ unit(vectors).T >= 0.9).sum(axis=1) - 1
    assert sorted(row[:2] for row in actual) == sorted(
        (i % 7, degree) for i, degree in enumerate(degrees)
    )


def test_exact_mode_finds_all_links_with_single_probe(frame):
    vectors = np.random.default_rng(2).normal(size=(1500, 8))
    rows, adjacency = get_actual_and_expected(
        frame, vectors, settings=CellSettings(probes=1, exact=True)
    )
    roots = brute_force_roots(np.argwhere(adjacency).tolist())
    assert [row[1:3] for row in rows] == [
        (degree, roots.get(i, i)) for i, degree in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("pairs, length", [(2000, 64), (600, 768)])
def test_high_recall_with_capped_centroids_and_split_cells(frame, pairs, length):
    rng = np.random.default_rng(5)
    originals = unit(rng.normal(size=(pairs, length)))
    vectors = np.vstack(
        [originals, perturb_vectors(originals, rng.uniform(0.89, 0.91, pairs), rng)]
    )
    settings = CellSettings(max_centroid_values=2 * length, max_cell_rows=100)
    rows, adjacency = get_actual_and_expected(frame, vectors, settings=settings)
    degrees = np.array([row.n_links for row in rows])
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() / adjacency.sum() >= 0.98


def test_exact_mode_counts_each_link_once_with_split_cells_skew_and_duplicate_ids(
    frame,
):
    rng = np.random.default_rng(6)
    originals = unit(rng.normal(size=(900, 8)))
    vectors = np.vstack(
        [
            originals,
            perturb_vectors(originals[[0] * 450], rng.uniform(0.95, 1.0, 450), rng),
        ]
    )
    df = frame(
        VECTORS_SCHEMA,
        *((i % 500, vector) for i, vector in enumerate(vectors.tolist())),
    )
    settings = CellSettings(
        max_centroid_values=32,
        max_cell_rows=100,
        part_probes=1,
        exact=True,
        sketch_bits=2,
    )
    actual = find_duplicate_groups(df, settings=settings, block_rows=200).collect()
    degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert sorted(row[:2] for row in actual) == sorted(
        (i % 500, degree) for i, degree in enumerate(degrees)
    )


def test_similarity_threshold_is_inclusive(frame):
    df = frame(
        VECTORS_SCHEMA,
        (0, [1.0, 0.0, 0.0, 0.0]),
        (1, [1.0, 1.0, 1.0, 1.0]),
        (2, [1.0, -1.0, -1.0, -1.000001]),
    )
    assert [
        row.n_links
        for row in sorted(find_duplicate_groups(df, threshold=0.5).collect())
    ] == [1, 1, 0]


def test_skewed_group_spanning_many_tiles_matches_brute_force(frame):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(600, 64)))
    near_dups = perturb_vectors(originals[[0] * 400], rng.uniform(0.92, 1.0, 400), rng)
    vectors = np.vstack(
        [
            originals,
            near_dups * rng.uniform(0.1, 9, (400, 1)),
            near_dups[[5] * 100],
            originals[[9] * 50],
        ]
    )
    rows, adjacency = get_actual_and_expected(
        frame, rng.permutation(vectors), block_rows=50
    )
    roots = brute_force_roots(np.argwhere(adjacency).tolist())
    expected = [
        (i, degree, roots.get(i, i), roots.get(i, i) == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]
    assert list(map(tuple, rows)) == expected


def test_duplicate_and_null_vectors_do_not_skew_partitions(spark):
    df = spark.range(8000).selectExpr(
        "id AS vec_id", "IF(id < 4000, array(1D, 2D), NULL) AS embedding"
    )
    with override_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_counts = (
            find_duplicate_groups(df)
            .groupBy("n_links", F.spark_partition_id())
            .count()
            .collect()
        )
    assert {row.n_links for row in partition_counts} == {0, 3999}
    assert sum(row["count"] for row in partition_counts) == 8000
    assert max(row["count"] for row in partition_counts) < 1000


def test_handles_edge_case_vectors(frame):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    chain = [(20, [1e300, 0.0]), (21, [1.0, 0.4]), (22, [1e-300, 0.9e-300])]
    rows = [
        *enumerate(invalid),
        *chain,
        *[(30, [1.0, 0.0, 0.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    assert list(
        map(
            tuple,
            find_duplicate_groups(frame(VECTORS_SCHEMA, *rows))
            .orderBy("vec_id")
            .collect(),
        )
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        *[(20, 1, 20, True), (21, 2, 20, False), (22, 1, 20, False)],
        *[(30, 1, 30, True)] * 2,
    ]
    assert find_duplicate_groups(frame(VECTORS_SCHEMA)).isEmpty()


def test_embedding_duplicates_match_brute_force(spark, corpus_dir):
    input_rows = sorted(
        spark.read.parquet(f"{corpus_dir}/embeddings.parquet").collect()
    )
    vectors = unit(np.array([row.embedding for row in input_rows]))
    expected = zip(
        (row.vec_id for row in input_rows), (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    )
    assert sorted(
        row[:2] for row in queries.embedding_duplicates(spark, corpus_dir).collect()
    ) == list(expected)
