"""Exact k-means on quantised embeddings, using pairwise bisector tests instead of computing k distances.

Centroid ``b`` is closer to ``x`` than centroid ``a`` if and only if ``2 (b - a) · x > |b|² - |a|²``. Both sides are
integers, so the result is deterministic across machines and partitionings. Each iteration is a single scan in which
every task reduces its vectors to k partial sums; only those sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.literals import build_keyed_schema, create_small_df
from tillcast.sources.workspace import materialize

LONG_LIMIT = 1 << 63
# Partial sums are shuffled as digits of this many bits, so Spark can sum two billion tasks' output without overflow.
DIGIT_BITS = 32
# Bounds memory use, since every task holds a normal vector for each pair of centroids.
MAX_NORMAL_VALUES = 1 << 24


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for k-means. Each of the ``dimensions`` components is quantised to ``floor(x * 2 ** fraction_bits)``."""

    clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    fraction_bits: int = 10
    seed: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions) < 1
            or min(self.rounds, self.fraction_bits) < 0
        ):
            raise ValueError(
                "clusters and dimensions must be positive, rounds and fraction_bits not negative"
            )
        if self.clusters**2 * self.dimensions > MAX_NORMAL_VALUES:
            raise ValueError(
                f"clusters² × dimensions must be at most {MAX_NORMAL_VALUES}"
            )


def _max_int64_safe_component(dimensions: int) -> int:
    """Return the largest component magnitude for which every bisector test and distance fits in int64."""
    return math.isqrt(LONG_LIMIT // (8 * dimensions))


def quantise_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, settings: ClusterSettings
) -> np.ndarray:
    """Quantise each embedding to a row of integers: int64 where safe, otherwise arbitrary-precision Python ints."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, settings.dimensions)
    )
    scale = 1 << settings.fraction_bits
    if (
        np.abs(values).max(initial=0)
        < _max_int64_safe_component(settings.dimensions) / scale
    ):
        return np.floor(values * scale).astype(np.int64)
    ratios = map(float.as_integer_ratio, values.ravel().tolist())
    return np.array(
        [numerator * scale // denominator for numerator, denominator in ratios], object
    ).reshape(values.shape)


class Bisectors:
    """The bisecting hyperplane of each pair of centroids, stored as an integer normal and threshold."""

    def __init__(self, centroids: np.ndarray) -> None:
        fits_int64 = np.abs(centroids).max(initial=0) <= _max_int64_safe_component(
            centroids.shape[1]
        )
        self.centroids = centroids.astype(np.int64 if fits_int64 else object)
        squared_norms = (self.centroids**2).sum(axis=1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squared_norms[None] - squared_norms[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lower index."""
        assignments = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            projections = np.einsum(
                "ij,ij->i", points, self.normals[assignments, candidate]
            )
            assignments[projections > self.thresholds[assignments, candidate]] = (
                candidate
            )
        residuals = points - self.centroids[assignments]
        return assignments, np.einsum("ij,ij->i", residuals, residuals)


def _split_digits(number: int) -> list[int]:
    """Split an integer into signed digits in base ``2 ** DIGIT_BITS``, least significant first."""
    sign = -1 if number < 0 else 1
    mask = (1 << DIGIT_BITS) - 1
    return [
        sign * (abs(number) >> shift & mask)
        for shift in range(0, number.bit_length(), DIGIT_BITS)
    ]


def _compute_cluster_totals(
    vectors_df: DataFrame, centroids: np.ndarray, settings: ClusterSettings
) -> np.ndarray:
    """Return one row of exact totals per cluster: the component sums, vector count and sum of squared distances."""
    shape = (len(centroids), settings.dimensions + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        sums = np.zeros(shape, object)
        for batch in batches:
            points = quantise_embeddings(batch["embedding"], settings)
            assignments, distances = bisectors.nearest(points)
            for cluster in np.unique(assignments):
                members = np.flatnonzero(assignments == cluster)
                batch_totals = [
                    *points[members].sum(axis=0).tolist(),
                    len(members),
                    sum(distances[members].tolist()),
                ]
                sums[cluster] += np.array(batch_totals, object)
        digits = pa.array(list(map(_split_digits, sums.flat)), pa.list_(pa.int64()))
        yield pa.record_batch({"place": np.arange(sums.size), "digits": digits})

    partial_sums_df = vectors_df.select("embedding").mapInArrow(
        sum_partition, "place bigint, digits array<bigint>"
    )
    digit_sums_df = (
        partial_sums_df.selectExpr("place", "posexplode(digits) AS (power, digit)")
        .groupBy("place", "power")
        .sum("digit")
    )
    totals = np.zeros(shape, object)
    for flat_index, power, digit_sum in digit_sums_df.collect():
        totals.flat[flat_index] += digit_sum << power * DIGIT_BITS
    return totals


def _to_long_or_none(number: int) -> int | None:
    return number if number < LONG_LIMIT else None


def filter_valid_vectors(embeddings_df: DataFrame, dimensions: int) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with exactly ``dimensions`` components, all non-null and finite."""
    all_finite_sql = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return embeddings_df.select("vec_id", "embedding").filter(
        f"size(embedding) = {dimensions} AND {all_finite_sql}"
    )


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: the valid ``vectors``, the integer ``centroids``, and each cluster's size and inertia."""

    settings: ClusterSettings
    vectors: DataFrame
    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]

    @classmethod
    def fit(
        cls, embeddings_df: DataFrame, settings: ClusterSettings = ClusterSettings()
    ) -> Clustering:
        """Run Lloyd's algorithm on all valid vectors, seeding the centroids from those with the lowest id hashes.

        Each iteration moves a centroid to the floor of its cluster's mean; an empty cluster keeps its centroid. Fitting
        stops early on convergence. Vectors that are null, have the wrong dimension or contain a null or non-finite
        component are excluded. Duplicate rows are each counted, and rows with a null id are chosen last as seeds. With
        fewer vectors than ``settings.clusters`` there are fewer centroids, and an empty input has none.
        """
        vectors_df = materialize(
            filter_valid_vectors(embeddings_df, settings.dimensions), "vectors"
        )
        id_hash = F.sha2(
            F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
        )
        seed_rows = vectors_df.orderBy(id_hash.asc_nulls_last(), "embedding").take(
            settings.clusters
        )
        seed_embeddings = pa.array(
            [row.embedding for row in seed_rows], pa.list_(pa.float64())
        )
        centroids = quantise_embeddings(seed_embeddings, settings).astype(object)
        totals = _compute_cluster_totals(vectors_df, centroids, settings)
        for _ in range(settings.rounds):
            sums, sizes = totals[:, :-2], totals[:, -2:-1]
            new_centroids = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
            totals = _compute_cluster_totals(vectors_df, new_centroids, settings)
        return cls(
            settings,
            vectors_df,
            centroids,
            totals[:, -2].tolist(),
            totals[:, -1].tolist(),
        )

    def assign(self, embeddings_df: DataFrame | None = None) -> DataFrame:
        """Return ``vec_id``, nearest ``cluster`` and squared ``distance`` for each valid vector.

        Uses the training vectors unless ``embeddings_df`` is given. Ties go to the lower cluster index. A distance that
        overflows int64 is null, though the cluster is still exact. Other columns are ignored, and the result is empty
        if there are no centroids.
        """
        centroids = self.centroids
        settings = self.settings
        vectors_df = (
            self.vectors
            if embeddings_df is None
            else filter_valid_vectors(embeddings_df, settings.dimensions)
        )

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bisectors = Bisectors(centroids)
            for batch in batches:
                assignments, distances = bisectors.nearest(
                    quantise_embeddings(batch["embedding"], settings)
                )
                int64_distances = pa.array(
                    list(map(_to_long_or_none, distances.tolist())), pa.int64()
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "cluster": assignments,
                        "distance": int64_distances,
                    }
                )

        input_df = vectors_df if len(centroids) else vectors_df.limit(0)
        return input_df.mapInArrow(
            assign_partition,
            build_keyed_schema(vectors_df, ["vec_id"], "cluster int, distance bigint"),
        )

    def clusters(self) -> DataFrame:
        """Return one row per ``cluster`` with its ``size``, ``cluster_inertia``, total ``inertia`` and ``centroid``.

        An inertia that overflows int64 is null. Centroid components are decimal strings, as they can be of any size.
        """
        total_inertia = _to_long_or_none(sum(self.inertias))
        records = [
            {
                "cluster": cluster_id,
                "size": size,
                "cluster_inertia": _to_long_or_none(inertia),
                "inertia": total_inertia,
            }
            | {"centroid": list(map(str, centroid))}
            for cluster_id, (centroid, size, inertia) in enumerate(
                zip(self.centroids, self.sizes, self.inertias)
            )
        ]
        schema = "cluster int, size bigint, cluster_inertia bigint, inertia bigint, centroid array<string>"
        return create_small_df(self.vectors.sparkSession, records, schema)
