"""Embedding deduplication: cluster, compare within clusters, keep one row per duplicate group (Abbas et al., 2023).

Identical vectors are compared only once. Each cell is split into blocks, and each pair of blocks (a *tile*) is compared
in one matrix multiplication that emits a row per linked vector rather than per pair. The members of a cell's core are
known to link to each other, so the cost stays linear even if a third of all rows form one tight group.

Because a vector belongs to several cells, it is first shuffled as a small quantised sketch. The full vector is only
shuffled to cells where the sketches cannot rule out a match: none if it has no near-duplicate, and usually one if it
does. Oversized cells are first split into parts, and tiles are formed within each part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillcast.llm.cell_parts import divide_crowded_cells
from tillcast.llm.cells import (
    CellSettings,
    fit_centroids,
    place_in_cells,
    normalise_vectors,
)
from tillcast.llm.components import connected_components, find_local_roots
from tillcast.llm.vector_sketches import VectorSketches
from tillcast.sources.workspace import materialize

MIN_COSINE = 0.9
BLOCK_ROWS = 1024
# Salting spreads the copies of one vector, and the invalid vectors, over up to this many tasks in the final join.
NUM_SALTS = 4096
VALID_VECTOR_SQL = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
            AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
DIGEST_SQL = "named_struct('high', xxhash64(embedding), 'low', xxhash64(1, embedding))"
# A partial link count for one distinct vector, and the id of a vector in the same duplicate group.
LINKS_SCHEMA = (
    "digest struct<high: bigint, low: bigint>, id bigint, links bigint, partner bigint"
)


def _group_by_tile(
    members_df: DataFrame, columns: list[str], block_rows: int
) -> GroupedData:
    """Group the members of each ``cell`` and ``part`` by tile. Core blocks come last and never pair with each other."""
    block_counts_df = members_df.groupBy("cell", "part").agg(
        F.expr(f"ceil(count_if(core != cell) / {block_rows}) AS rim_blocks"),
        F.expr(f"ceil(count_if(core = cell) / {block_rows}) AS core_blocks"),
    )
    block_sql = "IF(core = cell, rim_blocks + pmod(digest.low, core_blocks), pmod(digest.low, rim_blocks)) AS block"
    paired_block_sql = "explode(sequence(0, rim_blocks + IF(core = cell, 0, core_blocks) - 1)) AS facing"
    with_counts_df = members_df.join(
        materialize(block_counts_df.filter("rim_blocks > 0"), "part-sizes"),
        ["cell", "part"],
    )
    return (
        with_counts_df.selectExpr(
            *columns,
            "core",
            "cells",
            "cell",
            "parts",
            "part",
            block_sql,
            paired_block_sql,
        )
        .selectExpr(
            "* EXCEPT (facing)",
            "least(block, facing) AS first",
            "greatest(block, facing) AS second",
        )
        .groupBy("cell", "part", "first", "second")
    )


def _filter_first_shared_bucket(
    bucket_lists: pa.ChunkedArray,
    current_bucket: int,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs whose ``bucket_lists`` share no bucket id lower than ``current_bucket``."""
    lengths = pc.list_value_length(bucket_lists).to_numpy()
    bucket_ids = np.full((len(bucket_lists), lengths.max()), -1, np.int32)
    bucket_ids[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        bucket_lists
    ).to_numpy()
    for lower_ids in np.where(
        (bucket_ids >= 0) & (bucket_ids < current_bucket), bucket_ids, -2
    ).T:
        not_shared = (bucket_ids[right] != lower_ids[left, None]).all(axis=1)
        left, right = left[not_shared], right[not_shared]
    return left, right


def _select_tile_pairs(
    key: tuple[pa.Scalar, ...],
    tile: pa.Table,
    is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs across the tile's blocks that satisfy ``is_similar`` and belong to this tile.

    Each pair is counted exactly once: in its shared core if it has one, otherwise in the lowest shared part of its
    lowest shared cell.
    """
    (cell, part, first_block, second_block), block_ids = (
        scalar.as_py() for scalar in key
    ), tile["block"].to_numpy()
    rows = np.flatnonzero(block_ids == first_block)
    columns = np.flatnonzero(block_ids == second_block)
    match_mask = is_similar(rows, columns)
    row_idx, column_idx = np.nonzero(
        np.triu(match_mask, 1) if first_block == second_block else match_mask
    )
    left, right = rows[row_idx], columns[column_idx]

    core = tile["core"].to_numpy()
    no_shared_core = (core[left] < 0) | (core[left] != core[right])
    pairs = _filter_first_shared_bucket(
        tile["cells"], cell, left[no_shared_core], right[no_shared_core]
    )
    return _filter_first_shared_bucket(tile["parts"], part, *pairs) if part else pairs


def find_candidate_members(
    assigned_df: DataFrame,
    dimensions: int,
    settings: CellSettings,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return one row per vector for each ``cell`` and ``part`` where the sketches cannot rule out a link.

    All vectors in ``assigned_df`` must have ``dimensions`` components.
    """

    def prefilter_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        sketches = VectorSketches.read(tile["sketch"], dimensions, settings.sketch_bits)
        left, right = _select_tile_pairs(
            key, tile, lambda rows, columns: sketches.may_link(rows, columns, threshold)
        )
        candidates = tile.filter(
            np.bincount(np.r_[left, right], minlength=len(tile)) > 0
        )
        parts = candidates["parts"].cast(pa.list_(pa.int32()))
        return candidates.select(["id", "sketch", "cell", "part"]).append_column(
            "parts", parts
        )

    cell_members_df = assigned_df.selectExpr(
        "id", "digest", "sketch", "core", "cells", "explode(cells) AS cell"
    )
    members_df = divide_crowded_cells(
        cell_members_df, dimensions, threshold, settings
    ).selectExpr("*", "explode(parts) AS part")
    tiles = _group_by_tile(members_df, ["id", "sketch"], block_rows)
    matches_df = tiles.applyInArrow(
        prefilter_tile, "id bigint, sketch binary, cell int, part int, parts array<int>"
    )
    # Different vectors may share an id. Joining on id and sketch is safe because the sketch determines the parts, and
    # the final filter keeps only each vector's own cells.
    join_key = F.xxhash64("id", "sketch").alias("owner")
    buckets_df = matches_df.groupBy(join_key).agg(
        F.expr("collect_set(struct(cell, parts, part)) AS contested")
    )
    candidates_df = (
        assigned_df.select("*", join_key)
        .join(materialize(buckets_df, "contested-cells"), "owner")
        .drop("owner", "sketch")
    )
    exploded_df = materialize(candidates_df, "contested-vectors").selectExpr(
        "* EXCEPT (contested)", "inline(contested)"
    )
    return exploded_df.filter("array_contains(cells, cell)")


def _compute_tile_links(
    members_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for the links between the members of each cell, using exact cosine similarity."""

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        vectors = normalise_vectors(tile["embedding"])
        left, right = _select_tile_pairs(
            key,
            tile,
            lambda rows, columns: vectors[rows] @ vectors[columns].T >= threshold,
        )
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, np.r_[left, right], copy_counts[np.r_[right, left]])
        root_ids = tile["id"].take(find_local_roots(len(tile), left, right))
        result = pa.table(
            {
                "digest": tile["digest"],
                "id": tile["id"],
                "links": link_counts,
                "partner": root_ids,
            }
        )
        return result.filter(link_counts > 0)

    return _group_by_tile(
        members_df, ["digest", "id", "copies", "embedding"], block_rows
    ).applyInArrow(compare_tile, LINKS_SCHEMA)


def _compute_core_links(assigned_df: DataFrame) -> DataFrame:
    """Return rows in ``LINKS_SCHEMA`` column order for the links within each core, which need no comparison."""
    members_df = assigned_df.filter("core >= 0")
    cores_df = members_df.groupBy("core").agg(
        F.expr("sum(copies) AS core_copies"), F.expr("min(id) AS core_id")
    )
    # Safe to broadcast: there is at most one row per centroid.
    return members_df.join(F.broadcast(cores_df), "core").selectExpr(
        "digest", "id", "core_copies - copies", "core_id"
    )


def find_duplicate_groups(
    embeddings_df: DataFrame,
    threshold: float = MIN_COSINE,
    settings: CellSettings = CellSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate rows, returning each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors that share a cell are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts a row's links to other rows. Each connected component is identified by its lowest id, which is
    the one kept. There are no false positives; a link is missed only if its vectors share none of their nearest cells,
    which ``settings.exact`` prevents.

    Null vectors, zero vectors and vectors with a null or non-finite component have no links. Vectors of different
    dimensions are never compared. Duplicate rows link to each other and get the same result. A row with a null id has
    no links and a null ``component_id``, and is kept. Other columns are ignored, and an empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"IF({VALID_VECTOR_SQL}, {DIGEST_SQL}, NULL) AS digest",
    )
    rows_df = rows_df.withColumn("salt", F.pmod(F.hash("vec_id"), NUM_SALTS))
    rows_by_vector = rows_df.filter("digest IS NOT NULL").groupBy("digest", "embedding")
    agg_exprs = map(
        F.expr,
        ["min(vec_id) AS id", "count(*) AS copies", "collect_set(salt) AS salts"],
    )
    distinct_df = materialize(rows_by_vector.agg(*agg_exprs), "vectors")
    vectors_df = distinct_df.drop("salts")

    links_df = vectors_df.selectExpr(
        "digest", "id", "copies - 1 AS links", "id AS partner"
    )
    for dimensions, num_vectors in (
        vectors_df.groupBy(F.size("embedding")).count().collect()
    ):
        same_dim_df = vectors_df.filter(F.size("embedding") == dimensions)
        centroids = fit_centroids(
            same_dim_df, num_vectors, dimensions, threshold, settings
        )
        assigned_df = materialize(
            place_in_cells(same_dim_df, centroids, threshold, settings),
            "placed-vectors",
        )
        members_df = find_candidate_members(
            assigned_df, dimensions, settings, threshold, block_rows
        )
        links_df = links_df.union(_compute_core_links(assigned_df)).union(
            _compute_tile_links(members_df, threshold, block_rows)
        )
    links_df = materialize(links_df, "findings")

    roots_df = connected_components(
        links_df.filter("id != partner").select("id", "partner")
    )
    groups_df = (
        links_df.groupBy("digest")
        .agg(F.sum("links").alias("links"))
        .join(distinct_df.select("digest", "id", "salts"), "digest")
        .join(roots_df, F.expr("id = node"), "left")
        .selectExpr(
            "digest", "explode(salts) AS salt", "links", "coalesce(root, id) AS root"
        )
    )
    return (
        rows_df.join(groups_df, ["digest", "salt"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
