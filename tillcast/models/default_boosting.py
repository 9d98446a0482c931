"""Gradient boosting for any number of segments, with a full-weight first tree and zero-patience early stopping.

Produces the same trees as :func:`tillcast.models.boosting.build_early_stopping_gbt`, which needs seven jobs per tree
and segment. Here rows are binned into blocks of a few bytes per row, and no task loads more than ``MAX_TASK_ROWS`` at
once. Larger segments are distributed across the cluster and share one pass per tree level, which returns only
histograms. A smaller segment is trained in a single task, so it needs no distributed aggregation.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from itertools import batched, groupby
from operator import add, itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models import split_points as points
from tillcast.models import tree_growth
from tillcast.models.fit_queue import run_fits_concurrently
from tillcast.models.learners import (
    MAX_TASK_ROWS,
    TrainingMatrix,
    commit_failure,
    count_training_tasks,
)
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.models.split_points import (
    FeatureBins,
    sample_fraction,
    sample_row_indices,
    find_split_points,
)
from tillcast.models.tree_growth import RowBlock, Booster
from tillcast.models.trees import Tree, make_split_node
from tillcast.operators.filters import filter_by_keys
from tillcast.settings import BoostingSettings
from tillcast.sources.literals import build_keyed_schema, create_small_df
from tillcast.sources.workspace import IterationCheckpointer

logger = logging.getLogger(__name__)

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(points)
cloudpickle.register_pickle_by_value(tree_growth)

# Maximum number of large segments trained together, which bounds the data sent and collected in each pass.
COHORT_SEGMENTS = 32
# Binned rows are stored and shuffled in chunks, several of which form a block.
ROWS_PER_CHUNK = 10_000
CHUNKS_PER_BLOCK = 16
CHUNK_SCHEMA = (
    "segment bigint, draw bigint, held_back binary, codes binary, labels binary"
)
# Approximate maximum number of rows that one task streams through in a pass.
ROWS_PER_PASS_TASK = 8_000_000
# Recompute predictions from the stored chunks after this many trees, to keep the RDD lineage short.
LINEAGE_TREES = 25
NON_FINITE_ERROR = "an input or a label is infinite or not a number"


def _parse_settings(segment: Mapping) -> SimpleNamespace:
    return SimpleNamespace(**asdict(BoostingSettings.from_json(segment["boosting"])))


def _get_sampler_states(spark: SparkSession, segment: Mapping) -> list[int]:
    """Return the seeded RNG state that Spark uses to sample each partition of :meth:`TrainingMatrix.segment_rows`."""
    random = spark._jvm.org.apache.spark.util.random
    seed_rng = spark._jvm.java.util.Random(
        random.XORShiftRandom(_parse_settings(segment).seed).nextInt()
    )
    hash_seed = getattr(getattr(random, "XORShiftRandom$"), "MODULE$").hashSeed
    return [
        hash_seed(seed_rng.nextLong()) % 2**64
        for _ in range(count_training_tasks(segment["training_rows"]))
    ]


def _flatten_tree(nested: list | float) -> Tree:
    tree = []

    def add_subtree(node: list | float) -> int:
        index = len(tree)
        if isinstance(node, list):
            tree.append(make_split_node(*node[:2]))
            tree[index] |= {"left": add_subtree(node[2]), "right": add_subtree(node[3])}
        else:
            tree.append({"value": node})
        return index

    add_subtree(nested)
    return tree


def _commit(
    regressors: SegmentRegressorStore, segment: Mapping, trees: Sequence, kept: int
) -> None:
    """Commit a booster's trees, or record a training error if there are none."""
    if flat_trees := list(map(_flatten_tree, trees)):
        depth = _parse_settings(segment).max_depth
        regressors.commit(
            segment,
            forest=flat_trees[:kept],
            discarded=flat_trees[kept:],
            trees=kept,
            depth=depth,
        )
    else:
        logger.warning("could not train %s: %s", segment, NON_FINITE_ERROR)
        regressors.commit(segment, error=NON_FINITE_ERROR)


def _fit_small_segment(
    rows: DataFrame, segment: Mapping, regressors: SegmentRegressorStore
) -> None:
    """Train and commit a segment of at most ``MAX_TASK_ROWS`` rows in a single job."""
    settings = _parse_settings(segment)
    states = _get_sampler_states(rows.sparkSession, segment)

    def bin_rows(table: pa.Table) -> tuple[FeatureBins | None, list[RowBlock]]:
        features = pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1)
        labels, is_validation, row_hashes, part_ids = (
            column.to_numpy() for column in table.columns[1:]
        )
        if not (np.isfinite(features).all() and np.isfinite(labels).all()):
            return None, []
        order = np.lexsort((row_hashes, is_validation))
        n_train = int(np.sum(~is_validation))
        parts = [order[part_ids[order] == part_id] for part_id in range(len(states))]
        sizes = [int(np.sum(~is_validation[idx])) for idx in parts]
        fraction = sample_fraction(n_train, settings.max_bins)
        sample = [
            idx[sample_row_indices(size, fraction, state)]
            for idx, size, state in zip(parts, sizes, states)
        ]
        bins = FeatureBins(
            [
                find_split_points(values, n_train, settings.max_bins)
                for values in features[np.concatenate(sample)].T
            ]
        )
        codes = bins.codes(features)
        return bins, [
            RowBlock(*RowBlock.unboosted(size, codes[:, idx], labels[idx]))
            for idx, size in zip(parts, sizes)
        ]

    def train_booster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, blocks = bin_rows(pa.Table.from_batches(batches))
        booster = Booster(bins, settings)
        while blocks and booster.goes_on(
            sum(block.squared_errors() for block in blocks)
        ):
            while booster.counted:
                booster.split(
                    sum(
                        block.descend(booster.tests).histograms(booster.counted)
                        for block in blocks
                    ),
                    blocks,
                )
            tree = booster.finish()
            blocks = [RowBlock(*block.after(*tree)) for block in blocks]
        yield pa.record_batch(
            {"trees": [json.dumps(booster.trees)], "kept": [booster.kept]}
        )

    part_expr = f"pmod(hash(draw), {len(states)}) AS part"
    input_df = rows.selectExpr(
        "features", "double(label) AS label", "held_back", "draw", part_expr
    )
    try:
        [(trees, kept)] = (
            input_df.coalesce(1)
            .mapInArrow(train_booster, "trees string, kept bigint")
            .collect()
        )
    except (PySparkException, Py4JJavaError) as error:
        commit_failure(regressors, segment, error)
    else:
        _commit(regressors, segment, json.loads(trees), kept)


def _load_cohort_rows(matrix: TrainingMatrix, cohort: Sequence[Mapping]) -> DataFrame:
    """Load the cohort's rows with ``segment`` (index in the cohort) and ``part`` (partition within the segment)."""
    rows = matrix.folders_of(cohort)
    records = [
        {**seg, "segment": seg_id, "parts": count_training_tasks(seg["training_rows"])}
        for seg_id, seg in enumerate(cohort)
    ]
    lookup_df = create_small_df(
        rows.sparkSession,
        records,
        build_keyed_schema(rows, matrix.keys, "segment bigint, parts int"),
    )
    columns = [
        "segment",
        "features",
        "double(label) AS label",
        "held_back",
        "draw",
        "pmod(hash(draw), parts) AS part",
    ]
    return rows.join(F.broadcast(lookup_df), matrix.keys).selectExpr(*columns)


def _compute_cohort_split_points(
    rows: DataFrame, cohort: Sequence[Mapping]
) -> dict[int, list[list[float]]]:
    """Compute each segment's split points. Sampling uses only the row hashes, so only sampled features are shuffled."""
    train_df = rows.filter("NOT held_back")
    max_bins = [_parse_settings(segment).max_bins for segment in cohort]
    states = [_get_sampler_states(rows.sparkSession, segment) for segment in cohort]
    sizes = dict(train_df.groupBy("segment").count().collect())

    def sample_partition(
        key: tuple[pa.Scalar, pa.Scalar], row_hashes: pa.Table
    ) -> pa.Table:
        seg_id, part_id = key[0].as_py(), key[1].as_py()
        indices = sample_row_indices(
            len(row_hashes),
            sample_fraction(sizes[seg_id], max_bins[seg_id]),
            states[seg_id][part_id],
        )
        return row_hashes.sort_by("draw").take(indices)

    def find_segment_splits(key: tuple[pa.Scalar], sample: pa.Table) -> pa.Table:
        seg_id = key[0].as_py()
        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1).T
        )
        splits = [
            find_split_points(values, sizes[seg_id], max_bins[seg_id])
            for values in features
        ]
        return pa.table(
            {
                "segment": key,
                "points": pa.array([splits], pa.list_(pa.list_(pa.float64()))),
            }
        )

    hashes_df = train_df.select("segment", "part", "draw")
    join_key = F.xxhash64("segment", "draw").alias("mark")
    sampled_keys_df = (
        hashes_df.groupBy("segment", "part")
        .applyInArrow(sample_partition, hashes_df.schema)
        .select(join_key)
    )
    sample_df = train_df.select("segment", "features", join_key).join(
        F.broadcast(sampled_keys_df), "mark", "left_semi"
    )
    splits_df = sample_df.groupBy("segment").applyInArrow(
        find_segment_splits, "segment bigint, points array<array<double>>"
    )
    return dict(splits_df.collect())


def _build_binned_chunks(
    rows: DataFrame, cohort_splits: Mapping[int, list]
) -> DataFrame:
    """Bin rows into chunks without a shuffle. A chunk containing a non-finite value has empty ``codes``."""
    splits_bc = rows.sparkSession.sparkContext.broadcast(cohort_splits)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = {}
        for batch in (
            source[row : row + ROWS_PER_CHUNK]
            for source in batches
            for row in range(0, len(source), ROWS_PER_CHUNK)
        ):
            for seg_id in batch["segment"].unique().to_pylist():
                seg_rows, bins[seg_id] = batch.filter(
                    pc.equal(batch["segment"], seg_id)
                ), bins.get(seg_id) or FeatureBins(splits_bc.value[seg_id])
                features = (
                    seg_rows["features"]
                    .flatten()
                    .to_numpy(False)
                    .reshape(len(seg_rows), -1)
                )
                is_validation = seg_rows["held_back"].to_numpy(False)
                labels = seg_rows["label"].to_numpy(False)
                all_finite = np.isfinite(features).all() and np.isfinite(labels).all()
                codes = bins[seg_id].codes(features).T.tobytes() if all_finite else b""
                chunk = dict(
                    held_back=is_validation.tobytes(),
                    codes=codes,
                    labels=labels.tobytes(),
                )
                yield pa.RecordBatch.from_pylist(
                    [{"segment": seg_id, "draw": seg_rows["draw"][0].as_py()} | chunk]
                )

    return rows.drop("part").mapInArrow(encode_chunks, CHUNK_SCHEMA)


def _build_blocks(chunks_df: DataFrame, rows: int) -> RDD:
    """Build (segment index, block fields) pairs, range-partitioned so that each segment spans adjacent partitions."""

    def merge_chunks(partition: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
        for seg_id, seg_chunks in groupby(partition, itemgetter(0)):
            for block_chunks in batched(seg_chunks, CHUNKS_PER_BLOCK):
                is_validation, codes, labels = map(
                    b"".join, list(zip(*block_chunks))[2:]
                )
                order = np.argsort(np.frombuffer(is_validation, bool), kind="stable")
                columnar_codes = (
                    np.frombuffer(codes, np.uint16).reshape(len(order), -1)[order].T
                )
                yield seg_id, RowBlock.unboosted(
                    is_validation.count(0), columnar_codes, np.frombuffer(labels)[order]
                )

    cores = chunks_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = chunks_df.repartitionByRange(
        cores * math.ceil(rows / cores / ROWS_PER_PASS_TASK), "segment", "draw"
    )
    return partitioned_df.sortWithinPartitions("segment", "draw").rdd.mapPartitions(
        merge_chunks
    )


def _apply_trees(blocks: RDD, trees: Mapping[int, list[tuple]]) -> RDD:
    """Filter blocks to the segments in ``trees``, add those trees to the predictions, and persist for later passes."""

    def update_predictions(
        partition: Iterator[tuple[int, tuple]],
    ) -> Iterator[tuple[int, tuple]]:
        for seg_id, fields in partition:
            if seg_id in trees:
                for tree in trees[seg_id]:
                    fields = RowBlock(*fields).after(*tree)
                yield seg_id, fields

    # A serialized cache is compressed, which saves little on this data and forces every pass to decompress it.
    return blocks.mapPartitions(update_predictions).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _aggregate_histograms(
    blocks: RDD, boosters: Mapping[int, Booster]
) -> dict[tuple[int, str], np.ndarray]:
    """Sum each segment's ``histograms`` for the requested nodes, and its squared ``errors`` when at a tree's root."""
    pass_specs = {
        seg_id: (booster.tests, booster.counted) for seg_id, booster in boosters.items()
    }

    def aggregate_partition(partition: Iterator[tuple[int, tuple]]) -> Iterable[tuple]:
        sums = {}
        for seg_id, fields in partition:
            if seg_id in pass_specs:
                (splits, nodes), block = pass_specs[seg_id], RowBlock(*fields)
                sums[seg_id, "histograms"] = sums.get(
                    (seg_id, "histograms"), 0
                ) + block.descend(splits).histograms(nodes)
                if not splits:
                    sums[seg_id, "errors"] = (
                        sums.get((seg_id, "errors"), 0) + block.squared_errors()
                    )
        return sums.items()

    partial_sums = blocks.mapPartitions(aggregate_partition)
    totals = {}
    if blocks.getNumPartitions() > COHORT_SEGMENTS:
        # With many partitions, reduce on the executors so the collected result does not grow with data or cluster size.
        partial_sums = partial_sums.reduceByKey(add, len(pass_specs), itemgetter(0))
    for key, partial_sum in partial_sums.collect():
        totals[key] = totals.get(key, 0) + partial_sum
    return totals


def _boost_in_passes(
    start: RDD, boosters: dict[int, Booster]
) -> Iterator[tuple[int, Booster]]:
    """Grow one tree per segment in each round, and yield each booster as soon as it stops."""
    fitted_trees = {seg_id: [] for seg_id in boosters}
    cached = [_apply_trees(start, {seg_id: [] for seg_id in boosters})]
    try:
        while True:
            stats = _aggregate_histograms(cached[-1], boosters)
            while len(cached) > 1:
                cached.pop(0).unpersist()
            for seg_id in [
                seg_id
                for seg_id, booster in boosters.items()
                if not booster.goes_on(stats[seg_id, "errors"])
            ]:
                yield seg_id, boosters.pop(seg_id)
            if not (growing := boosters):
                return
            while growing:
                for seg_id, booster in growing.items():
                    booster.split(stats[seg_id, "histograms"])
                if growing := {
                    seg_id: booster
                    for seg_id, booster in growing.items()
                    if booster.counted
                }:
                    stats = _aggregate_histograms(cached[-1], growing)
            for seg_id, booster in boosters.items():
                fitted_trees[seg_id].append(booster.finish())
            if max(map(len, fitted_trees.values())) % LINEAGE_TREES:
                cached.append(
                    _apply_trees(
                        cached[-1],
                        {seg_id: fitted_trees[seg_id][-1:] for seg_id in boosters},
                    )
                )
            else:
                cached.append(
                    _apply_trees(
                        start,
                        {seg_id: list(fitted_trees[seg_id]) for seg_id in boosters},
                    )
                )
    finally:
        for blocks in cached:
            blocks.unpersist()


def _fit_large_segments(
    matrix: TrainingMatrix, cohort: Sequence[Mapping], regressors: SegmentRegressorStore
) -> None:
    """Train and commit segments of any size. Chunks are checkpointed to shared storage to survive executor loss."""
    rows = _load_cohort_rows(matrix, cohort)
    cohort_splits = _compute_cohort_split_points(rows, cohort)
    with IterationCheckpointer(regressors.spark, "boosting-pieces") as checkpointer:
        chunks_df = checkpointer.store(_build_binned_chunks(rows, cohort_splits))
        for (seg_id,) in (
            chunks_df.filter("length(codes) = 0").select("segment").distinct().collect()
        ):
            _commit(regressors, cohort[seg_id], [], 0)
            del cohort_splits[seg_id]
        if boosters := {
            seg_id: Booster(FeatureBins(splits), _parse_settings(cohort[seg_id]))
            for seg_id, splits in cohort_splits.items()
        }:
            total_rows = sum(cohort[seg_id]["training_rows"] for seg_id in boosters)
            initial_blocks = _build_blocks(
                chunks_df.filter(F.col("segment").isin(*boosters)), total_rows
            )
            for seg_id, booster in _boost_in_passes(initial_blocks, boosters):
                _commit(regressors, cohort[seg_id], booster.trees, booster.kept)


def boost_segments(
    matrix: TrainingMatrix,
    segments: Iterable[Mapping],
    regressors: SegmentRegressorStore,
    task_rows: int = MAX_TASK_ROWS,
) -> None:
    """Train the ``segments`` (keys, ``training_rows``, ``boosting``) and commit each as soon as it finishes.

    The tree that triggered early stopping is stored as ``discarded``. A segment that cannot be trained is committed as
    an error and does not affect the others.
    """
    large_segments = []

    def iter_small_fits() -> Iterator[tuple[int, partial]]:
        for segment in segments:
            if segment["training_rows"] > task_rows:
                large_segments.append(segment)
            else:
                rows = filter_by_keys(
                    matrix.folders_of([segment]), segment, matrix.keys
                )
                yield 1, partial(_fit_small_segment, rows, segment, regressors)

    run_fits_concurrently(regressors.spark, iter_small_fits())
    for cohort in batched(large_segments, COHORT_SEGMENTS):
        _fit_large_segments(matrix, cohort, regressors)
