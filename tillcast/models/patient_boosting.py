"""Gradient boosting with shrinkage on every tree, patience-based early stopping and truncation to the best iteration.

MLlib supports none of these: it gives its first tree full weight and stops at the first non-improving iteration.
Fitting MLlib trees one at a time instead costs ten jobs per tree and segment. Here all segments share each pass over
the data, following Panda et al. (2009): tasks compute histograms from blocks of rows, a shuffle aggregates them by
segment and feature, and only the best splits are collected. A segment with at most ``MAX_TASK_ROWS`` rows needs no
shuffle and runs all its passes in one job.

Tree growth is pipelined. Each pass starts a new tree, adds a level to every growing tree and completes the oldest, so a
tree costs one pass instead of one per level. Upper splits are therefore chosen on slightly stale residuals, while leaf
values always use the exact mean residual after all earlier trees.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models import histograms, patient_growth
from tillcast.models.encoding import LABEL_COLUMN
from tillcast.models.fit_queue import run_fits_concurrently
from tillcast.models.histograms import (
    NO_SPLIT,
    SQUARED_ERRORS_KEY,
    BinnedBlock,
    HeapTree,
    PassSpec,
    find_best_splits,
    compute_bin_edges,
    compute_histograms,
)
from tillcast.models.learners import MAX_TASK_ROWS, TrainingMatrix
from tillcast.models.patient_growth import BoostingState
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.models.trees import Tree, make_split_node
from tillcast.settings import BoostingSettings
from tillcast.sources.literals import build_keyed_schema, create_small_df
from tillcast.sources.workspace import IterationCheckpointer

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(patient_growth)

# Maximum number of segments trained together, which bounds the data sent to executors and collected in each pass.
COHORT_SEGMENTS = 128
ROWS_PER_BLOCK = 16_384
BLOCK_SCHEMA = "segment bigint, fitting bigint, bins binary, errors binary"
# Approximate size of the hash-based sample of training rows used for a segment's bin edges. Splits and leaves use all rows.
BIN_SAMPLE_ROWS = 200_000
# Residuals are fixed-point, in units of 2 ** -ERROR_BITS of the largest label, or coarser if sums could overflow.
ERROR_BITS = 36
# Passes between checkpoints of the blocks' residuals, which bounds the number of trees a pass has to apply.
CHECKPOINT_INTERVAL = 20


def _heap_to_tree(state: BoostingState, heap_tree: HeapTree) -> Tree:
    """Convert a heap tree to one with real-valued thresholds and leaves, dropping nodes that do not split."""
    tree = []

    def add_node(heap_idx: int) -> int:
        while heap_idx < len(heap_tree.cuts) and heap_tree.cuts[heap_idx] == NO_SPLIT:
            heap_idx *= 2
        node_idx = len(tree)
        if heap_idx >= len(heap_tree.cuts):
            tree.append(
                {
                    "value": state.unit
                    * int(heap_tree.values[heap_idx - len(heap_tree.cuts)])
                }
            )
        else:
            feature_idx = int(heap_tree.places[heap_idx])
            tree.append(
                make_split_node(
                    feature_idx,
                    float(state.edges[feature_idx][heap_tree.cuts[heap_idx]]),
                )
            )
            tree[node_idx] |= {
                "left": add_node(2 * heap_idx),
                "right": add_node(2 * heap_idx + 1),
            }
        return node_idx

    add_node(1)
    return tree


def _build_model_record(state: BoostingState) -> dict:
    """Build the :class:`SegmentRegressorStore` record for the model, truncated to its best iteration."""
    all_trees = [_heap_to_tree(state, heap_tree) for heap_tree in state.trees]
    best_iteration = state.best
    metadata = {
        "base": state.unit * state.base,
        "depth": state.settings.max_depth,
        "trees": best_iteration,
    }
    return metadata | {
        "forest": all_trees[:best_iteration],
        "discarded": all_trees[best_iteration:],
    }


def _load_cohort_rows(matrix: TrainingMatrix, cohort: Sequence[Mapping]) -> DataFrame:
    """Load the cohort's rows with each segment's index in the cohort (``segment``) and its ``training_rows``."""
    cohort_df = matrix.folders_of(cohort)
    schema = build_keyed_schema(
        cohort_df, matrix.keys, "segment bigint, training_rows bigint"
    )
    index_df = create_small_df(
        cohort_df.sparkSession,
        [{**segment, "segment": idx} for idx, segment in enumerate(cohort)],
        schema,
    )
    return cohort_df.join(index_df, matrix.keys).select(
        "segment", "training_rows", "features", LABEL_COLUMN, "held_back", "draw"
    )


def _init_boosting_states(
    cohort_df: DataFrame, cohort: Sequence[Mapping]
) -> dict[int, BoostingState]:
    """Initialize each segment's state with its bin edges, fixed-point unit and mean training label."""

    def compute_segment_edges(key: tuple[pa.Scalar], sample: pa.Table) -> pa.Table:
        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1).T
        )
        return pa.table(
            {
                "segment": key,
                "edges": [
                    [
                        compute_bin_edges(values, max_bins[key[0].as_py()])
                        for values in features
                    ]
                ],
            }
        )

    settings = [
        SimpleNamespace(**asdict(BoostingSettings.from_json(segment["boosting"])))
        for segment in cohort
    ]
    max_bins = [config.max_bins for config in settings]
    train_df = cohort_df.filter("NOT held_back")
    sample_df = train_df.filter(
        f"pmod(xxhash64(draw), training_rows) < {BIN_SAMPLE_ROWS}"
    ).select("segment", "features")
    edges_df = sample_df.groupBy("segment").applyInArrow(
        compute_segment_edges, "segment bigint, edges array<array<double>>"
    )
    edges = dict(edges_df.collect())
    max_abs_labels = dict(
        cohort_df.groupBy("segment").agg(F.max(F.abs(LABEL_COLUMN))).collect()
    )
    error_bits = [
        min(ERROR_BITS, 58 - segment["training_rows"].bit_length())
        for segment in cohort
    ]
    units = [
        math.ldexp(1, math.frexp(max_abs_labels[idx])[1] - bits)
        for idx, bits in enumerate(error_bits)
    ]
    quantized_label = F.rint(
        F.col(LABEL_COLUMN) / F.get(F.lit(units), F.col("segment").cast("int"))
    ).cast("long")
    label_stats = (
        train_df.groupBy("segment").agg(F.sum(quantized_label), F.count("*")).collect()
    )
    has_validation = [segment["validation_cutoff"] is not None for segment in cohort]
    return {
        idx: BoostingState(
            settings[idx],
            list(map(np.array, edges[idx])),
            error_bits[idx],
            units[idx],
            total // count,
            has_validation[idx],
        )
        for idx, total, count in label_stats
    }


def _build_blocks(
    cohort_df: DataFrame, states: Mapping[int, BoostingState], block_rows: int
) -> DataFrame:
    """Bin the rows and group them into blocks by ``draw``.

    Range partitioning keeps a segment's blocks contiguous while spreading them across tasks.
    """
    spark = cohort_df.sparkSession
    params_broadcast = spark.sparkContext.broadcast(
        {idx: (state.edges, state.unit, state.base) for idx, state in states.items()}
    )

    def pack_block(key: tuple[pa.Scalar, pa.Scalar], group: pa.Table) -> pa.Table:
        (edges, unit, base), group = params_broadcast.value[
            key[0].as_py()
        ], group.sort_by("held_back")
        features = (
            pc.list_flatten(group["features"]).to_numpy().reshape(len(group), -1).T
        )
        bins = np.array(list(map(np.searchsorted, edges, features)), np.uint8)
        residuals = (
            np.rint(group[LABEL_COLUMN].to_numpy() / unit).astype(np.int64) - base
        )
        block = BinnedBlock(
            key[0].as_py(),
            len(group) - pc.sum(group["held_back"]).as_py(),
            bins.tobytes(),
            residuals.tobytes(),
        )
        return pa.Table.from_pylist([block._asdict()])

    bucketed_df = cohort_df.withColumn(
        "block", F.expr(f"draw % ceil(training_rows / {block_rows})")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        bucketed_df.repartitionByRange(num_partitions, "segment", "block")
        .groupBy("segment", "block")
        .applyInArrow(pack_block, BLOCK_SCHEMA)
    )


def _run_split_pass(
    blocks: DataFrame, pass_specs: Mapping[int, PassSpec]
) -> dict[int, dict[int, np.ndarray]]:
    """Return the best splits of all growing nodes by segment and feature, plus the finished trees' squared errors."""
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    split_params = {
        segment: (spec.widths, spec.min_leaf_rows)
        for segment, spec in pass_specs.items()
    }

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_blocks = (
            BinnedBlock(**row) for batch in batches for row in batch.to_pylist()
        )
        for segment, segment_blocks in groupby(partition_blocks, attrgetter("segment")):
            feature_histograms = dict(
                compute_histograms(segment_blocks, pass_specs[segment])
            )
            cells = [histogram.tobytes() for histogram in feature_histograms.values()]
            yield pa.record_batch(
                {
                    "segment": [segment] * len(feature_histograms),
                    "place": list(feature_histograms),
                    "cells": cells,
                }
            )

    def select_best_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_histograms = (row for batch in batches for row in batch.to_pylist())
        results = []
        for (segment, feature_idx), group in groupby(
            partial_histograms, itemgetter("segment", "place")
        ):
            total, (bin_counts, min_leaf_rows) = (
                sum(np.frombuffer(row["cells"], np.int64) for row in group),
                split_params[segment],
            )
            cells = (
                total
                if feature_idx == SQUARED_ERRORS_KEY
                else find_best_splits(total, bin_counts[feature_idx], min_leaf_rows)
            )
            results.append(
                {
                    "segment": segment,
                    "place": feature_idx,
                    "cells": cells.astype(np.float64).tobytes(),
                }
            )
        yield from pa.Table.from_pylist(results).to_batches()

    schema = "segment bigint, place bigint, cells binary"
    # Tasks stream through their blocks, so one task per core keeps the shuffle size independent of the row count.
    histograms_df = (
        blocks.filter(F.col("segment").isin(*pass_specs))
        .coalesce(num_cores)
        .mapInArrow(compute_partial_histograms, schema)
    )
    shuffled_df = histograms_df.repartition(
        num_cores, "segment", "place"
    ).sortWithinPartitions("segment", "place")
    results_by_segment = defaultdict(dict)
    for segment, feature_idx, cells in shuffled_df.mapInArrow(
        select_best_splits, schema
    ).collect():
        results_by_segment[segment][feature_idx] = np.frombuffer(cells)
    return results_by_segment


def _update_residuals(
    blocks: DataFrame, pass_specs: Mapping[int, PassSpec]
) -> DataFrame:
    """Return the blocks of the segments in ``pass_specs``, with their finished trees applied to the residuals."""

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            BinnedBlock(**row) for batch in batches for row in batch.to_pylist()
        ):
            _, residuals = block.arrays(pass_specs[block.segment].finished)
            yield pa.RecordBatch.from_pylist(
                [block._replace(errors=residuals.tobytes())._asdict()]
            )

    return blocks.filter(F.col("segment").isin(*pass_specs)).mapInArrow(
        update_partition, BLOCK_SCHEMA
    )


def _fit_small_segment(
    blocks: DataFrame,
    state: BoostingState,
    segment: Mapping,
    regressors: SegmentRegressorStore,
) -> None:
    """Train and commit the model for a segment whose ``blocks`` fit in a single task."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state.run_through(
            [BinnedBlock(**row) for batch in batches for row in batch.to_pylist()]
        )
        trees_json = json.dumps(
            [[array.tolist() for array in tree] for tree in state.trees]
        )
        yield pa.record_batch(
            {"trees": [trees_json], "errors": [list(state.watched_errors.values())]}
        )

    [(trees_json, eval_errors)] = (
        blocks.coalesce(1)
        .mapInArrow(fit_partition, "trees string, errors array<double>")
        .collect()
    )
    state.trees = [HeapTree(*map(np.array, tree)) for tree in json.loads(trees_json)]
    state.watched_errors = dict(enumerate(eval_errors))
    regressors.commit(segment, **_build_model_record(state))


def boost_with_early_stopping(
    matrix: TrainingMatrix,
    segments: Iterable[Mapping],
    regressors: SegmentRegressorStore,
    block_rows: int = ROWS_PER_BLOCK,
    task_rows: int = MAX_TASK_ROWS,
) -> None:
    """Train and commit a model for each of ``segments`` (keys, ``training_rows``, ``validation_cutoff``, ``boosting``).

    Boosting starts from the mean training label and stops once ``patience`` consecutive trees fail to improve on the
    best validation error. Blocks are checkpointed to shared storage between passes, so losing an executor only reruns
    that executor's tasks.
    """
    for cohort in batched(segments, COHORT_SEGMENTS):
        cohort_df = _load_cohort_rows(matrix, cohort)
        states, num_passes = _init_boosting_states(cohort_df, cohort), 0
        with IterationCheckpointer(regressors.spark, "boosting-blocks") as checkpointer:
            blocks = checkpointer.store(_build_blocks(cohort_df, states, block_rows))
            small_segment_indices = [
                idx
                for idx, segment in enumerate(cohort)
                if segment["training_rows"] <= task_rows
            ]
            fit_args = (
                (
                    blocks.filter(f"segment = {idx}"),
                    states.pop(idx),
                    cohort[idx],
                    regressors,
                )
                for idx in small_segment_indices
            )
            run_fits_concurrently(
                regressors.spark,
                ((1, partial(_fit_small_segment, *args)) for args in fit_args),
            )
            while states:
                if num_passes and num_passes % CHECKPOINT_INTERVAL == 0:
                    blocks = checkpointer.store(
                        _update_residuals(
                            blocks,
                            {idx: state.orders() for idx, state in states.items()},
                        )
                    )
                    for state in states.values():
                        state.trees_in_blocks = len(state.trees)
                for segment_idx, pass_results in _run_split_pass(
                    blocks, {idx: state.orders() for idx, state in states.items()}
                ).items():
                    if not states[segment_idx].advance(pass_results):
                        regressors.commit(
                            cohort[segment_idx],
                            **_build_model_record(states.pop(segment_idx)),
                        )
                num_passes += 1
