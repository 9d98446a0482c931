"""Distributed training of one ``pyspark.ml`` regressor per segment.

Training rows are written once, partitioned by segment. Each segment then runs its own Spark jobs, which read only its
partition, and segments are trained concurrently up to the cluster's capacity.
"""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.fit_queue import run_fits_concurrently
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.operators.filters import filter_by_keys
from tillcast.sources.workspace import create_scratch_folder, write_table

logger = logging.getLogger(__name__)

# Tree learners merge one histogram per task at every level. Scan and merge costs balance when the task count grows as
# the square root of the row count, measured in units of this size. Below one unit, a second task spends more time
# deserializing trees and shuffling histograms than it saves on scanning.
ROWS_PER_TRAINING_TASK = 60_000
# Approximate limit on rows per task, since each cached row takes a few hundred bytes.
MAX_TASK_ROWS = 500_000
# Parquet reads and writes flat columns faster than an array, but Spark skips whole-stage codegen above 100 columns.
MAX_FLAT_FEATURES = 80


def count_training_tasks(rows: int) -> int:
    """Return the task count for a segment with this many rows. It is independent of the cluster, so models are too."""
    return max(
        math.ceil(math.sqrt(rows / ROWS_PER_TRAINING_TASK)),
        math.ceil(rows / MAX_TASK_ROWS),
    )


class TrainingMatrix:
    """Training rows (``keys``, a ``features`` array, ``label``, ``held_back`` and ``draw``), partitioned by segment.

    If ``width``, the maximum array length, is given and is at most ``MAX_FLAT_FEATURES``, the array is stored
    flattened to one column per element.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], width: int | None = None
    ) -> None:
        self.keys = list(keys)
        self._width = width
        self._rows = rows.withColumn("segment_hash", F.xxhash64(*keys))
        self._stored: DataFrame | None = None
        self._writing = threading.Lock()

    @property
    def stored(self) -> DataFrame:
        """All rows, written lazily on first access and only once, even when accessed by concurrent fits."""
        with self._writing:
            if self._stored is None:
                self._stored = self._write(
                    f"{create_scratch_folder(self._rows.sparkSession, 'matrix')}/rows"
                )
            return self._stored

    def _write(self, path: str) -> DataFrame:
        if not self._width or self._width > MAX_FLAT_FEATURES:
            return write_table(self._rows, path, ["segment_hash"])
        feature_columns = {
            f"input_{index}": F.expr(f"get(features, {index})")
            for index in range(self._width)
        }
        # The writer needs this sort anyway. Sorting here keeps both generated methods small enough to be JIT-compiled.
        sorted_df = self._rows.sortWithinPartitions("segment_hash")
        flattened_df = sorted_df.withColumns(
            feature_columns | {"input_count": F.array_size("features")}
        ).drop("features")
        features = F.expr(f"slice(array({', '.join(feature_columns)}), 1, input_count)")
        return (
            write_table(flattened_df, path, ["segment_hash"])
            .withColumn("features", features)
            .select(*self._rows.columns)
        )

    def only(self, segments: DataFrame) -> TrainingMatrix:
        """Return a matrix that writes only the rows of ``segments``, or this matrix if it is already written."""
        if self._stored is not None:
            return self
        return TrainingMatrix(
            self._rows.join(segments, self.keys, "left_semi"), self.keys, self._width
        )

    def folders_of(self, segments: Sequence[Mapping]) -> DataFrame:
        """Return the rows in the partition directories of the given segments."""
        hashes = [
            F.xxhash64(*(F.lit(segment[key]) for key in self.keys))
            for segment in segments
        ]
        return self.stored.filter(F.col("segment_hash").isin(hashes))

    def segment_rows(self, segment: Mapping) -> DataFrame:
        """Return the estimator input for one segment, specified by its keys and ``training_rows``.

        The rows are repartitioned and sorted by ``draw``, so the fitted model depends only on the segment's data.
        """
        segment_df = filter_by_keys(self.folders_of([segment]), segment, self.keys)
        sorted_df = segment_df.repartition(
            count_training_tasks(segment["training_rows"]), "draw"
        ).sortWithinPartitions("draw")
        return sorted_df.select(
            array_to_vector("features").alias("features"), "label", "held_back"
        )


def _ensure_validation_rows(
    estimator: Estimator, segment: Mapping, rows: DataFrame
) -> DataFrame:
    """Reuse the training rows for validation if the estimator needs a holdout set and the segment is too small."""
    uses_validation = estimator.hasParam(
        "validationIndicatorCol"
    ) and estimator.isDefined("validationIndicatorCol")
    if uses_validation and segment["validation_cutoff"] is None:
        return rows.union(rows.withColumn("held_back", F.lit(True)))
    return rows


def commit_failure(
    regressors: SegmentRegressorStore,
    segment: Mapping,
    error: PySparkException | Py4JJavaError,
) -> None:
    """Log a segment's training error and commit the first line of its message."""
    logger.warning("could not train %s", segment, exc_info=error)
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    regressors.commit(segment, error=message.strip().splitlines()[0])


def fit_segments(
    matrix: TrainingMatrix,
    segments: Iterable[Mapping],
    estimator_factory: Callable[[Mapping], Estimator],
    regressors: SegmentRegressorStore,
    condition: str = "true",
) -> None:
    """Fit and commit a regressor for each of the ``segments`` (keys, ``training_rows``, ``validation_cutoff``).

    Each estimator is fitted on the rows that match the SQL ``condition``. It reads ``features`` and ``label``, writes
    ``prediction``, and may use ``held_back`` as its validation indicator. A failed fit is committed as an error and
    does not stop the other fits.
    """

    def fit_segment(segment: Mapping, rows: DataFrame) -> None:
        estimator = estimator_factory(segment)
        try:
            model = estimator.fit(
                _ensure_validation_rows(
                    estimator, segment, rows.persist().filter(condition)
                )
            )
        except (PySparkException, Py4JJavaError) as error:
            commit_failure(regressors, segment, error)
        else:
            regressors.commit_model(segment, model)
        finally:
            rows.unpersist()

    fits = (
        (
            count_training_tasks(segment["training_rows"]),
            partial(fit_segment, segment, matrix.segment_rows(segment)),
        )
        for segment in segments
    )
    run_fits_concurrently(regressors.spark, fits)
