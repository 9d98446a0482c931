"""Persist each segment's regressor as soon as it is fitted, and score all segments together."""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models import packed_forests
from tillcast.models.fit_queue import run_fits_concurrently
from tillcast.models.trees import (
    FOREST_SCHEMA,
    forest_sum_sql,
    extract_mllib_forest,
    running_sums,
)
from tillcast.sources.filesystem import (
    create_text_atomically,
    exists,
    list_names,
    escape_glob,
    make_folder,
    get_size_bytes,
)
from tillcast.sources.workspace import create_scratch_folder, write_table

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(packed_forests)

# A record holds either a ``forest``, whose leaf values are added to an optional ``base``, or a saved MLlib ``model`` name.
# ``discarded`` holds the trees grown after the best iteration, and ``boosting`` the settings used for training.
RECORD_SCHEMA = f"""error string, model string, boosting string, trees int, depth int, base double,
             forest {FOREST_SCHEMA}, discarded {FOREST_SCHEMA}"""
BASE_PREDICTION_SQL = "coalesce(base, 0D)"
ALL_TREES_SQL = "nvl2(discarded, forest || discarded, forest)"
# Broadcast threshold for the forests, compared with their size on disk, which exceeds their size in memory.
BROADCAST_BYTES = 256 << 20


class SegmentRegressorStore:
    """Stores one small file per completed segment, so an interrupted run loses only the fits in progress."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._records = f"{folder}/segments"
        self._sent: tuple[int, Broadcast] | None = None
        self._sending = threading.Lock()

    @property
    def table(self) -> DataFrame:
        """The ``keys`` and ``RECORD_SCHEMA`` columns of each trained segment, plus an ``error`` row per failed attempt."""
        if not exists(self.spark, self._records):
            raise FileNotFoundError(f"training into {self.folder} has not started")
        schema = ", ".join([*(f"{key} string" for key in self.keys), RECORD_SCHEMA])
        return self.spark.read.json(escape_glob(self._records), schema, mode="FAILFAST")

    @property
    def trained(self) -> DataFrame:
        """The rows of :attr:`table` that have a regressor."""
        return self.table.filter("error IS NULL")

    @property
    def has_records(self) -> bool:
        """Whether any segment has been trained or has failed."""
        return bool(list_names(self.spark, self._records))

    def untrained(self, segments_df: DataFrame) -> DataFrame:
        """Create the records folder if needed and return the segments that do not have a regressor yet."""
        make_folder(self.spark, self._records)
        return segments_df.join(self.trained, self.keys, "left_anti")

    def commit(self, segment: Mapping, **record: object) -> None:
        """Atomically write a segment's record (see ``RECORD_SCHEMA``). A segment can have many failures but one success."""
        key = {name: segment[name] for name in self.keys}
        key_hash = hashlib.sha256(json.dumps(key).encode()).hexdigest()
        failure_suffix = f"-failed-{uuid.uuid4().hex}" if record.get("error") else ""
        record_json = json.dumps(
            key | {"boosting": segment.get("boosting")} | record, separators=(",", ":")
        )
        create_text_atomically(
            self.spark, f"{self._records}/{key_hash}{failure_suffix}.json", record_json
        )

    def commit_model(self, segment: Mapping, fitted: Transformer) -> None:
        """Store a fitted MLlib regressor as a forest if it is tree-based, or in MLlib's native format otherwise."""
        if forest := extract_mllib_forest(fitted):
            self.commit(
                segment, forest=forest, trees=len(forest), depth=fitted.getMaxDepth()
            )
        else:
            model_name = uuid.uuid4().hex
            PipelineModel([fitted]).save(f"{self.folder}/models/{model_name}")
            self.commit(segment, model=model_name)

    def evaluate(self, rows: DataFrame, **expressions: str) -> DataFrame:
        """Add a column per named SQL expression, which can reference the row's columns and its segment's record.

        Above ``BROADCAST_BYTES`` this falls back to a shuffle join, where adaptive query execution splits skewed segments.
        """
        forests_df = self.trained
        if get_size_bytes(self.spark, self._records) <= BROADCAST_BYTES:
            forests_df = F.broadcast(forests_df)
        aliased_exprs = (f"{sql} AS {name}" for name, sql in expressions.items())
        return rows.join(forests_df, self.keys, "left").selectExpr(
            *rows.columns, *aliased_exprs
        )

    def _packed(self) -> Broadcast | None:
        """Broadcast the packed forests by key, cached until the next commit. Return ``None`` above ``BROADCAST_BYTES``."""
        forests_df = self.trained.filter("forest IS NOT NULL")
        if (size_bytes := get_size_bytes(self.spark, self._records)) > BROADCAST_BYTES:
            return None
        key_array_sql = f"array({', '.join(self.keys)})"
        with self._sending:
            if not self._sent or self._sent[0] != size_bytes:
                records_df = forests_df.selectExpr(
                    key_array_sql,
                    ALL_TREES_SQL,
                    BASE_PREDICTION_SQL,
                    "size(forest)",
                    "depth",
                )
                forests_by_key = {
                    tuple(key.as_py()): packed_forests.pack(
                        trees.values, *(param.as_py() for param in forest_params)
                    )
                    for key, trees, *forest_params in zip(*records_df.toArrow().columns)
                }
                self._sent = size_bytes, self.spark.sparkContext.broadcast(
                    forests_by_key
                )
            return self._sent[1]

    def all_packed(self) -> Broadcast | None:
        """Return the packed forests by key, or ``None`` if they are too large to broadcast or any model is not a forest."""
        return None if exists(self.spark, f"{self.folder}/models") else self._packed()

    def _walked(
        self, forests_broadcast: Broadcast, score_fn: Callable[..., pa.Array], kind: str
    ) -> Column:
        def score_batch(keys: pa.Array, features: pa.Array) -> pa.Array:
            return score_fn(forests_broadcast.value, keys, features)

        return F.arrow_udf(score_batch, kind)(
            F.struct(*(F.col(key).cast("string") for key in self.keys)), "features"
        )

    def with_prediction(
        self, rows: DataFrame, name: str = "prediction", trees: int | None = None
    ) -> DataFrame:
        """Add the forest's prediction for each row's ``features``, optionally using only the first ``trees`` trees grown.

        Tasks score batches of rows against a single broadcast copy of the forests. A join copies the forest to every
        row, so it is only used when the forests are too large to broadcast.
        """
        if forests_broadcast := self._packed():
            score_fn = partial(packed_forests.predictions, trees=trees)
            return rows.withColumn(
                name, self._walked(forests_broadcast, score_fn, "double")
            )
        forest_sql = (
            "forest" if trees is None else f"slice({ALL_TREES_SQL}, 1, {trees})"
        )
        return self.evaluate(
            rows, **{name: forest_sum_sql(BASE_PREDICTION_SQL, forest_sql)}
        )

    def with_stages(self, rows: DataFrame) -> DataFrame:
        """Add ``stages``: each row's staged predictions, from zero trees up to the last tree grown."""
        if forests_broadcast := self._packed():
            return rows.withColumn(
                "stages",
                self._walked(forests_broadcast, packed_forests.stages, "array<double>"),
            )
        return self.evaluate(
            rows, stages=running_sums(BASE_PREDICTION_SQL, ALL_TREES_SQL)
        )

    def staged_squares(self, rows: DataFrame) -> DataFrame:
        """Compute partial row counts (``rows``) and per-stage squared errors (``squares``) by segment and ``held_back``.

        A row's error is ``label`` minus ``start`` at stage 0, and ``label`` minus the prediction from
        :meth:`with_stages` at each later stage.
        """
        if not (forests_broadcast := self._packed()):
            squared_errors_sql = "transform(stages, (sum, trees) -> pow(label - IF(trees = 0, start, sum), 2)) AS squares"
            return self.with_stages(rows).selectExpr(
                *self.keys, "held_back", "1L AS rows", squared_errors_sql
            )

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from packed_forests.staged_squares(forests_broadcast.value, batch)

        key_struct = F.struct(
            *(F.col(name).cast("string").alias(name) for name in self.keys)
        )
        keyed_df = rows.select(
            key_struct.alias("key"), "features", "label", "start", "held_back"
        )
        schema = f"key {dict(keyed_df.dtypes)['key']}, held_back boolean, rows bigint, squares array<double>"
        return keyed_df.mapInArrow(sum_squared_errors, schema).select(
            "key.*", "held_back", "rows", "squares"
        )

    def predict(
        self,
        rows: DataFrame,
        preprocess: Callable[[DataFrame], DataFrame],
        postprocess: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Score rows with their segment's regressor. ``prediction`` is null for segments without one.

        ``preprocess`` produces the rows to score, which must have a ``features`` array, and ``postprocess`` builds the
        result from the scored rows. This lets callers explode rows into many variants and aggregate them map-side.
        Forests are scored in one lazy plan regardless of the number of segments; every other regressor needs its own job.
        """

        def score_with_forests(df: DataFrame) -> DataFrame:
            return postprocess(self.with_prediction(preprocess(df)))

        if not exists(self.spark, f"{self.folder}/models"):
            return score_with_forests(rows)
        scratch_folder = create_scratch_folder(self.spark, "scoring")
        with_model_df = rows.join(
            self.trained.select(*self.keys, "model"), self.keys, "left"
        ).fillna({"model": "none"})
        partitioned_df = write_table(with_model_df, f"{scratch_folder}/rows", ["model"])

        def score_with_mllib(model_name: str) -> None:
            model = PipelineModel.load(f"{self.folder}/models/{model_name}")
            features_df = preprocess(
                partitioned_df.filter(F.col("model") == model_name)
            ).withColumn("features", array_to_vector("features"))
            write_table(
                postprocess(model.transform(features_df)),
                f"{scratch_folder}/{model_name}",
            )

        partition_names = set(list_names(self.spark, f"{scratch_folder}/rows"))
        model_names = [
            name
            for name in list_names(self.spark, f"{self.folder}/models")
            if f"model={name}" in partition_names
        ]
        run_fits_concurrently(
            self.spark,
            ((1, partial(score_with_mllib, model_name)) for model_name in model_names),
        )
        forest_scored_df = score_with_forests(
            partitioned_df.filter("model = 'none'").drop("model")
        )
        output_paths = [
            escape_glob(f"{scratch_folder}/{model_name}") for model_name in model_names
        ]
        return (
            forest_scored_df.union(
                self.spark.read.schema(forest_scored_df.schema).parquet(*output_paths)
            )
            if output_paths
            else forest_scored_df
        )
