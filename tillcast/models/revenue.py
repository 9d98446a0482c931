"""Store-day revenue forecasting model, persisted as tables in a single folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from functools import cached_property

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.prices import average_ratios
from tillcast.models.boosting import build_fixed_size_gbt, compute_staged_errors
from tillcast.models.default_boosting import boost_segments
from tillcast.models.encoding import (
    LABEL_COLUMN,
    RESIDUAL_COLUMN,
    feature_array,
    fit_encoding,
    fit_target_encoding,
    held_back,
    input_names,
    seeded_row_hash,
    compute_validation_cutoffs,
    with_target_encoding,
    z_score_sql,
)
from tillcast.models.learners import TrainingMatrix, fit_segments
from tillcast.models.patient_boosting import boost_with_early_stopping
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.models.training_data import TrainingData, training_error_aggregate
from tillcast.operators.outliers import filter_valid_rows, build_outlier_report
from tillcast.operators.panels import GRAIN_KEYS
from tillcast.operators.pricing import MIN_PRICE, RevenueScorer, Transform
from tillcast.settings import BoostingSettings, ForecastSettings
from tillcast.sources.filesystem import create_or_match_marker, read_text
from tillcast.sources.workspace import (
    run_concurrently,
    materialize,
    create_scratch_folder,
    write_with_metrics,
)

HAS_PATIENCE_SQL = "get_json_object(boosting, '$.patience') IS NOT NULL"
RESIDUAL_SCALING_COLUMNS = [f"{RESIDUAL_COLUMN}_mean", f"{RESIDUAL_COLUMN}_scale"]


def _append_residual_feature(
    rows: DataFrame, residual_column: str = RESIDUAL_COLUMN
) -> DataFrame:
    """Append the standardized residual to ``features``. It goes last because price searches vary it."""
    return rows.withColumn(
        "features",
        F.expr(
            f"features || array(float(coalesce({z_score_sql(RESIDUAL_COLUMN, residual_column)}, 0)))"
        ),
    )


def _iter_largest_first(segments_df: DataFrame) -> Iterator[dict]:
    """Iterate over segments by descending size, so the longest fits start first and do not become stragglers."""
    return (
        row.asDict()
        for row in segments_df.orderBy(F.desc("training_rows")).toLocalIterator()
    )


class RevenueModel:
    """Price curves, imputation means, encodings and a regressor for every segment.

    A model folder is tied to one history and one set of settings: training into it again resumes the previous
    run. Pass any ``pyspark.ml`` regressor as ``learner`` to replace the gradient-boosted trees.
    """

    def __init__(self, data: TrainingData, learner: Estimator | None = None) -> None:
        self.data = data
        self.settings = data.settings
        self.segment = data.segment
        self.learner = learner
        self.boosting = self.settings.boosting
        # A pooled model is trained as a single synthetic segment containing all rows.
        self.keys = ["pool"] if self.settings.pooled else self.segment
        self._identities = {"store_id": "store_level"} | (
            {"subgroup": "segment_level"} if self.settings.pooled else {}
        )
        self._draw = seeded_row_hash(
            GRAIN_KEYS[self.settings.grain], self.settings.boosting.seed
        )
        self.regressors = SegmentRegressorStore(
            data.spark, f"{data.folder}/regressors", self.keys
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RevenueModel:
        """Load a saved model without recomputing anything from the history."""
        settings = ForecastSettings.from_json(
            read_text(spark, f"{folder}/settings.json")
        )
        return cls(TrainingData(spark, None, settings, folder))

    def prepare(self) -> RevenueModel:
        """Build and persist any missing preprocessing tables."""
        if not create_or_match_marker(
            self.data.spark,
            f"{self.data.folder}/settings.json",
            self.settings.to_json(),
        ):
            raise ValueError(f"{self.data.folder} holds a model with other settings")
        self.data.build()
        run_concurrently(self.data.spark, lambda: self.levels, lambda: self._screening)
        return self

    def train(
        self, max_segments: int | None = None, tuned_df: DataFrame | None = None
    ) -> RevenueModel:
        """Build missing tables and train the remaining segments, persisting each one as soon as it is fitted.

        Failed segments are recorded and retried on the next run. ``max_segments`` limits the run to the largest
        pending segments. ``tuned_df`` holds per-segment overrides of the ``boosting`` settings, as JSON.
        """
        self.prepare()
        segments_df = self.encoding.select(
            *self.keys, "training_rows", "validation_cutoff", "fault"
        )
        boosting = F.lit(None if self.learner else self.boosting.to_json()).cast(
            "string"
        )
        if tuned_df is not None and not self.learner:
            segments_df = segments_df.join(
                tuned_df.select(*self.keys, "boosting"), self.keys, "left"
            )
            boosting = F.coalesce("boosting", boosting)
        pending_df = self.regressors.untrained(
            segments_df.withColumn("boosting", boosting)
        )
        if max_segments is not None:
            pending_df = pending_df.orderBy(F.desc("training_rows"), *self.keys).limit(
                max_segments
            )

        count_exprs = [
            F.expr("count(fault) AS faulty"),
            F.expr("count_if(fault IS NULL) AS sound"),
        ]
        path = f"{create_scratch_folder(self.data.spark, 'pending')}/rows"
        pending_df, metrics = write_with_metrics(
            pending_df,
            path,
            *count_exprs,
            F.expr(f"count_if({HAS_PATIENCE_SQL}) AS patient"),
        )
        for segment in (
            _iter_largest_first(pending_df.filter("fault IS NOT NULL"))
            if metrics["faulty"]
            else ()
        ):
            self.regressors.commit(segment, error=segment["fault"])
        if not metrics["sound"]:
            return self
        valid_df = pending_df.filter("fault IS NULL")
        matrix = self.matrix
        if max_segments is not None or self.regressors.has_records:
            matrix = matrix.only(valid_df)
        if self.learner:
            fit_segments(
                matrix,
                _iter_largest_first(valid_df),
                lambda _: self.learner.copy(),
                self.regressors,
            )
        else:
            boost_segments(
                matrix,
                _iter_largest_first(valid_df.filter(f"NOT {HAS_PATIENCE_SQL}")),
                self.regressors,
            )
        if metrics["patient"]:
            boost_with_early_stopping(
                matrix,
                _iter_largest_first(valid_df.filter(HAS_PATIENCE_SQL)),
                self.regressors,
            )
        return self

    def variant(self, name: str, boosting: BoostingSettings) -> RevenueModel:
        """Return a model that shares this folder and training data but stores its own regressors under ``name``."""
        if (boosting.seed, boosting.validation_fraction) != (
            self.boosting.seed,
            self.boosting.validation_fraction,
        ):
            raise ValueError(
                "a variant holds back the same rows, so it needs the same seed and validation_fraction"
            )
        variant_model = copy(self.prepare())
        variant_model.boosting, variant_model.matrix = boosting, self.matrix
        variant_model.regressors = SegmentRegressorStore(
            self.data.spark, f"{self.data.folder}/regressors-{name}", self.keys
        )
        return variant_model

    def training_rows(self) -> DataFrame:
        """Return the row keys, regressor keys, ``features``, revenue, ``draw`` hash and ``held_back`` validation flag."""
        return self._with_inputs(self._split_rows)

    def _with_inputs(self, split_df: DataFrame) -> DataFrame:
        features_df = _append_residual_feature(self._with_features(split_df))
        key_columns = dict.fromkeys([*self.keys, *GRAIN_KEYS[self.settings.grain]])
        return features_df.select(
            *key_columns, "features", LABEL_COLUMN, "draw", "held_back"
        )

    @cached_property
    def matrix(self) -> TrainingMatrix:
        """The :meth:`training_rows` with the ``label`` column that regressors are trained on."""
        # There are many regional segments. Shuffle by segment first, or every task writes a file for each of them.
        is_regional = "region" in self.keys
        rows = self._with_inputs(
            self._split(self.data.gathered_rows()) if is_regional else self._split_rows
        )
        [num_features] = self.encoding.selectExpr(
            f"max(size({self.input_names}))"
        ).first()
        # Round to single precision: the low bits of a sum depend on summation order and could flip a tie between splits.
        return TrainingMatrix(
            rows.withColumn("label", F.expr(f"double(float({LABEL_COLUMN}))")),
            self.keys,
            num_features,
        )

    @property
    def input_names(self) -> str:
        """SQL expression for the input name at each index of ``features``, evaluated on the encoding table."""
        return input_names(list(self._identities))

    def keyed(self, rows: DataFrame) -> DataFrame:
        """Return the rows with their regressor key columns, adding ``pool`` for a pooled model."""
        return (
            rows.selectExpr("*", "nvl2(subgroup, 'all', NULL) AS pool")
            if self.settings.pooled
            else rows
        )

    @cached_property
    def encoding(self) -> DataFrame:
        """Training row count, category levels, scaling statistics, validation cutoff and any ``fault`` per regressor."""

        def build() -> DataFrame:
            hashed_df = self.keyed(filter_valid_rows(self.data.screened)).withColumn(
                "draw", self._draw
            )
            scales_df, cutoffs_df = run_concurrently(
                self.data.spark,
                lambda: materialize(
                    fit_encoding(
                        self.keyed(self.data.rows),
                        self.keys,
                        training_error_aggregate(),
                    ),
                    "scales",
                ),
                lambda: compute_validation_cutoffs(
                    hashed_df, self.keys, self.settings.boosting.validation_fraction
                ),
            )
            return scales_df.join(cutoffs_df, self.keys)

        return self.data.stored("encoding", build)

    @cached_property
    def _split_rows(self) -> DataFrame:
        return self._split(self.data.rows)

    def _split(self, rows: DataFrame) -> DataFrame:
        encoded_df = self.keyed(rows).join(self.encoding, self.keys)
        return encoded_df.withColumn("draw", self._draw).withColumn(
            "held_back", held_back()
        )

    @cached_property
    def levels(self) -> DataFrame:
        """Target encoding: the typical revenue of each segment and of the stores that deviate from it."""
        return self.data.stored(
            "revenue_levels",
            lambda: fit_target_encoding(
                self._split_rows.filter("NOT held_back"), self.segment
            ),
        )

    @cached_property
    def _screening(self) -> DataFrame:
        def build() -> DataFrame:
            curve_fits_df = self.data.curves.selectExpr(
                *self.segment, "status AS curve_status", "r_squared AS curve_r_squared"
            )
            return build_outlier_report(self.data.screened, self.segment).join(
                curve_fits_df, self.segment, "left"
            )

        return self.data.stored("screening", build)

    @property
    def trained(self) -> DataFrame:
        """The keys of successfully trained regressors, with their number of ``trees`` where applicable."""
        return self.regressors.trained

    def validation_curves(self) -> DataFrame:
        """Return the measured training and validation errors per boosted regressor and number of trees.

        The tree that triggered early stopping is stored with its regressor. Models fitted by MLlib lack that tree,
        but fits are deterministic given their rows, so it is recovered by refitting with one extra tree.
        """
        boosted_df = self.trained.filter("boosting IS NOT NULL")
        segments_df = boosted_df.selectExpr(
            *self.keys, "boosting", "trees", "discarded IS NOT NULL AS is_whole"
        )
        complete_df = segments_df.filter("is_whole").selectExpr(
            *self.keys, f"{HAS_PATIENCE_SQL} AS is_patient"
        )
        rows = self.matrix.stored.join(
            materialize(complete_df, "boosted-segments"), self.keys
        )
        errors_df = compute_staged_errors(
            rows.withColumn("label", F.expr(f"IF(is_patient, {LABEL_COLUMN}, label)")),
            self.regressors,
        )
        if (truncated_df := segments_df.filter("NOT is_whole")).isEmpty():
            return errors_df
        row_counts_df = self.encoding.filter("validation_cutoff IS NOT NULL").select(
            *self.keys, "training_rows"
        )
        refit_regressors = SegmentRegressorStore(
            self.data.spark,
            create_scratch_folder(self.data.spark, "regrown"),
            self.keys,
        )

        def build_gbt_with_extra_tree(segment: Mapping) -> Estimator:
            settings = BoostingSettings.from_json(segment["boosting"])
            return build_fixed_size_gbt(
                settings, min(segment["trees"] + 1, settings.max_trees)
            )

        segments_to_refit = _iter_largest_first(
            refit_regressors.untrained(truncated_df.join(row_counts_df, self.keys))
        )
        fit_segments(
            self.matrix,
            segments_to_refit,
            build_gbt_with_extra_tree,
            refit_regressors,
            "NOT held_back",
        )
        return compute_staged_errors(self.matrix.stored, refit_regressors).union(
            errors_df
        )

    def report(self) -> DataFrame:
        """Return dropped and retained row counts, curve fit, any training ``error`` and a ``status`` per segment.

        The status is ``no_history`` (no training rows), ``failed``, ``untrained`` (the run stopped before reaching it),
        ``no_curve`` (forecast with residual 0) or ``ok``.
        """
        outcomes_df = self.regressors.table.groupBy(*self.keys).agg(
            F.expr("bool_or(error IS NULL) AS trained"),
            F.expr("IF(bool_or(error IS NULL), NULL, max(error)) AS error"),
        )
        status_sql = """CASE WHEN training_rows = 0 THEN 'no_history'
                         WHEN trained IS NULL THEN 'untrained'
                         WHEN NOT trained THEN 'failed'
                         WHEN curve_status = 'ok' THEN 'ok' ELSE 'no_curve' END"""
        report_df = self.keyed(self._screening).join(outcomes_df, self.keys, "left")
        return report_df.withColumn("status", F.expr(status_sql)).drop(
            "pool", "trained", "curve_status"
        )

    def _with_features(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``features``, holding every model input except the residual, to rows already joined to the encoding."""
        features = feature_array(*self._identities.values(), kind="float")
        return with_target_encoding(encoded_df, self.levels, self.segment).withColumn(
            "features", features
        )

    def _encoded(self, rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Encode rows for scoring.

        The result has ``keep_columns`` and every input of :func:`_append_residual_feature` except the residual itself.
        """
        encoded_df = self._with_features(
            self.keyed(rows).join(self.encoding, self.keys, "left")
        )
        return encoded_df.select(
            *dict.fromkeys([*self.keys, *keep_columns]),
            "features",
            *RESIDUAL_SCALING_COLUMNS,
        )

    def predict(self, rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns``, segment ``status`` and ``forecast`` for rows with covariates, curve and residual."""
        status_sql = """CASE WHEN segment_level IS NULL THEN 'no_history'
                         WHEN prediction IS NULL THEN 'failed'
                         WHEN amplitude IS NULL THEN 'no_curve' ELSE 'ok' END AS status"""
        return self.regressors.predict(
            self._encoded(
                rows, [*keep_columns, "segment_level", "amplitude", RESIDUAL_COLUMN]
            ),
            _append_residual_feature,
            lambda scored_df: scored_df.selectExpr(
                *keep_columns,
                status_sql,
                "nvl2(segment_level, prediction, NULL) AS forecast",
            ),
        )

    def forecast(self, rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Impute quantity and prices, then :meth:`predict`."""
        return self.predict(self.data.priced(rows), keep_columns)

    def scorer(
        self, keep_columns: Sequence[str], move_ratios: bool = False
    ) -> RevenueScorer:
        """Return a scoring function for price searches that passes ``keep_columns`` through.

        By default only the residual depends on the offset, so each row is encoded once and joined to its candidates
        during scoring. With ``move_ratios`` the two price ratios also depend on it, so each row is encoded once per
        candidate.
        """
        passthrough_columns = [
            *self.segment,
            *keep_columns,
            "price",
            "costos",
            "curve_price",
        ]

        def score(
            rows: DataFrame, candidates_df: DataFrame, postprocess: Transform
        ) -> DataFrame:
            if move_ratios:
                adjusted_ratios = average_ratios(
                    f"greatest(curve_price + offset, {MIN_PRICE}D)"
                )
                rows = rows.join(candidates_df, self.segment).withColumns(
                    adjusted_ratios
                )

            def apply_offsets(encoded_df: DataFrame) -> DataFrame:
                expanded_df = (
                    encoded_df
                    if move_ratios
                    else encoded_df.join(candidates_df, self.segment)
                )
                return _append_residual_feature(expanded_df, "offset")

            return self.regressors.predict(
                self._encoded(
                    rows,
                    passthrough_columns
                    + (candidates_df.columns if move_ratios else []),
                ),
                apply_offsets,
                lambda scored_df: postprocess(
                    scored_df.withColumnRenamed("prediction", "revenue")
                ),
            )

        return score
