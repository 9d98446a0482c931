"""Command-line interface. Run ``python -m tillcast <job>``, or pass the package's ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillcast import settings as defaults
from tillcast.models.importance import permutation_importance
from tillcast.models.joint_effects import MAX_ITERATIONS
from tillcast.models.node_table import NodeTable
from tillcast.models.price_cycles import find_price_cycles
from tillcast.models.revenue import RevenueModel
from tillcast.operators.imputation import compute_daily_totals
from tillcast.plans import (
    backtest,
    baseline,
    export,
    forecast,
    ingest,
    optimise,
    prepare,
    refresh,
    tuning,
)
from tillcast.plans.challenge import ChallengeSettings, run_challenge
from tillcast.plans.forecast_log import ForecastLog
from tillcast.plans.tables import RetailTables
from tillcast.session import build_session
from tillcast.settings import (
    BoostingSettings,
    DateRange,
    ForecastSettings,
    PricingSettings,
)
from tillcast.sources.catalog import FileNaming
from tillcast.sources.csv_files import convert_folder
from tillcast.sources.submission import read_submission
from tillcast.sources.till_exports import read_export_lines
from tillcast.sources.workspace import read_table, write_table

PREVIEW_ROWS = 40


def _show_preview(df: DataFrame, *sort_cols: str) -> None:
    df.orderBy(*sort_cols).show(PREVIEW_ROWS, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_date_range_option(
    parser: ArgumentParser, option: str, default: DateRange, help_text: str
) -> None:
    parser.add_argument(
        option,
        nargs=2,
        type=date.fromisoformat,
        default=(default.first, default.last),
        metavar=("FIRST", "LAST"),
        help=f"{help_text} (default: {default.first} {default.last})",
    )


def _add_naming_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--prefix", default="", help="what file names have before the table's name"
    )
    parser.add_argument(
        "--rename", nargs="*", type=_parse_key_value, default=[], metavar="FILE=TABLE"
    )


def _add_prepare_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tasks", nargs="+", choices=prepare.TASKS, default=prepare.TASKS
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="store the history in buckets of store-days, to spare shuffles",
    )


def _add_refresh_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sales-dir",
        help="where sales files are delivered, if not into the table transactions",
    )


def _add_region_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--by-region",
        action="store_true",
        help="a segment for every subgroup and region",
    )


def _add_model_options(parser: ArgumentParser) -> None:
    _add_region_options(parser)
    parser.add_argument(
        "--pooled", action="store_true", help="one model that all segments share"
    )
    parser.add_argument(
        "--grain", choices=defaults.GRAINS, default=ForecastSettings.grain
    )
    parser.add_argument(
        "--price-source",
        choices=defaults.PRICE_SOURCES,
        default=ForecastSettings.price_source,
    )
    parser.add_argument(
        "--zero-subgroups",
        nargs="*",
        default=defaults.ZERO_SUBGROUPS,
        metavar="SUBGROUP",
    )
    parser.add_argument(
        "--max-subgroups", type=int, help="a trial run over the first few subgroups"
    )
    parser.add_argument(
        "--max-regions", type=int, help="a trial run over the first few regions"
    )
    parser.add_argument("--max-trees", type=int, default=BoostingSettings.max_trees)
    parser.add_argument("--max-depth", type=int, default=BoostingSettings.max_depth)
    parser.add_argument(
        "--learning-rate", type=float, default=BoostingSettings.learning_rate
    )
    parser.add_argument(
        "--min-leaf-rows", type=int, default=BoostingSettings.min_leaf_rows
    )
    parser.add_argument("--seed", type=int, default=BoostingSettings.seed)
    parser.add_argument(
        "--patience",
        type=int,
        help="shrink every tree, and stop after this many that do not help",
    )


def _add_tuning_options(parser: ArgumentParser) -> None:
    default_tuning = tuning.TuningSettings()
    parser.add_argument(
        "--depths",
        nargs="+",
        type=int,
        default=[candidate.max_depth for candidate in default_tuning.candidates],
    )
    parser.add_argument(
        "--leaf-rows",
        nargs="+",
        type=int,
        help="least rows per leaf to try with each depth",
    )
    parser.add_argument(
        "--cutoffs", nargs="+", type=date.fromisoformat, default=default_tuning.cutoffs
    )
    parser.add_argument(
        "--months",
        type=int,
        default=default_tuning.months,
        help="calendar months to score from each cutoff",
    )


def _add_challenge_options(parser: ArgumentParser) -> None:
    help_text = "how the challenger's boosting differs, such as patience=10 max_depth=8"
    parser.add_argument(
        "--challenger",
        nargs="+",
        type=_parse_key_value,
        required=True,
        metavar="SETTING=VALUE",
        help=help_text,
    )
    parser.add_argument(
        "--significance", type=float, default=ChallengeSettings.significance
    )


def _add_tuning_dir_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tuning-dir",
        help="give each segment the settings that tune or challenge chose there",
    )


def _add_publish_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="the name of the run that made the forecasts"
    )
    parser.add_argument(
        "--set-id",
        help="what tells this set from others (default: its source and content)",
    )


def _add_effect_options(parser: ArgumentParser) -> None:
    _add_date_range_option(parser, "--days", defaults.ALL_DAYS, "the days to fit on")
    parser.add_argument(
        "--keys",
        nargs="+",
        default=defaults.EFFECT_KEYS,
        help="columns that get an effect",
    )
    parser.add_argument(
        "--max-steps",
        type=int,
        default=MAX_ITERATIONS,
        help="fail if the fit needs more steps",
    )


def _add_resume_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model-dir", help="keep the model here, and resume from it after a stop"
    )


def _add_holdout_options(parser: ArgumentParser) -> None:
    _add_date_range_option(
        parser,
        "--holdout",
        defaults.HOLDOUT,
        "the days to score; earlier ones are learned from",
    )


def _add_pricing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--steps",
        type=int,
        default=PricingSettings.steps,
        help="prices to try per segment",
    )
    parser.add_argument(
        "--top", type=int, default=PricingSettings.top, help="length of the ranking"
    )
    parser.add_argument(
        "--same-price", action="store_true", help="work out units at the unmoved price"
    )
    parser.add_argument(
        "--move-ratios",
        action="store_true",
        help="let the price ratios follow the price",
    )


def _add_baseline_options(parser: ArgumentParser) -> None:
    _add_date_range_option(
        parser, "--days", defaults.BASELINE_WEEK, "the days to fit on"
    )
    parser.add_argument(
        "--proxies",
        nargs="*",
        type=_parse_key_value,
        default=defaults.PROXY_SUBGROUPS,
        metavar="SUBGROUP=PROXY",
    )
    parser.add_argument(
        "--observed-only",
        action="store_true",
        help="fit without zeros for days without sales",
    )


def _add_key_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keys",
        nargs="+",
        default=defaults.BASELINE_KEYS,
        help="columns that get an effect",
    )


def _add_rolling_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=defaults.HOLDOUT.first,
        help="the first cutoff",
    )
    parser.add_argument(
        "--weeks", type=int, default=1, help="the number of weekly cutoffs"
    )
    parser.add_argument(
        "--fit-observed-only",
        action="store_true",
        help="fit only the store-days with sales",
    )
    parser.add_argument(
        "--score-observed-only",
        action="store_true",
        help="score only the store-days with sales",
    )


def _build_file_naming(args: Namespace) -> FileNaming:
    return FileNaming(args.prefix, dict(args.rename))


def _build_forecast_settings(args: Namespace) -> ForecastSettings:
    return ForecastSettings(
        by_region=args.by_region,
        pooled=args.pooled,
        grain=args.grain,
        price_source=args.price_source,
        zero_subgroups=tuple(args.zero_subgroups),
        max_subgroups=args.max_subgroups,
        max_regions=args.max_regions,
        boosting=BoostingSettings(
            max_trees=args.max_trees,
            max_depth=args.max_depth,
            learning_rate=args.learning_rate,
            min_leaf_rows=args.min_leaf_rows,
            seed=args.seed,
            patience=args.patience,
        ),
    )


def _build_pricing_settings(args: Namespace) -> PricingSettings:
    return PricingSettings(
        steps=args.steps,
        top=args.top,
        reprice=not args.same_price,
        move_ratios=args.move_ratios,
    )


def _run_convert(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet copy next to each CSV file in a directory, inferring the schema."""
    print("\n".join(convert_folder(spark, args.input_dir)))


def _run_prepare(spark: SparkSession, args: Namespace) -> None:
    """Build the wide history and expanded request tables, skipping tasks that are up to date."""
    executed_tasks = prepare.prepare(
        spark,
        args.input_dir,
        args.features_dir,
        args.tasks,
        _build_file_naming(args),
        args.buckets,
    )
    print(
        f"ran: {', '.join(executed_tasks)}"
        if executed_tasks
        else "everything is up to date"
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the wide history for added, modified and deleted sales files, rewriting only the affected months."""
    run = refresh.refresh_wide(
        spark,
        args.input_dir,
        args.features_dir,
        _build_file_naming(args),
        args.sales_dir,
    )
    print(f"run {run.number} rewrote {run.rewritten} and removed {run.removed}")


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load till exports as typed sale lines and quarantine malformed records."""
    lines = read_export_lines(spark, args.exports_dir)
    output_dir = args.output_dir
    result = ingest.ingest_exports(
        lines, f"{output_dir}/accepted.parquet", f"{output_dir}/quarantine.parquet"
    )
    _show_preview(result.ledger(), "file_path")


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine sale lines that fail the data quality checks downstream jobs rely on."""
    _, violation_counts = ingest.validate_transactions(
        spark, args.input_dir, args.output_dir, _build_file_naming(args)
    )
    print(
        "\n".join(
            f"{violation}: {count}" for violation, count in violation_counts.items()
        )
    )


def _run_forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast revenue for each request with boosted trees and write the submission."""
    settings = _build_forecast_settings(args)
    dir_kwargs = {"model_dir": args.model_dir, "tuning_dir": args.tuning_dir}
    run = forecast.run_forecast(
        spark, args.features_dir, args.output_dir, settings, **dir_kwargs
    )
    print(", ".join(f"{name}: {count}" for name, count in run.screening_totals.items()))
    _show_preview(run.segment_report, *settings.segment)
    _show_preview(run.answers.groupBy("status").count(), "status")


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model for each segment that does not have one yet."""
    settings = _build_forecast_settings(args)
    model = forecast.train_models(
        spark, args.features_dir, args.model_dir, settings, tuning_dir=args.tuning_dir
    )
    _show_preview(model.report(), *model.segment)


def _run_curves(spark: SparkSession, args: Namespace) -> None:
    """Compute a saved model's learning curves: training and validation error after each tree."""
    model = RevenueModel.load(spark, args.model_dir)
    _, curves = forecast.write_training_reports(model, args.output_dir)
    _show_preview(curves.filter("is_best"), *model.keys)


def _run_tune(spark: SparkSession, args: Namespace) -> None:
    """Tune each segment's tree depth and leaf size with time-series cross-validation."""
    settings = _build_forecast_settings(args)
    param_grid = product(args.depths, args.leaf_rows or [args.min_leaf_rows])
    candidates = [
        replace(settings.boosting, max_depth=depth, min_leaf_rows=leaf_rows)
        for depth, leaf_rows in param_grid
    ]
    tuning_settings = tuning.TuningSettings(candidates, args.cutoffs, args.months)
    result = tuning.run_tuning(
        spark, args.features_dir, args.tuning_dir, tuning_settings, settings
    )
    _show_preview(result.chosen, *settings.segment)
    _show_preview(result.failures, *settings.segment)


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model's trees as a readable node table and verify that its predictions match."""
    node_table = export.export_trees(
        RevenueModel.load(spark, args.model_dir), args.nodes_dir
    )
    _show_preview(
        node_table.nodes.drop("left_values"), *node_table.keys, "tree", "node"
    )


def _run_predict(spark: SparkSession, args: Namespace) -> None:
    """Score a table of model features using only an exported node table."""
    predictions = NodeTable.load(spark, args.nodes_dir).predict(
        read_table(spark, args.rows_dir)
    )
    write_table(predictions, f"{args.output_dir}/predictions.parquet").show(
        PREVIEW_ROWS
    )


def _run_drift(spark: SparkSession, args: Namespace) -> None:
    """Report feature drift between the requests and a saved model's training data."""
    training_data = RevenueModel.load(spark, args.model_dir).data
    drift = forecast.compute_request_drift(
        training_data, prepare.FeatureTables(spark, args.features_dir).requests()
    )
    _show_preview(
        write_table(drift, f"{args.output_dir}/input_drift.parquet"),
        *training_data.segment,
        "feature",
    )


def _run_cycles(spark: SparkSession, args: Namespace) -> None:
    """Find each segment's dominant price cycle, searching periods from days to years."""
    segment_cols = ForecastSettings(args.by_region).segment
    history = prepare.FeatureTables(spark, args.features_dir).wide()
    cycles = find_price_cycles(
        compute_daily_totals(history, segment_cols), segment_cols
    )
    _show_preview(
        write_table(cycles, f"{args.output_dir}/price_cycles.parquet").filter(
            "is_best"
        ),
        *segment_cols,
    )


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Merge a submission file into a forecast log that may have concurrent writers."""
    forecasts = read_submission(spark, args.submission_dir)
    committed = ForecastLog(spark, args.log_dir).publish(
        forecasts, args.source, args.set_id
    )
    print("published" if committed else "nothing new to publish")


def _run_effects(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the additive effects of weekday and other keys, of any cardinality, on daily revenue."""
    sales = RetailTables(spark, args.input_dir, _build_file_naming(args)).sales()
    path = f"{args.output_dir}/effects.parquet"
    model = baseline.run_joint_effects(
        sales, path, args.keys, DateRange(*args.days), max_steps=args.max_steps
    )
    _show_preview(model.effects, "factor", "level")


def _run_challenge(spark: SparkSession, args: Namespace) -> None:
    """Compare champion and challenger boosting settings, selecting the challenger where it is significantly better."""
    settings = _build_forecast_settings(args)
    challenger = replace(
        settings.boosting,
        **{name: json.loads(value) for name, value in args.challenger},
    )
    challenge_settings = ChallengeSettings(
        challenger, DateRange(*args.holdout), args.significance
    )
    _show_preview(
        run_challenge(
            spark, args.features_dir, args.tuning_dir, challenge_settings, settings
        ).scores,
        *settings.segment,
    )


def _run_backtest(spark: SparkSession, args: Namespace) -> None:
    """Train on the days before a holdout period and evaluate each segment on the holdout."""
    settings = _build_forecast_settings(args)
    holdout = DateRange(*args.holdout)
    _, report = backtest.run_backtest(
        spark, args.features_dir, args.output_dir, holdout, settings
    )
    _show_preview(report, *settings.segment)


def _run_optimise(spark: SparkSession, args: Namespace) -> None:
    """Find each segment's most profitable price for a holdout period and rank the profit gains."""
    settings = _build_forecast_settings(args)
    pricing_settings = _build_pricing_settings(args)
    holdout = DateRange(*args.holdout)
    optimal_prices, _ = optimise.run_price_search(
        spark, args.features_dir, args.output_dir, holdout, settings, pricing_settings
    )
    _show_preview(optimal_prices.filter("top_rank IS NOT NULL"), "top_rank")
    _show_preview(optimal_prices.groupBy("status").count(), "status")


def _run_recommend(spark: SparkSession, args: Namespace) -> None:
    """Recommend prices for the requested days using a saved model."""
    requests = prepare.FeatureTables(spark, args.features_dir).requests()
    recommendations = optimise.recommend_prices(
        RevenueModel.load(spark, args.model_dir),
        requests,
        _build_pricing_settings(args),
    )
    _show_preview(
        write_table(recommendations, f"{args.output_dir}/recommended_prices.parquet"),
        "request_no",
    )


def _run_importance(spark: SparkSession, args: Namespace) -> None:
    """Compute permutation feature importance for a saved model."""
    model = RevenueModel.load(spark, args.model_dir)
    importance = write_table(
        permutation_importance(model), f"{args.output_dir}/feature_importance.parquet"
    )
    _show_preview(importance, "importance_rank", *model.keys)


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score a submission file against actual sales."""
    scores = backtest.score_submission(
        RetailTables(spark, args.input_dir, _build_file_naming(args)).sales(),
        args.submission_dir,
    )
    _show_preview(
        write_table(scores, f"{args.output_dir}/submission_scores.parquet"),
        "scope",
        "subgroup",
    )


def _run_baseline(spark: SparkSession, args: Namespace) -> None:
    """Fit the linear baseline, save its effects and score every request."""
    features = prepare.FeatureTables(spark, args.features_dir)
    model = baseline.train_baseline(
        features.history(), DateRange(*args.days), args.keys, not args.observed_only
    )
    saved_model = model.save(f"{args.output_dir}/baseline_effects.parquet")
    forecasts = baseline.score_requests(
        saved_model, features.requests(), dict(args.proxies)
    )
    _show_preview(
        write_table(forecasts, f"{args.output_dir}/baseline_forecasts.parquet"),
        "request_no",
    )


def _run_baseline_backtest(spark: SparkSession, args: Namespace) -> None:
    """Run a rolling backtest of the linear baseline, scoring the week after each weekly fit."""
    history = prepare.FeatureTables(spark, args.features_dir).history()
    zero_fill_flags = not args.fit_observed_only, not args.score_observed_only
    scores = baseline.run_rolling_backtest(
        history, args.cutoff, args.weeks, args.keys, *zero_fill_flags
    )
    _show_preview(
        write_table(scores, f"{args.output_dir}/baseline_backtest.parquet"), "cutoff"
    )


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, taking directories as positional arguments and settings as options."""
    parser = ArgumentParser(
        prog="tillcast",
        description="Retail revenue forecasting and price optimisation.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str,
        job: Callable,
        dir_names: Sequence[str],
        *option_adders: Callable[[ArgumentParser], None],
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for dir_name in dir_names:
            subparser.add_argument(f"{dir_name}_dir")
        for add_options in option_adders:
            add_options(subparser)

    add_job("convert", _run_convert, ["input"])
    add_job(
        "prepare",
        _run_prepare,
        ["input", "features"],
        _add_prepare_options,
        _add_naming_options,
    )
    add_job(
        "refresh",
        _run_refresh,
        ["input", "features"],
        _add_refresh_options,
        _add_naming_options,
    )
    add_job("ingest", _run_ingest, ["exports", "output"])
    add_job("validate", _run_validate, ["input", "output"], _add_naming_options)
    add_job(
        "forecast",
        _run_forecast,
        ["features", "output"],
        _add_model_options,
        _add_resume_options,
        _add_tuning_dir_options,
    )
    add_job(
        "train",
        _run_train,
        ["features", "model"],
        _add_model_options,
        _add_tuning_dir_options,
    )
    add_job(
        "tune",
        _run_tune,
        ["features", "tuning"],
        _add_model_options,
        _add_tuning_options,
    )
    add_job(
        "challenge",
        _run_challenge,
        ["features", "tuning"],
        _add_model_options,
        _add_holdout_options,
        _add_challenge_options,
    )
    add_job("curves", _run_curves, ["model", "output"])
    add_job("export", _run_export, ["model", "nodes"])
    add_job("predict", _run_predict, ["nodes", "rows", "output"])
    add_job("drift", _run_drift, ["features", "model", "output"])
    add_job("cycles", _run_cycles, ["features", "output"], _add_region_options)
    add_job("publish", _run_publish, ["submission", "log"], _add_publish_options)
    add_job(
        "effects",
        _run_effects,
        ["input", "output"],
        _add_effect_options,
        _add_naming_options,
    )
    add_job(
        "backtest",
        _run_backtest,
        ["features", "output"],
        _add_model_options,
        _add_holdout_options,
    )
    add_job(
        "optimise",
        _run_optimise,
        ["features", "output"],
        _add_model_options,
        _add_holdout_options,
        _add_pricing_options,
    )
    add_job(
        "recommend",
        _run_recommend,
        ["features", "model", "output"],
        _add_pricing_options,
    )
    add_job("importance", _run_importance, ["model", "output"])
    add_job("score", _run_score, ["input", "submission", "output"], _add_naming_options)
    add_job(
        "baseline",
        _run_baseline,
        ["features", "output"],
        _add_baseline_options,
        _add_key_options,
    )
    add_job(
        "baseline-backtest",
        _run_baseline_backtest,
        ["features", "output"],
        _add_rolling_options,
        _add_key_options,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    args.job(build_session(), args)
