from datetime import date

import numpy as np
import pytest

from tests.spark_tools import override_conf, track_jobs, get_shuffle_write_metrics
from tillcast.models.joint_effects import fit_joint_effects
from tillcast.plans.baseline import run_joint_effects
from tillcast.queries.baselines import store_product_effects

FACTORS = ["weekday", "store_id", "sku"]
SALES_SCHEMA = "sale_date date, store_id string, sku string, total_sales double"


def assert_normal_equations(effects, cells):
    tolerance, effects = 1e-6 * np.sqrt(
        np.square(cells.total_sales).mean()
    ), effects.set_index(["factor", "level"])
    levels = {factor: cells[factor].astype(str) for factor in FACTORS}
    fitted = effects.effect["intercept", "all"] + sum(
        levels[factor].map(effects.effect[factor]) for factor in FACTORS
    )
    assert effects.cells["intercept", "all"] == len(cells)
    for factor in FACTORS:
        factor_effects = effects.loc[factor].sort_index()
        sales = cells.total_sales.groupby(levels[factor])
        assert factor_effects.cells.to_dict() == sales.size().to_dict()
        np.testing.assert_allclose(factor_effects.mean_sales, sales.mean(), atol=1e-9)
        np.testing.assert_allclose(
            fitted.groupby(levels[factor]).mean(), sales.mean(), rtol=0, atol=tolerance
        )
        assert (
            abs(np.average(factor_effects.effect, weights=factor_effects.cells))
            < tolerance
        )


def test_store_product_effects_satisfy_normal_equations(reports, defined):
    lines = defined("dated_transactions").to_pandas()
    cells = lines.groupby(
        ["sale_date", "store_id", "sku"], as_index=False
    ).total_sales.sum()
    cells["weekday"] = [day.isoweekday() for day in cells.sale_date]
    assert_normal_equations(reports[store_product_effects].to_pandas(), cells)


def test_fits_two_high_cardinality_factors_with_skewed_store_key(spark):
    cells_df = spark.range(120_000).selectExpr(
        "id % 7 + 1 AS weekday",
        "IF(id % 3 = 0, 0, pmod(hash(id), 6000)) AS store_id",
        "pmod(xxhash64(id), 6000) AS sku",
        "1e3 + store_id % 10 + 5 * sin(sku) + hash(-id) / 1e9 AS total_sales",
    )
    effects = fit_joint_effects(cells_df, FACTORS[1:]).effects.toPandas()
    assert effects.factor.value_counts()[FACTORS[1:]].min() > 5000
    assert_normal_equations(effects, cells_df.toPandas())


def test_solver_iterations_do_not_shuffle_the_matrix(spark):
    grid_exprs = [
        "id % 7 + 1 AS weekday",
        "id DIV 200 AS store_id",
        "id % 200 AS sku",
        "sin(id) + sku AS total_sales",
    ]
    cells_df = spark.range(0, 40_000, numPartitions=1).selectExpr(*grid_exprs)
    with override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_jobs(spark) as jobs:
        effects = fit_joint_effects(cells_df, FACTORS[1:]).effects.toPandas()
    assert get_shuffle_write_metrics(spark, jobs)[0] < 2 * 40_000
    assert_normal_equations(effects, cells_df.toPandas())
