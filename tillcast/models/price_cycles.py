"""Find the dominant price cycle of any period, unlike the seasonal curve, which only searches near one year."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.prices import CURVE_PARAMETERS
from tillcast.models import sinusoid
from tillcast.models.price_curve import MIN_CURVE_DAYS, compute_daily_prices

# Minimum and maximum period of each band, in days.
PERIOD_BANDS = {
    "week": (2, 14),
    "month": (14, 60),
    "quarter": (60, 182.5),
    "year": (182.5, 730),
    "long": (730, math.inf),
}
# The fitted parameters diverge at an infinite period and at a period of exactly two days. The search avoids both by
# these margins, in radians over the whole series, which reduces R-squared by about 1e-5.
SLOWEST_MARGIN, FASTEST_MARGIN = 0.05, 0.005
# Approximate limit on the frequencies searched per task. One mistyped year can widen a band to millions of frequencies.
FREQUENCIES_PER_TASK = 100_000
SINUSOID_COLUMNS = [*CURVE_PARAMETERS, "r_squared"]


def _build_search_ranges(
    series_df: DataFrame, bands: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Explode each series into one row per band slice, with the ``lowest`` and ``highest`` frequency to search."""
    bands_sql = ", ".join(
        f"('{name}', double('{bounds[0]}'), double('{bounds[1]}'))"
        for name, bounds in bands.items()
    )
    max_freq_sql = f"least(2 * pi() / shortest, pi() - {FASTEST_MARGIN}D / span)"
    min_freq_sql = f"least({max_freq_sql}, greatest(2 * pi() / longest, IF(longest < 'inf', 0, {SLOWEST_MARGIN}D / span)))"
    grid_step_sql = f"{sinusoid.GRID_PHASE_STEP}D * least(1, day_count / {sinusoid.SMOOTH_POINTS}) / span"
    return (
        series_df.selectExpr(
            "*",
            "element_at(days, -1) AS span",
            f"posexplode(array({bands_sql})) AS (band_no, ends)",
        )
        .selectExpr(
            "* EXCEPT (ends)",
            "ends.col1 AS band",
            "ends.col2 AS shortest",
            "ends.col3 AS longest",
        )
        .selectExpr(
            "*",
            f"{min_freq_sql} AS bottom",
            f"{max_freq_sql} - {min_freq_sql} AS width",
        )
        .withColumn(
            "slices",
            F.expr(f"1 + floor(width / ({grid_step_sql}) / {FREQUENCIES_PER_TASK})"),
        )
        .withColumn("slice", F.expr("explode(sequence(1, slices))"))
        .withColumn("lowest", F.expr("bottom + width * (slice - 1) / slices"))
        .withColumn("highest", F.expr("bottom + width * slice / slices"))
    )


def find_price_cycles(
    daily_totals_df: DataFrame,
    segment_cols: Sequence[str],
    bands: Mapping[str, tuple[float, float]] = PERIOD_BANDS,
) -> DataFrame:
    """Fit the best sinusoid with trend per segment and ``band`` to the daily mean prices from ``compute_daily_totals``.

    Uses the same curve as :mod:`tillcast.models.price_curve`, but reports ``period_days`` instead of the frequency.
    ``is_best`` flags the segment's highest R-squared; ties, including constant prices, resolve to the last band listed.
    Segments with fewer than five priced days are omitted.
    """
    sorted_points = F.sort_array(F.collect_list(F.struct("sale_date", "price"))).alias(
        "points"
    )
    series_df = (
        compute_daily_prices(daily_totals_df, segment_cols)
        .groupBy(*segment_cols)
        .agg(
            sorted_points,
            F.expr("min(sale_date) AS origin"),
            F.expr("count(*) AS day_count"),
        )
        .filter(
            f"day_count >= {MIN_CURVE_DAYS} AND forall(points.price, price -> abs(price) < double('inf'))"
        )
        .withColumn(
            "days",
            F.expr("transform(points.sale_date, day -> double(datediff(day, origin)))"),
        )
        .selectExpr(
            *segment_cols, "origin", "day_count", "days", "points.price AS prices"
        )
    )

    @F.arrow_udf(", ".join(f"{name} double" for name in SINUSOID_COLUMNS))
    def fit_sinusoid_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            search_args = zip(*(column.to_pylist() for column in columns))
            fits = [
                sinusoid.fit_sinusoid(np.array(days), np.array(prices), *freq_range)
                for days, prices, *freq_range in search_args
            ]
            yield pa.array(
                fits, pa.struct(dict.fromkeys(SINUSOID_COLUMNS, pa.float64()))
            )

    # The data is small but expensive to fit, so set the partition count explicitly to prevent size-based coalescing.
    num_partitions = daily_totals_df.sparkSession.sparkContext.defaultParallelism
    rank = F.row_number().over(
        Window.partitionBy(*segment_cols).orderBy(
            F.desc("r_squared"), F.desc("band_no")
        )
    )
    return (
        _build_search_ranges(series_df, bands)
        .repartition(num_partitions, *segment_cols, "band", "slice")
        .withColumn("wave", fit_sinusoid_udf("days", "prices", "lowest", "highest"))
        .groupBy(
            *segment_cols,
            "band",
            "origin",
            "day_count",
            "band_no",
            "shortest",
            "longest",
        )
        .agg(F.expr("max_by(wave, struct(wave.r_squared, slice)) AS wave"))
        .selectExpr(
            "*",
            "least(greatest(2 * pi() / wave.frequency, shortest), longest) AS period_days",
            "wave.*",
        )
        .withColumn("is_best", rank == 1)
        .drop("band_no", "shortest", "longest", "wave", "frequency")
    )
