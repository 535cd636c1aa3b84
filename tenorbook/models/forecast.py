"""Short-term balance forecasts by book and segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.functions.exact import zero_if_null
from tenorbook.functions.rules import segment_name
from tenorbook.sources.scratch import materialize

TREND_DAYS = 90
BACKTEST_WEEKS = 26
# Candidate daily damping factors, from 0 (no trend) to 1 (undamped trend).
DAMPING_FACTORS = (0.0, 0.8, 0.9, 0.95, 0.98, 1.0)

_SERIES_KEY = ["book", "segment"]


def forecast_balances(
    snapshots: DataFrame,
    cutoff_date: date,
    end_date: date,
    trend_days: int = TREND_DAYS,
    backtest_weeks: int = BACKTEST_WEEKS,
) -> DataFrame:
    """Forecast each day after ``cutoff_date`` through ``end_date``, with ``actual`` if available.

    The forecast is the last known balance plus a damped trend fitted over the last ``trend_days``.
    The damping factor is selected per series by a weekly rolling-origin backtest over the previous
    ``backtest_weeks``: a steady trend is extrapolated in full, while one driven by a few large
    accounts is ignored. Rows after ``cutoff_date`` do not affect the forecast.
    """
    daily = snapshots.groupBy("book", segment_name().alias("segment"), "process_dt")
    actuals = materialize(daily.agg(F.sum("balance").alias("actual")).dropna())
    horizon = (end_date - cutoff_date).days
    days_ahead = F.col("ahead")

    origin = F.date_sub(F.lit(cutoff_date), 7 * F.col("weeks_back"))
    history = (
        actuals.filter(F.col("process_dt") <= cutoff_date)
        .withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(backtest_weeks)))
        )
        .withColumn("ahead", F.datediff("process_dt", origin))
    )
    trend_fits = materialize(
        history.filter(days_ahead <= 0)
        .groupBy(*_SERIES_KEY, "weeks_back")
        .agg(
            F.max_by("actual", "process_dt").alias("last_known"),
            zero_if_null(
                F.regr_slope("actual", F.when(days_ahead > -trend_days, days_ahead))
            ).alias("trend"),
        )
    )
    best_damping = (
        history.filter(days_ahead.between(1, horizon))
        .join(trend_fits, [*_SERIES_KEY, "weeks_back"])
        .withColumn("damping", F.explode(F.lit(list(DAMPING_FACTORS))))
        .groupBy(*_SERIES_KEY, "damping")
        .agg(F.round(F.avg(F.abs(_damped_trend() - F.col("actual"))), 2).alias("error"))
        .groupBy(_SERIES_KEY)
        .agg(F.min(F.struct("error", "damping"))["damping"].alias("damping"))
    )
    return (
        trend_fits.filter("weeks_back = 0")
        .join(best_damping, _SERIES_KEY, "left")
        .fillna({"damping": 0.0})
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1))))
        .withColumn("process_dt", F.date_add(F.lit(cutoff_date), days_ahead))
        .join(actuals, [*_SERIES_KEY, "process_dt"], "left")
        .select(
            *_SERIES_KEY,
            "process_dt",
            _damped_trend().alias("forecast"),
            "actual",
            "last_known",
        )
    )


def _damped_trend() -> Column:
    damping = F.col("damping")
    days_ahead = F.col("ahead")
    damped_days = F.try_divide(damping * (1 - F.pow(damping, days_ahead)), 1 - damping)
    return F.col("last_known") + F.col("trend") * F.coalesce(damped_days, days_ahead)
