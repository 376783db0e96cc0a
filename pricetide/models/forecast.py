"""Forecasts of each leaf's daily index level from its own trend and seasonality.

A forecast starts at the last known level and adds two terms in log space: the leaf's mean daily
drift, and its detrended change over the same days of previous years. Either may be mostly noise,
so each gets a weight from 0 to 1. The weights are fitted by least squares on rolling-origin
backtests, pooled across all leaves.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.series import DAYS_PER_YEAR

HORIZON_DAYS = 90
BACKTEST_STEP_DAYS = 30
FEATURE_COLUMNS = ("trend", "season")


def collect_log_histories(levels: DataFrame, cutoff: date) -> DataFrame:
    """Collect each leaf's log levels through ``cutoff`` into an array, bounded by the day count."""
    daily_logs = F.collect_list(F.struct("date", F.log("index_level").alias("log")))
    history = levels.filter(F.col("date") <= cutoff)
    return history.groupBy("category_id").agg(
        F.sort_array(daily_logs)["log"].alias("logs")
    )


def _build_features(origins: DataFrame, horizon: int) -> DataFrame:
    """Compute ``trend`` and ``season`` for each day ``ahead`` of index ``origin``, without lookahead."""
    if not 1 <= horizon <= DAYS_PER_YEAR:
        raise ValueError(f"the horizon must be from 1 to {DAYS_PER_YEAR} days")
    lagged_origin = f"origin - {DAYS_PER_YEAR} * back"
    sum_changes = f"(total, back) -> total + logs[{lagged_origin} + ahead] - logs[{lagged_origin}]"
    lookback = f"{DAYS_PER_YEAR} * years"
    return (
        origins.withColumn("years", F.expr(f"int(origin div {DAYS_PER_YEAR})"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn(
            "trend",
            F.expr(
                f"IF(years > 0, ahead * (logs[origin] - logs[origin - {lookback}]) / ({lookback}), 0)"
            ),
        )
        .withColumn(
            "season",
            F.expr(
                f"IF(years > 0, aggregate(sequence(1, years), 0D, {sum_changes}) / years - trend, 0)"
            ),
        )
    )


def fit_weights(histories: DataFrame, horizon: int = HORIZON_DAYS) -> dict[str, float]:
    """Fit each feature's weight. Insufficient history gives zero weights and a flat forecast."""
    last_origin = f"size(logs) - 1 - {horizon}"
    origins = histories.filter(f"{last_origin} >= {DAYS_PER_YEAR}").withColumn(
        "origin",
        F.expr(
            f"explode(sequence({last_origin}, {DAYS_PER_YEAR}, -{BACKTEST_STEP_DAYS}))"
        ),
    )
    backtests = _build_features(origins, horizon).withColumn(
        "outcome", F.expr("logs[origin + ahead] - logs[origin]")
    )
    dot_products = [
        f"coalesce(sum({a} * {b}), 0)"
        for a in FEATURE_COLUMNS
        for b in (*FEATURE_COLUMNS, "outcome")
    ]
    sums = np.array(backtests.selectExpr(*dot_products).first()).reshape(
        len(FEATURE_COLUMNS), -1
    )
    weights = np.linalg.lstsq(sums[:, :-1], sums[:, -1])[0].clip(0, 1)
    return dict(zip(FEATURE_COLUMNS, weights.tolist(), strict=True))


def forecast_levels(
    histories: DataFrame,
    cutoff: date,
    weights: dict[str, float],
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return ``(category_id, date, forecast, last_level)`` for ``horizon`` days after ``cutoff``."""
    last_level = F.expr("exp(logs[origin])")
    log_change = sum(F.col(feature) * weight for feature, weight in weights.items())
    return _build_features(
        histories.withColumn("origin", F.size("logs") - 1), horizon
    ).select(
        "category_id",
        F.date_add(F.lit(cutoff), "ahead").alias("date"),
        (last_level * F.exp(log_change)).alias("forecast"),
        last_level.alias("last_level"),
    )
