"""Anomaly detection that separates erroneous quotes from real price changes.

A permanent change is consistent with later prices, while an error deviates from both earlier and
later prices. Short promotions deviate in the same way, and their depth and frequency vary by
category and season. Each leaf therefore gets a mixture model of quote deviations: normal dips and
peaks, whose magnitudes are exponentially distributed with one scale per calendar month, and rare
errors of any magnitude. A quote's score is the posterior probability of the error component.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import log_ratio
from pricetide.operators.categories import get_min_leaf_per_product
from pricetide.operators.frames import repartition_across_cores
from pricetide.operators.panel import (
    first_daily_price,
    filter_positive_prices,
    product_window,
)
from pricetide.session import pickle_module_by_value
from pricetide.sources.storage import materialize

pickle_module_by_value(__name__)

NUM_SEASONS = 12
DEVIATION_BIN_WIDTH = 0.01
EM_ITERATIONS = 25
# Errors are assumed to be log-uniform within a factor of 1000 in either direction.
ERROR_DENSITY = 1 / (2 * log(1000))
# Priors and their pseudo-counts. They stabilise estimates for leaves and months with little data.
PRIOR_SCALE, PRIOR_SCALE_WEIGHT = 0.15, 10
PRIOR_ERROR_SHARE = 0.001
PRIOR_ERROR_WEIGHT = 1000
PRIOR_SEASON_WEIGHT = 50
# A quote is compared with this many of its product's priced days on either side.
NUM_NEIGHBOURS = 3
# Placeholder category for products outside the basket, which share one model.
UNKNOWN_LEAF_ID = -1
QUOTE_COLUMNS = [
    "row_id",
    "category_id",
    "product_id",
    "date",
    "price",
    "expected_price",
]


def _compute_reference_prices(daily: DataFrame) -> DataFrame:
    """Return the ``low`` and ``high`` median of the neighbouring days' prices per product-day.

    The current day is excluded, so an error cannot mask itself and two consecutive errors cannot
    mask each other. At a permanent change, the two medians bracket the change. A product with a
    single day falls back to that day's first price, but only if the day has multiple quotes.
    """
    window = product_window()
    neighbours = (
        F.lag("price", n).over(window)
        for n in range(-NUM_NEIGHBOURS, NUM_NEIGHBOURS + 1)
        if n
    )
    fallback = "IF(quotes > 1, price, NULL)"
    return daily.withColumn(
        "around", F.array_sort(F.array_compact(F.array(*neighbours)))
    ).selectExpr(
        "product_id",
        "date",
        f"coalesce(get(around, int((size(around) - 1) / 2)), {fallback}) AS low",
        f"coalesce(get(around, int(size(around) / 2)), {fallback}) AS high",
    )


def compute_quote_deviations(
    prices: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return each positive quote with its ``expected_price`` and its log ``deviation`` from it.

    The expected price is the quote clamped to the reference price range. Both columns are null for
    a product with only one quote. Each product is assigned to its leaf with the smallest id.
    """
    quotes = filter_positive_prices(prices).select(
        "row_id", "product_id", "date", "price"
    )
    reference = _compute_reference_prices(first_daily_price(quotes))
    reference = reference.join(
        get_min_leaf_per_product(products, leaves), "product_id", "left"
    )
    # Materialize so that adaptive query execution can split skewed product-days in the join.
    reference = materialize(
        reference.fillna(UNKNOWN_LEAF_ID, ["category_id"]), "usual-prices"
    )
    clamped_price = F.expr("IF(low IS NULL, NULL, greatest(low, least(high, price)))")
    return (
        quotes.join(reference, ["product_id", "date"])
        .withColumn("expected_price", clamped_price)
        .select(QUOTE_COLUMNS)
        .withColumn("deviation", log_ratio(F.col("price"), F.col("expected_price")))
    )


def _with_season_and_direction(deviations: DataFrame) -> DataFrame:
    return deviations.withColumns(
        {"season": F.month("date"), "is_peak": F.col("deviation") > 0}
    )


def _fit_leaf_mixture(cells: pd.DataFrame) -> pd.DataFrame:
    """Run expectation-maximisation on a leaf's histogram, indexing arrays by season and direction."""
    quote_counts = np.bincount(cells["season"] - 1, cells["count"], NUM_SEASONS)[
        :, None
    ]
    nonzero_bins = cells[cells["size"] > 0]
    index = (
        nonzero_bins["season"].to_numpy() - 1,
        nonzero_bins["is_peak"].to_numpy().astype(int),
    )
    size = nonzero_bins["size"].to_numpy()
    count = nonzero_bins["count"].to_numpy()

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        sums = np.zeros((NUM_SEASONS, 2))
        np.add.at(sums, index, values)
        return sums

    share = np.full((NUM_SEASONS, 2), 0.5)
    scale = np.full((NUM_SEASONS, 2), PRIOR_SCALE)
    error_share = PRIOR_ERROR_SHARE
    for _ in range(EM_ITERATIONS):
        density = share[index] / scale[index] * np.exp(-size / scale[index])
        inliers = count * density / (density + error_share * ERROR_DENSITY)
        inlier_counts = sum_by_group(inliers)
        size_sums = sum_by_group(inliers * size)

        leaf_share = (inlier_counts.sum(axis=0) + 1) / (quote_counts.sum() + 3)
        leaf_scale = _smoothed_mean(
            size_sums.sum(axis=0),
            inlier_counts.sum(axis=0),
            PRIOR_SCALE,
            PRIOR_SCALE_WEIGHT,
        )
        share = _smoothed_mean(
            inlier_counts, quote_counts, leaf_share, PRIOR_SEASON_WEIGHT
        )
        scale = _smoothed_mean(size_sums, inlier_counts, leaf_scale, PRIOR_SCALE_WEIGHT)
        error_count = (count - inliers).sum()
        error_share = _smoothed_mean(
            error_count, quote_counts.sum(), PRIOR_ERROR_SHARE, PRIOR_ERROR_WEIGHT
        )

    season, is_peak = np.indices(share.shape).reshape(2, -1)
    return pd.DataFrame(
        {
            "category_id": cells["category_id"].iloc[0],
            "season": season + 1,
            "is_peak": is_peak.astype(bool),
            "share": share.ravel(),
            "scale": scale.ravel(),
            "error_share": error_share,
        }
    )


def _smoothed_mean(total, count, prior, prior_weight: float):
    """Return the mean ``total / count``, shrunk towards ``prior``."""
    return (total + prior * prior_weight) / (count + prior_weight)


def fit_repricing_model(deviations: DataFrame) -> DataFrame:
    """Fit the mixture parameters per leaf, calendar month and direction.

    Quotes are first aggregated into a bounded-size histogram per leaf, which is fitted in pandas.
    """
    binned_size = F.ceil(F.abs("deviation") / DEVIATION_BIN_WIDTH) * DEVIATION_BIN_WIDTH
    id_type = dict(deviations.dtypes)["category_id"]
    params_schema = (
        "season int, is_peak boolean, share double, scale double, error_share double"
    )
    bin_keys = ["category_id", "season", "is_peak", binned_size.alias("size")]
    observations = _with_season_and_direction(deviations.dropna(subset="deviation"))
    return (
        repartition_across_cores(observations.groupBy(bin_keys).count(), "category_id")
        .groupBy("category_id")
        .applyInPandas(_fit_leaf_mixture, f"category_id {id_type}, {params_schema}")
    )


def rank_quotes(
    deviations: DataFrame, model: DataFrame, min_probability: float = 0
) -> DataFrame:
    """Score quotes and sort them by descending ``error_probability``.

    A quote with no reference price gets the prior probability. Quotes that score below
    ``min_probability`` are filtered out.
    """
    log_odds = f"""CASE
        WHEN deviation IS NULL THEN {log(PRIOR_ERROR_SHARE / (1 - PRIOR_ERROR_SHARE))}D
        WHEN deviation = 0 THEN ln(error_share * {ERROR_DENSITY * DEVIATION_BIN_WIDTH}D)
        ELSE ln(error_share * {ERROR_DENSITY}D * scale / share) + abs(deviation) / scale END"""
    return (
        _with_season_and_direction(deviations)
        .join(model, ["category_id", "season", "is_peak"], "left")
        .select(*QUOTE_COLUMNS, F.expr(log_odds).alias("log_odds"))
        .withColumn("error_probability", F.expr("1 / (1 + exp(-log_odds))"))
        .where(F.col("error_probability") >= min_probability)
        .orderBy(F.desc("log_odds"), "row_id")
    )
