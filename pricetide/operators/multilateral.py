"""Multilateral monthly indices, which compare all months of a leaf category at once.

GEKS, the time-product-dummy method and Geary-Khamis each depend on the products only through
a few month-by-month matrices of the form "sum over products of x[s] * y[t]". Each task computes
partial sums for its partition by matrix multiplication, Spark aggregates the partial sums, and
each leaf is then solved exactly from its totals. A leaf's products never have to be collected
on one node, and no step requires iterative passes over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import month_number
from pricetide.operators.categories import join_leaf_categories
from pricetide.operators.frames import repartition_across_cores
from pricetide.session import pickle_module_by_value

pickle_module_by_value(__name__)

ROLLING_MONTHS = 13

# Takes a leaf's month numbers and square cross-sum matrices; returns a count and level per month.
Solver = Callable[..., tuple[np.ndarray, np.ndarray]]


def _month_cross_sums(
    panel: DataFrame,
    products: DataFrame,
    leaves: DataFrame,
    terms: dict[str, tuple[str, str]],
) -> DataFrame:
    """Count ``shared`` products and sum the ``terms`` for each leaf and month pair ``(s, t)``.

    Each term is a pair of ``panel`` columns to multiply: the first from month s and the second
    from month t. The special name ``one`` is the constant 1.
    """
    columns = sorted({name for pair in terms.values() for name in pair} - {"one"})
    terms = {"shared": ("one", "one"), **terms}
    cells = F.collect_list(F.struct(month_number().alias("month"), *columns))
    histories = panel.groupBy("product_id").agg(cells.alias("cells"))
    histories = join_leaf_categories(histories, products, leaves).select(
        "category_id", *(f"cells.{name}" for name in ["month", *columns])
    )

    def compute_partial_sums(category_id, pdf: pd.DataFrame) -> pd.DataFrame:
        months, col_idx = np.unique(
            np.concatenate(pdf["month"].to_numpy()), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(pdf)), pdf["month"].map(len))
        dense = {name: np.zeros((len(pdf), len(months))) for name in ["one", *columns]}
        for name, matrix in dense.items():
            matrix[row_idx, col_idx] = (
                1.0 if name == "one" else np.concatenate(pdf[name].to_numpy())
            )
        totals = {name: dense[x].T @ dense[y] for name, (x, y) in terms.items()}
        s, t = np.nonzero(totals["shared"])
        keys = {"category_id": category_id, "s": months[s], "t": months[t]}
        return pd.DataFrame(
            keys | {name: total[s, t] for name, total in totals.items()}
        )

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.concat(
                    compute_partial_sums(*group)
                    for group in batch.groupby("category_id")
                )

    id_type = dict(histories.dtypes)["category_id"]
    schema = f"category_id {id_type}, s int, t int, " + ", ".join(
        f"{name} double" for name in terms
    )
    return (
        histories.sortWithinPartitions("category_id")
        .mapInPandas(aggregate_batches, schema)
        .groupBy("category_id", "s", "t")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )


def _solve_per_leaf(
    cross_sums: DataFrame, solver: Solver, count_name: str, count_type: str = "bigint"
) -> DataFrame:
    """Apply ``solver`` per leaf and return ``(category_id, month, <count_name>, index_level)``."""
    sum_columns = [
        name for name in cross_sums.columns if name not in ("category_id", "s", "t")
    ]

    def solve_leaf(pdf: pd.DataFrame) -> pd.DataFrame:
        months = np.unique(pdf["s"])
        s = np.searchsorted(months, pdf["s"])
        t = np.searchsorted(months, pdf["t"])
        matrices = {name: np.zeros((len(months), len(months))) for name in sum_columns}
        for name, matrix in matrices.items():
            matrix[s, t] = pdf[name]
        counts, levels = solver(months, **matrices)
        leaf_id = pdf["category_id"].iloc[0]
        return pd.DataFrame(
            {"category_id": leaf_id, "s": months, "support": counts, "level": levels}
        )

    id_type = dict(cross_sums.dtypes)["category_id"]
    return (
        repartition_across_cores(cross_sums, "category_id")
        .groupBy("category_id")
        .applyInPandas(
            solve_leaf, f"category_id {id_type}, s int, support double, level double"
        )
        .selectExpr(
            "category_id",
            "make_date((s - 1) div 12, (s - 1) % 12 + 1, 1) AS month",
            f"CAST(support AS {count_type}) AS {count_name}",
            "nanvl(level, NULL) AS index_level",
        )
    )


def _find_connected_months(shared: np.ndarray) -> np.ndarray:
    """Return the indices of later months reachable from the first through shared products."""
    reached = np.arange(len(shared)) == 0
    while (expanded := shared[reached].any(axis=0)).sum() > reached.sum():
        reached = expanded
    return np.flatnonzero(reached)[1:]


def _solve_with_fixed_base(
    coefficients: np.ndarray, rhs: np.ndarray, base_value: float, shared: np.ndarray
) -> np.ndarray:
    """Solve ``coefficients @ x = rhs`` with ``x[0] = base_value``. Disconnected months get NaN."""
    connected = _find_connected_months(shared)
    solution = np.full(len(coefficients), np.nan)
    solution[0] = base_value
    solution[connected] = np.linalg.solve(
        coefficients[np.ix_(connected, connected)],
        rhs[connected] - coefficients[connected, 0] * base_value,
    )
    return solution


def _log_price_sums(
    monthly: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    panel = monthly.withColumn("log_price", F.log("price"))
    return _month_cross_sums(panel, products, leaves, {"log_sum": ("log_price", "one")})


def _bilateral_log_changes(shared: np.ndarray, log_sum: np.ndarray) -> np.ndarray:
    """Return the mean log price change of shared products per month pair, or NaN if none."""
    return (log_sum.T - log_sum) / np.where(shared > 0, shared, np.nan)


def _mean_over_bridges(comparisons: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and mean of the non-missing comparisons in each column."""
    counts = np.isfinite(comparisons).sum(axis=0)
    return counts, np.nansum(comparisons, axis=0) / np.where(counts > 0, counts, np.nan)


def _solve_geks(
    _: np.ndarray, shared: np.ndarray, log_sum: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bilateral = _bilateral_log_changes(shared, log_sum)
    bridge_counts, log_levels = _mean_over_bridges(bilateral[0][:, None] + bilateral)
    return bridge_counts, np.exp(log_levels)


def geks_index(monthly: DataFrame, products: DataFrame, leaves: DataFrame) -> DataFrame:
    """Compute the GEKS index for each leaf and month.

    The index is the geometric mean of all two-step comparisons from the leaf's first month.
    ``bridges`` counts the intermediate months for which such a comparison exists.
    """
    return _solve_per_leaf(
        _log_price_sums(monthly, products, leaves), _solve_geks, "bridges", "int"
    )


def rolling_geks_index(
    monthly: DataFrame,
    products: DataFrame,
    leaves: DataFrame,
    window: int = ROLLING_MONTHS,
) -> DataFrame:
    """Compute a rolling GEKS index with a movement splice, so past levels are never revised.

    Each month is compared with the leaf's previous priced month, using the trailing ``window``
    months (including the current one) as ``bridges``. With no bridges, the level carries forward.
    """

    def splice_movements(months: np.ndarray, shared: np.ndarray, log_sum: np.ndarray):
        bilateral = _bilateral_log_changes(shared, log_sum)
        prev_idx = np.maximum(np.arange(len(months)) - 1, 0)
        lag = months - months[:, None]
        comparisons = np.where(
            (lag >= 0) & (lag < window), bilateral[prev_idx].T + bilateral, np.nan
        )
        bridge_counts, movements = _mean_over_bridges(comparisons)
        return bridge_counts, np.exp(np.nancumsum(movements))

    return _solve_per_leaf(
        _log_price_sums(monthly, products, leaves), splice_movements, "bridges", "int"
    )


def _solve_time_product_dummy(
    _: np.ndarray, shared: np.ndarray, overlap: np.ndarray, deviation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = shared.diagonal()
    effects = _solve_with_fixed_base(
        np.diag(counts) - overlap, deviation.diagonal(), 0.0, shared
    )
    return counts, np.exp(effects)


def time_product_dummy_index(
    monthly: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Compute the index from a least-squares fit of log prices on product and month effects.

    Demeaning each product's log prices eliminates the product effects and leaves one normal
    equation per month. The index levels are the exponentiated month effects.
    """
    by_product = Window.partitionBy("product_id")
    log_price = F.log("price")
    panel = monthly.withColumns(
        {
            "month_share": 1 / F.count("*").over(by_product),
            "centred": log_price - F.avg(log_price).over(by_product),
        }
    )
    terms = {"overlap": ("month_share", "one"), "deviation": ("centred", "one")}
    sums = _month_cross_sums(panel, products, leaves, terms)
    return _solve_per_leaf(sums, _solve_time_product_dummy, "priced_products")


def _solve_geary_khamis(
    _: np.ndarray, shared: np.ndarray, flow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    off_diagonal = flow - np.diag(flow.diagonal())
    coefficients = np.diag(off_diagonal.sum(axis=0)) - off_diagonal
    deflators = _solve_with_fixed_base(coefficients, np.zeros(len(flow)), 1.0, shared)
    return shared.diagonal(), 1 / deflators


def geary_khamis_index(
    sales: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Compute the Geary-Khamis index for each leaf and month.

    Each level equates deflated spending with the units sold valued at their mean deflated prices.
    Substituting out those reference prices makes the equations linear in the inverse levels.
    """
    quantity = F.col("quantity")
    panel = sales.withColumns(
        {
            "quantity_share": quantity
            / F.sum(quantity).over(Window.partitionBy("product_id")),
            "spending": quantity * F.col("price"),
        }
    )
    sums = _month_cross_sums(
        panel, products, leaves, {"flow": ("quantity_share", "spending")}
    )
    return _solve_per_leaf(sums, _solve_geary_khamis, "sold_products")
