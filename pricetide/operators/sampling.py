"""Product sampling and bootstrap resampling for a two-period index.

Both take ``(category_id, product_id, ratio)`` rows. Randomness comes from seeded hashes of the
ids, so results are deterministic across reruns, task retries and input row orders.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import geometric_mean, weighted_mean
from pricetide.operators.frames import running_frame, task_count
from pricetide.session import pickle_module_by_value

pickle_module_by_value(__name__)

SEED = 20250517
SAMPLE_SIZE = 50
RESAMPLES = 2000
PRODUCTS_PER_BLOCK = 2000
BLOCKS_PER_TASK = 100
CONFIDENCE_QUANTILES = (0.025, 0.975)


def _count_products_per_leaf(ratios: DataFrame) -> DataFrame:
    return ratios.groupBy("category_id").agg(F.count("*").alias("matched"))


def sample_basket(
    ratios: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a simple random sample of up to ``size`` products from each leaf."""
    random_order = Window.partitionBy("category_id").orderBy(
        F.xxhash64(F.lit(seed), "category_id", "product_id"), "product_id"
    )
    ranked = ratios.withColumn("draw", F.row_number().over(random_order))
    return ranked.where(F.col("draw") <= size).select(
        "category_id", "product_id", "ratio"
    )


def sample_estimates(ratios: DataFrame, sample: DataFrame) -> DataFrame:
    """Estimate each leaf's index from the sample, and report the population and sample sizes."""
    estimates = sample.groupBy("category_id").agg(
        F.count("*").alias("sampled"), geometric_mean(F.col("ratio")).alias("estimate")
    )
    return _count_products_per_leaf(ratios).join(estimates, "category_id")


def count_draws_below(
    position: int, size: int, resamples: int, seed: int
) -> np.ndarray:
    """Count the draws below ``position`` in each resample of ``size`` draws from ``size`` products.

    The range is repeatedly bisected towards ``position``, with a binomial split of the draws at
    each step. Each split is seeded by its bounds, so all blocks of a leaf compute the same splits
    without coordination, and their counts form a single multinomial sample.
    """
    low, high = 0, size
    below = np.zeros(resamples, np.int64)
    in_range = np.full(resamples, size)
    while low < position < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        in_lower_half = rng.binomial(in_range, (middle - low) / (high - low))
        if position < middle:
            high, in_range = middle, in_lower_half
        else:
            low = middle
            below = below + in_lower_half
            in_range = in_range - in_lower_half
    return below + in_range * (position == high)


def bootstrap_interval(
    ratios: DataFrame,
    leaves: DataFrame,
    resamples: int = RESAMPLES,
    seed: int = SEED,
    block_size: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return one row with the weighted mean leaf index, its standard error and a 95% interval.

    Products are resampled with replacement within their leaf. To keep tasks small, each leaf is
    split into blocks of about ``block_size`` products, and :func:`count_draws_below` allocates
    each resample's draws to the blocks. The distribution does not depend on the block size.
    """
    leaf_sizes = _count_products_per_leaf(ratios).join(
        leaves.where("weight > 0"), "category_id"
    )
    block_id = F.pmod(F.xxhash64("product_id"), F.ceil(F.col("matched") / block_size))
    running_window = running_frame(Window.partitionBy("category_id").orderBy("block"))
    terms = ratios.join(leaf_sizes, "category_id").select(
        "category_id",
        F.col("weight").cast("double").alias("weight"),
        "matched",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "category_id"), 1).alias(
            "leaf_seed"
        ),
        block_id.alias("block"),
        (F.log("ratio") / F.col("matched")).alias("term"),
    )
    end_offsets = terms.groupBy("category_id", "block").count()
    end_offsets = end_offsets.withColumn("end", F.sum("count").over(running_window))

    def resample_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        """Return the block's partial sums of the leaf log index: observed, then per resample."""
        category_id, end, weight, leaf_size, leaf_seed = key
        block_terms = np.sort(pdf["term"].to_numpy())
        draws_below_start = count_draws_below(
            end - len(block_terms), leaf_size, resamples, leaf_seed
        )
        draws_below_end = count_draws_below(end, leaf_size, resamples, leaf_seed)
        resample_ids = np.repeat(
            np.arange(resamples), draws_below_end - draws_below_start
        )
        draws = np.random.default_rng([leaf_seed, end, end]).choice(
            block_terms, len(resample_ids)
        )
        sums = np.concatenate(
            [[block_terms.sum()], np.bincount(resample_ids, draws, resamples)]
        )
        return pd.DataFrame(
            {"category_id": [category_id], "weight": [weight], "parts": [sums]}
        )

    id_type = dict(terms.dtypes)["category_id"]
    num_partitions = task_count(
        ratios.sparkSession, ratios.count(), block_size * BLOCKS_PER_TASK
    )
    indices = (
        terms.join(end_offsets, ["category_id", "block"])
        .repartition(num_partitions, "category_id", "end")
        .groupBy("category_id", "end", "weight", "matched", "leaf_seed")
        .applyInPandas(
            resample_block, f"category_id {id_type}, weight double, parts array<double>"
        )
        .selectExpr("category_id", "weight", "posexplode(parts) AS (resample, part)")
        .groupBy("resample", "category_id", "weight")
        .agg(F.exp(F.sum("part")).alias("leaf_index"))
        .groupBy("resample")
        .agg(weighted_mean(F.col("leaf_index"), F.col("weight")).alias("cpi"))
    )
    lower, upper = CONFIDENCE_QUANTILES
    return indices.selectExpr(
        "max(cpi) FILTER (WHERE resample = 0) AS cpi",
        "stddev(cpi) FILTER (WHERE resample > 0) AS std_error",
        f"percentile(cpi, {lower}) FILTER (WHERE resample > 0) AS lower_bound",
        f"percentile(cpi, {upper}) FILTER (WHERE resample > 0) AS upper_bound",
    )
