"""Generic DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec, offset: int = 1) -> WindowSpec:
    """Return the window frame from the first row through ``offset`` rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -offset)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition, preserving the ordering to avoid a second sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_across_cores(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition to the default parallelism, for compute-heavy steps on small inputs.

    Spark sizes tasks by bytes alone and would run such a step in very few tasks. Use this for
    data bounded by the category tree and calendar; use :func:`task_count` if it grows with the input.
    """
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *key_cols
    )


def task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return the task count needed to use every core with at most ``max_per_task`` work per task."""
    return max(spark.sparkContext.defaultParallelism, ceil(total_work / max_per_task))


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Map-side deduplication prevents hot keys from causing skew."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_costly_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters use them.

    Catalyst inlines a regular column's expression into every filter that references it, which
    would repeat regex matching or decoding. It does not inline generator output.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def split_lines_in_blocks(
    texts: DataFrame,
    key_col: str,
    text_col: str,
    block_size: int,
    separator: str = "\n",
) -> DataFrame:
    """Explode a text column into one row per ``line``, with a 1-based ``line_no``.

    To distribute a long text across tasks, it is shuffled as a few large rows, one per ``block``
    of lines, before being exploded. ``is_long`` flags texts that fill at least one block.
    """
    other_cols = texts.drop(text_col).columns
    starts_sql = f"sequence(1, size(lines), {block_size})"
    blocks_sql = f"posexplode(transform({starts_sql}, start -> slice(lines, start, {block_size})))"
    return (
        with_costly_columns(
            texts.dropna(subset=text_col), lines=F.split(text_col, separator)
        )
        .selectExpr(*other_cols, f"{blocks_sql} AS (block, lines)")
        .repartition(key_col, "block")
        .transform(
            with_costly_columns,
            is_long=F.expr(f"block > 0 OR size(lines) = {block_size}"),
        )
        .selectExpr(
            *other_cols, "block", "is_long", "posexplode_outer(lines) AS (place, line)"
        )
        .withColumn("line_no", F.expr(f"block * {block_size} + place + 1"))
        .drop("place")
    )


def with_previous_non_null(
    rows: DataFrame, group_col: str, order_col: str, **values: Column
) -> DataFrame:
    """Add the last non-null value from the group's preceding rows for each of ``values``.

    This is a running window that scales to groups of any size. The input must be split into
    bounded blocks, numbered by ``block``. Each block is scanned independently, and only one summary
    row per block is carried forward. Groups where ``is_long`` is false have a single block.
    """
    block_summaries = (
        rows.filter("is_long")
        .groupBy(group_col, "block")
        .agg(
            *(
                F.max_by(value, F.when(value.isNotNull(), F.col(order_col))).alias(name)
                for name, value in values.items()
            )
        )
    )
    block_window = Window.partitionBy(group_col).orderBy("block")
    previous_block_values = block_summaries.select(
        group_col,
        F.lead("block").over(block_window).alias("block"),
        *(
            F.last(name, True).over(running_frame(block_window)).alias(name)
            for name in values
        ),
    ).filter("block IS NOT NULL")
    preceding_window = preceding_frame(
        Window.partitionBy(group_col, "block").orderBy(order_col)
    )
    filled_cols = {
        name: F.coalesce(F.last(value, True).over(preceding_window), name)
        for name, value in values.items()
    }
    joined = rows.join(previous_block_values, [group_col, "block"], "left")
    return joined.withColumns(filled_cols).drop("block", "is_long")
