"""Parse statistical classifications from text and validate the extracted entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import taxonomy as line_parts
from pricetide.functions.dates import month_start
from pricetide.functions.taxonomy import MAX_LEVEL, code_level
from pricetide.operators.categories import LEAF_LEVEL, join_leaf_categories
from pricetide.operators.frames import (
    first_per_key,
    split_lines_in_blocks,
    union_all,
    with_previous_non_null,
)
from pricetide.operators.panel import filter_positive_prices
from pricetide.period import Period
from pricetide.sources.storage import materialize

ENTRY_COLUMNS = ["code", "name", "unit", "required", "level", "parent_code"]
DIGITS_PER_LEVEL = 2
LINES_PER_BLOCK = 8192
DOC_IDS_PER_BLOCK = 65_536


def taxonomy_lines(docs_df: DataFrame, block_size: int = LINES_PER_BLOCK) -> DataFrame:
    """Return entry lines with their ``block``, ``line_no``, ``code`` and ``level``."""
    line = F.col("line")
    return (
        split_lines_in_blocks(docs_df, "doc_id", "doc_text", block_size)
        .filter(line_parts.is_entry(line))
        .withColumn("code", line_parts.extract_code(line))
        .withColumn("level", code_level(F.col("code")))
    )


def parse_fields(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed ``name``, ``unit`` and ``required`` product count."""
    fields = F.col("fields")
    name, required_count = line_parts.extract_name_and_required_count(fields)
    return (
        lines_df.withColumn("fields", line_parts.split_fields(F.col("line")))
        .withColumns(
            {
                "name": name,
                "unit": line_parts.extract_unit(fields),
                "required": required_count,
            }
        )
        .drop("line", "fields")
    )


def resolve_parents(lines_df: DataFrame) -> DataFrame:
    """Add ``parent_code`` from the nearest preceding entry with a smaller level.

    The parent is null unless that entry is exactly one level up.
    """
    level = F.col("level")
    ancestor_columns = {
        f"nearest_{ancestor_level}": F.when(level <= ancestor_level, F.col("code"))
        for ancestor_level in range(1, MAX_LEVEL)
    }
    candidate_parent = F.col("above")
    return (
        with_previous_non_null(lines_df, "doc_id", "line_no", **ancestor_columns)
        .withColumn("above", F.get(F.array(*ancestor_columns), level - 2))
        .withColumn(
            "parent_code",
            F.when(code_level(candidate_parent) == level - 1, candidate_parent),
        )
        .drop("above", *ancestor_columns)
    )


def extract_taxonomy(
    docs_df: DataFrame, block_size: int = LINES_PER_BLOCK
) -> DataFrame:
    """Parse each ``(doc_id, doc_text)`` into one row per coded line, preserving other columns."""
    # The block join implies this null filter. Making it explicit lets both sides of the join
    # reuse one scan and shuffle.
    lines_df = taxonomy_lines(docs_df.filter("doc_id IS NOT NULL"), block_size)
    entries_df = parse_fields(resolve_parents(lines_df))
    return entries_df.select(
        *docs_df.drop("doc_text").columns, "line_no", *ENTRY_COLUMNS
    )


def taxonomy_audit(docs_df: DataFrame) -> DataFrame:
    """Count entries, duplicate codes, orphans and parent prefix mismatches per document."""
    prefix_length = f"{DIGITS_PER_LEVEL} * (level - 1)"
    code_metrics_df = (
        extract_taxonomy(docs_df)
        .groupBy("doc_id", "code")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count(*) - 1 AS repeated_codes"),
            F.expr("count_if(level > 1 AND parent_code IS NULL) AS orphans"),
            F.count_if(
                F.expr(
                    f"left(code, {prefix_length}) <> left(parent_code, {prefix_length})"
                )
            ).alias("wrong_parents"),
            F.expr("min_by(required, line_no) AS required_total"),
        )
    )
    metric_columns = code_metrics_df.drop("doc_id", "code").columns
    return (
        union_all([code_metrics_df, docs_df.select("doc_id")])
        .groupBy("doc_id")
        .agg(
            *(
                F.expr(f"try_sum(coalesce({name}, 0)) AS {name}")
                for name in metric_columns
            )
        )
    )


def taxonomy_changes(docs_df: DataFrame) -> DataFrame:
    """Return the codes added, removed or changed between consecutive editions of each scheme."""
    entries_df = first_per_key(extract_taxonomy(docs_df), ["doc_id", "code"], "line_no")
    entries_df = materialize(entries_df, "taxonomy-entries")
    block_expr = f"doc_id div {DOC_IDS_PER_BLOCK} AS block"
    editions_df = entries_df.selectExpr("scheme_id", "doc_id", block_expr).distinct()
    editions_df = editions_df.withColumn("is_long", F.lit(True))
    editions_df = with_previous_non_null(
        editions_df, "scheme_id", "doc_id", previous_doc_id=F.col("doc_id")
    )
    editions_df = materialize(editions_df.dropna(), "editions")

    def join_edition_entries(doc_column: str, alias: str) -> DataFrame:
        details = F.struct("name", "unit", "required", "parent_code").alias(alias)
        details_df = entries_df.select(
            F.col("doc_id").alias(doc_column), "code", details
        )
        return details_df.join(editions_df, doc_column)

    join_keys = ["doc_id", "code", "scheme_id", "previous_doc_id"]
    return (
        join_edition_entries("previous_doc_id", "old")
        .join(join_edition_entries("doc_id", "new"), join_keys, "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            *join_keys,
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            "old.name AS old_name",
            "new.name AS new_name",
            "old.required AS old_required",
            "new.required AS new_required",
        )
    )


def required_per_leaf(docs_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Return the required product count per leaf from each scheme's latest edition with entries."""
    has_entries = F.exists(F.split("doc_text", "\n"), line_parts.is_entry)
    latest_docs_df = first_per_key(
        docs_df.filter(has_entries), ["scheme_id"], F.desc("doc_id")
    )
    prefix_length = DIGITS_PER_LEVEL * LEAF_LEVEL
    leaf_codes_df = leaves_df.selectExpr(
        "category_id", f"left(string(category_id), {prefix_length}) AS branch"
    )
    return (
        parse_fields(taxonomy_lines(latest_docs_df))
        .groupBy("scheme_id", "code")
        .agg(F.min_by("required", "line_no").alias("required"))
        .groupBy("scheme_id", F.expr(f"left(code, {prefix_length}) AS branch"))
        .agg(F.try_sum("required").alias("required"))
        .filter("required > 0")
        .join(leaf_codes_df, "branch")
        .select("scheme_id", "category_id", "required")
    )


def required_sample_check(
    docs_df: DataFrame,
    prices_df: DataFrame,
    products_df: DataFrame,
    leaves_df: DataFrame,
    period: Period,
) -> DataFrame:
    """Compare required and priced product counts for each full month overlapping the period."""
    positive_df = filter_positive_prices(
        prices_df.filter(period.whole_months().contains())
    )
    monthly_counts_df = (
        join_leaf_categories(
            positive_df.select("product_id", month_start()).distinct(),
            products_df,
            leaves_df,
        )
        .groupBy("category_id", "month")
        .count()
        .groupBy("category_id")
        .agg(F.collect_list("count").alias("counts"))
    )
    month_count = period.month_count()
    return (
        required_per_leaf(docs_df, leaves_df)
        .join(monthly_counts_df, "category_id", "left")
        .withColumn("counts", F.expr("coalesce(counts, array())"))
        .selectExpr(
            "scheme_id",
            "category_id",
            "required",
            f"IF(size(counts) < {month_count}, 0, array_min(counts)) AS fewest_products",
            f"{month_count} - size(filter(counts, priced -> priced >= required)) AS months_short",
        )
    )
