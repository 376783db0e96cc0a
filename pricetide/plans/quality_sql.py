"""DuckDB SQL for the data quality checks on the stored tables."""

from pricetide.plans.shared_sql import (
    CALENDAR,
    LEAF_PRODUCTS,
    LEVEL_LEAVES,
    POSITIVE_DAILY,
    STRUCTURE_LEAVES,
    VALID_LINES,
    dense_panel_sql,
)

PREVIEW_CATEGORIES = """
SELECT category_id, parent, weight, hierarchy, count(*) OVER () AS all_nodes,
       count(*) FILTER (hierarchy = 3) OVER () AS leaf_nodes
FROM categories ORDER BY category_id LIMIT 5
"""

TABLE_COUNTS = f"""
SELECT 'all_nodes' AS measure, count(*) AS total FROM categories
UNION ALL SELECT 'leaf_nodes', count(*) FROM ({LEVEL_LEAVES})
UNION ALL SELECT 'product_rows', count(*) FROM products
UNION ALL SELECT 'price_rows', count(*) FROM prices
UNION ALL SELECT 'raw_lines', count(*) FROM price_drops
UNION ALL SELECT 'clean_lines', count(*) FROM ({VALID_LINES})
"""

_KNOWN_CATEGORIES = "(SELECT category_id FROM categories)"
_VIOLATING_ROWS_BY_RULE = {
    "prices_duplicate_key": (
        "prices QUALIFY row_number() OVER (PARTITION BY price_date, product_id) > 1"
    ),
    "prices_negative_price": "prices WHERE price < 0",
    "prices_long_name": "prices WHERE length(product_name) > 50",
    "prices_unknown_product": "prices WHERE product_id NOT IN (SELECT product_id FROM products)",
    "prices_unknown_category": f"prices WHERE category_id NOT IN {_KNOWN_CATEGORIES}",
    "prices_non_leaf_category": "prices JOIN categories USING (category_id) WHERE hierarchy <> 3",
    "products_duplicate_key": "products QUALIFY row_number() OVER (PARTITION BY product_id) > 1",
    "products_unknown_category": (
        f"products WHERE category_id IS NULL OR category_id NOT IN {_KNOWN_CATEGORIES}"
    ),
    "categories_duplicate_key": (
        "categories QUALIFY row_number() OVER (PARTITION BY category_id) > 1"
    ),
    "categories_long_name": "categories WHERE length(category_name) > 50",
    "categories_unknown_parent": (
        f"categories WHERE parent <> -1 AND parent NOT IN {_KNOWN_CATEGORIES}"
    ),
    "missing_required_value": """
        prices WHERE price_date IS NULL OR product_id IS NULL OR category_id IS NULL
        UNION ALL SELECT 1 FROM categories
        WHERE category_id IS NULL OR category_name IS NULL OR hierarchy IS NULL""",
}
VALIDATE_INPUTS = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) AS violations FROM (SELECT 1 FROM {violations_sql})"
    for rule, violations_sql in _VIOLATING_ROWS_BY_RULE.items()
)

_WEIGHT_TOTALS = """
count(*) FILTER (weight IS NULL) AS null_weights,
coalesce(sum(weight), 0)::DECIMAL(18,4) AS total_weight,
abs(coalesce(sum(weight), 0) - 1) <= 0.00101 AS ok
"""
LEAF_WEIGHT_CHECK = f"""
SELECT 'level' AS leaf_rule, count(*) AS leaves, {_WEIGHT_TOTALS} FROM ({LEVEL_LEAVES})
UNION ALL SELECT 'structure', count(*), {_WEIGHT_TOTALS} FROM ({STRUCTURE_LEAVES})
"""

LEVEL_WEIGHT_CHECK = f"""
SELECT hierarchy, count(*) AS nodes, {_WEIGHT_TOTALS} FROM categories GROUP BY hierarchy
"""

DUPLICATE_PRICE_KEYS = """
SELECT *, coalesce(first_price <> max_price, false) AS rule_matters
FROM (
    SELECT product_id, price_date AS date, count(*) AS quotes,
           count(DISTINCT price) AS distinct_prices,
           first(price ORDER BY row_id) FILTER (price IS NOT NULL) AS first_price,
           min(price) AS min_price, max(price) AS max_price
    FROM prices GROUP BY ALL HAVING count(*) > 1
)
"""

DAILY_COVERAGE = f"""
WITH listed AS ({LEAF_PRODUCTS}),
panel AS (
    SELECT *, date - observed_date AS age FROM ({dense_panel_sql(POSITIVE_DAILY)})
    WHERE product_id IN (SELECT product_id FROM listed)
), ages AS (
    SELECT date, count(*) FILTER (age = 0) AS quoted, count(*) FILTER (age > 0) AS carried,
           count(*) FILTER (age > 30) AS stale
    FROM panel GROUP BY date
), weights AS (
    SELECT date, sum(weight) AS weight
    FROM (SELECT DISTINCT date, category_id FROM panel JOIN listed USING (product_id) WHERE age = 0)
    JOIN categories USING (category_id) GROUP BY date
), volumes AS (SELECT price_date AS date, count(*) AS price_rows FROM prices GROUP BY ALL)
SELECT date, coalesce(price_rows, 0) AS price_rows, coalesce(quoted, 0) AS quoted_products,
       coalesce(carried, 0) AS carried_products, coalesce(stale, 0) AS stale_products,
       coalesce(weight, 0)::DECIMAL(18,4) AS quoted_weight
FROM ({CALENDAR}) LEFT JOIN volumes USING (date) LEFT JOIN ages USING (date)
LEFT JOIN weights USING (date)
"""

PRICE_OUTLIERS = f"""
WITH daily AS ({POSITIVE_DAILY}),
middles AS (
    SELECT product_id, sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1] AS twice_median
    FROM (SELECT product_id, list(price ORDER BY price) AS sorted FROM daily GROUP BY product_id)
    WHERE len(sorted) >= 5
)
SELECT product_id, date, price, twice_median::DOUBLE / 2 AS median_price,
       CASE WHEN 2 * price > twice_median THEN 'high' ELSE 'low' END AS direction
FROM daily JOIN middles USING (product_id)
WHERE 2 * price > 3 * twice_median OR 6 * price < twice_median
"""
