"""DuckDB SQL for the jobs that reshape the price history."""

from pricetide.plans.shared_sql import (
    END,
    KNOWN_DAILY,
    LEVEL_LEAVES,
    MONTH,
    POSITIVE_DAILY,
    START,
    STRUCTURE_LEAVES,
    dense_panel_sql,
)

FIRST_DAILY_PRICE = """
SELECT product_id, price_date AS date, row_id, price, count(*) OVER day AS quotes
FROM prices WHERE price IS NOT NULL
WINDOW day AS (PARTITION BY product_id, price_date)
QUALIFY row_id = min(row_id) OVER day
"""

FORWARD_FILL = f"""
SELECT product_id, date, price, observed_date, previous AS previous_price
FROM ({dense_panel_sql(KNOWN_DAILY)})
"""

CONSECUTIVE_DAY_PAIRS = f"""
SELECT category_id, product_id, date, count(*) AS listings, previous AS previous_price, price
FROM ({dense_panel_sql(KNOWN_DAILY)}) JOIN products USING (product_id)
JOIN ({LEVEL_LEAVES}) USING (category_id)
WHERE previous > 0 AND price >= 0 GROUP BY ALL
"""

_DAY_COLUMNS = ", ".join(
    f"max(price) FILTER (day(date) = {day}) AS d{day:02d}" for day in range(1, 32)
)
PRICE_MATRIX = f"SELECT product_id, {MONTH} AS month, {_DAY_COLUMNS} FROM ({KNOWN_DAILY}) GROUP BY ALL"


def _collapse_runs_sql(daily_sql: str, column: str) -> str:
    return f"""
    SELECT product_id, min(date) AS valid_from, lead(min(date)) OVER history - 1 AS valid_to,
           {column}, lag({column}) OVER history AS previous_{column}, count(*) AS observations
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
                  - row_number() OVER (PARTITION BY product_id, {column} ORDER BY date) AS run
        FROM ({daily_sql})
    )
    GROUP BY product_id, {column}, run
    WINDOW history AS (PARTITION BY product_id ORDER BY min(date))
    """


PRICE_SPELLS = _collapse_runs_sql(POSITIVE_DAILY, "price")

_DAILY_CATEGORIES = """
SELECT product_id, price_date AS date, arg_min(category_id, row_id) AS category_id
FROM prices GROUP BY ALL
"""
PRODUCT_CATEGORY_HISTORY = f"""
SELECT product_id, valid_from, valid_to, category_id, observations AS quoted_days,
       EXISTS (SELECT 1 FROM products p
               WHERE p.product_id = r.product_id AND p.category_id = r.category_id) AS listed
FROM ({_collapse_runs_sql(_DAILY_CATEGORIES, "category_id")}) r
"""

TWO_PERIOD_PRICES = f"""
SELECT *, CASE WHEN base_price > 0 AND report_price >= 0
               THEN report_price::DOUBLE / base_price::DOUBLE END AS ratio
FROM (
    SELECT product_id, max(price) FILTER (price_date = {START}) AS base_price,
           max(price) FILTER (price_date = {END}) AS report_price
    FROM prices WHERE price_date IN ({START}, {END}) GROUP BY product_id
)
"""

BASKET_PRODUCTS = f"""
WITH leaves AS (
    SELECT 'level' AS leaf_rule, * FROM ({LEVEL_LEAVES})
    UNION ALL SELECT 'structure', * FROM ({STRUCTURE_LEAVES})
), bases AS (SELECT product_id, price AS base_price FROM ({KNOWN_DAILY}) WHERE date = {START})
SELECT leaf_rule, product_id, category_id, count(*) AS listings, weight, base_price
FROM products JOIN leaves USING (category_id) LEFT JOIN bases USING (product_id) GROUP BY ALL
"""
