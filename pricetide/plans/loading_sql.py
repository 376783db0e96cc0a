"""DuckDB SQL for cleaning and merging collector lines."""

from pricetide.plans.shared_sql import (
    DISTINCT_VALID_LINES,
    CLASSIFIED_LINES,
    POSITIVE_DAILY,
    VALID_LINES,
    integer_id_sql,
)

CLEAN_PRICES = f"SELECT * EXCLUDE (price_text) FROM ({VALID_LINES})"

QUARANTINE_PRICE_DROPS = f"""
SELECT DISTINCT drop_id, reason, file_name, product_id, category_id, price, change_date
FROM ({CLASSIFIED_LINES}) WHERE reason IS NOT NULL
"""

UPSERT_PRICES = f"""
WITH typed AS (
    SELECT {integer_id_sql("product_id")} AS product_id, date,
           {integer_id_sql("category_id")} AS category_id,
           product_name, TRY_CAST(price_text AS DECIMAL(12,2)) AS price, drop_id
    FROM ({VALID_LINES})
), candidates AS (
    SELECT * EXCLUDE (drop_id), true AS is_update, ~drop_id AS place FROM typed
    WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    UNION ALL
    SELECT product_id, price_date, category_id, product_name, price, false, row_id FROM prices
    WHERE price IS NOT NULL
)
SELECT product_id, date, category_id, product_name, price,
       CASE WHEN NOT is_update THEN 'kept'
            WHEN bool_and(is_update) OVER (PARTITION BY product_id, date) THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY is_update DESC, place) = 1
"""

SCREEN_PRICE_DROPS = f"""
WITH lines AS (
    SELECT drop_id, {integer_id_sql("product_id")} AS product_id, date, price,
           TRY_CAST(price_text AS DECIMAL(36,18)) AS exact
    FROM ({DISTINCT_VALID_LINES})
)
SELECT drop_id, lines.product_id, lines.date, lines.price,
       daily.date AS stored_date, daily.price AS stored_price,
       CASE WHEN daily.price IS NULL THEN 'no_history'
            WHEN exact IS NULL OR exact > 2 * daily.price OR 2 * exact < daily.price THEN 'suspect'
            ELSE 'ok' END AS verdict
FROM lines ASOF LEFT JOIN ({POSITIVE_DAILY}) daily
  ON lines.product_id = daily.product_id AND lines.date >= daily.date
WHERE lines.product_id IS NOT NULL
"""
