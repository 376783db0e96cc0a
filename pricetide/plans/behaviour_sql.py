"""DuckDB SQL queries for the pricing behaviour jobs."""

from pricetide.plans.panel_sql import PRICE_SPELLS
from pricetide.plans.shared_sql import LEAF_PRODUCTS, MONTH, POSITIVE_DAILY, START

TOP_PRICE_MOVERS = f"""
WITH closing AS (
    SELECT product_id, {MONTH} AS month, arg_max(price, date) AS price
    FROM ({POSITIVE_DAILY}) GROUP BY ALL
), moves AS (
    SELECT now.product_id, now.month, old.price AS old_price, now.price AS new_price,
           IF(now.price > old.price, 'up', 'down') AS direction,
           (now.price * 100)::BIGINT / (old.price * 100)::BIGINT AS ratio
    FROM closing now JOIN closing old
      ON old.product_id = now.product_id AND old.month + INTERVAL 1 MONTH = now.month
    WHERE now.price <> old.price
)
SELECT category_id, month, direction,
       row_number() OVER (
           PARTITION BY category_id, month, direction
           ORDER BY IF(direction = 'up', -ratio, ratio), product_id
       )::INTEGER AS place,
       product_id, old_price, new_price, ratio
FROM moves JOIN ({LEAF_PRODUCTS}) USING (product_id) QUALIFY place <= 5
"""

PRICE_CHANGE_STATS = f"""
WITH steps AS (
    SELECT *, lag(price) OVER history AS old, date - lag(date) OVER history AS gap
    FROM ({POSITIVE_DAILY}) WINDOW history AS (PARTITION BY product_id ORDER BY date)
)
SELECT category_id, {MONTH} AS month, count(*) AS comparisons,
       count(*) FILTER (price > old) AS rises, count(*) FILTER (price < old) AS cuts,
       avg((price <> old)::INTEGER) AS change_share,
       exp(avg(ln(price::DOUBLE / old::DOUBLE)) FILTER (price > old)) AS rise_ratio,
       exp(avg(ln(price::DOUBLE / old::DOUBLE)) FILTER (price < old)) AS cut_ratio,
       avg(gap) AS mean_gap_days
FROM steps JOIN ({LEAF_PRODUCTS}) USING (product_id) WHERE old IS NOT NULL GROUP BY ALL
"""

TEMPORARY_DISCOUNTS = f"""
WITH spells AS ({PRICE_SPELLS})
SELECT dip.product_id, dip.valid_from AS start_date, later.valid_from AS recovery_date,
       dip.previous_price AS regular_price, dip.price AS discount_price,
       later.price AS recovery_price
FROM spells dip JOIN spells later
  ON later.product_id = dip.product_id AND later.valid_from = dip.valid_to + 1
WHERE 100 * dip.price <= 95 * dip.previous_price AND later.price >= dip.previous_price
  AND later.valid_from - dip.valid_from <= 30
"""

PRODUCT_CHURN = f"""
WITH daily AS (SELECT *, {MONTH} AS month FROM ({POSITIVE_DAILY})),
lives AS (
    SELECT product_id, list(DISTINCT month) AS months, bool_or(date = {START}) AS original
    FROM daily GROUP BY product_id
)
SELECT category_id, month, count(*) AS active,
       count(*) FILTER (month = list_min(months)) AS entered,
       count(*) FILTER (month = list_max(months)) AS last_seen,
       count(*) FILTER (list_contains(months, (month - INTERVAL 1 MONTH)::DATE)) AS matched,
       count(*) FILTER (original) AS in_base
FROM (SELECT *, unnest(months) AS month FROM lives) JOIN ({LEAF_PRODUCTS}) USING (product_id)
GROUP BY ALL
"""
