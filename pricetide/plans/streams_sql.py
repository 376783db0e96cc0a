"""DuckDB SQL for the expected result of each streaming job after it processes the entire feed."""

from pricetide.plans.shared_sql import (
    DISTINCT_VALID_LINES,
    CLASSIFIED_LINES,
    integer_id_sql,
    leaf_levels_sql,
    mean_level_sql,
)

STREAM_CLEAN_PRICES = f"SELECT * EXCLUDE (price_text) FROM ({DISTINCT_VALID_LINES})"

STREAM_FIRST_DAILY_PRICE = f"""
SELECT product_id, date, min(drop_id) AS drop_id, arg_min(price, drop_id) AS price,
       count(*) AS quotes, min(price) AS min_price, max(price) AS max_price
FROM ({DISTINCT_VALID_LINES}) GROUP BY product_id, date
"""

STREAM_LATEST_PRICE = f"""
SELECT product_id, date, drop_id, category_id, price,
       min(date) OVER (PARTITION BY product_id) AS first_date
FROM ({DISTINCT_VALID_LINES})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date DESC, drop_id) = 1
"""

STREAM_PRICE_ALERTS = f"""
WITH daily AS (
    SELECT *, price_text::DECIMAL(36,18) AS exact FROM ({DISTINCT_VALID_LINES})
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY drop_id) = 1
)
SELECT product_id, date, price, lag(date) OVER history AS previous_date,
       lag(price) OVER history AS previous_price, price / lag(price) OVER history AS ratio
FROM daily WINDOW history AS (PARTITION BY product_id ORDER BY date)
QUALIFY 5 * exact >= 6 * lag(exact) OVER history OR 5 * exact <= 4 * lag(exact) OVER history
"""

_FIRST_LINES = f"""
SELECT {integer_id_sql("product_id")} AS product_id, date, arg_min(price, drop_id) AS price
FROM ({DISTINCT_VALID_LINES}) GROUP BY 1, 2
"""
STREAM_CHAINED_INDEX = mean_level_sql(leaf_levels_sql(_FIRST_LINES))

STREAM_FEED_MONITOR = f"""
SELECT collector, arrival_date, count(*) AS deliveries, count(DISTINCT drop_id) AS distinct_lines,
       count(DISTINCT drop_id) FILTER (reason IS NOT NULL) AS invalid_lines,
       count(DISTINCT drop_id) FILTER (reason IS NULL AND date < arrival_date - 2) AS late_lines,
       count(DISTINCT drop_id) FILTER (reason IS NULL AND date > arrival_date) AS early_lines
FROM (
    SELECT *, split_part(file_name, '_', 1) AS collector,
           make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date
    FROM ({CLASSIFIED_LINES})
)
GROUP BY collector, arrival_date
"""

STREAM_QUOTE_SESSIONS = f"""
WITH days AS (
    SELECT product_id, date, count(*) AS quotes,
           date - lag(date) OVER (PARTITION BY product_id ORDER BY date) AS gap
    FROM ({DISTINCT_VALID_LINES}) GROUP BY product_id, date
)
SELECT product_id, min(date) AS first_date, max(date) AS last_date, sum(quotes)::BIGINT AS quotes
FROM (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY product_id ORDER BY date) AS session
    FROM days
)
GROUP BY product_id, session
"""
