"""DuckDB SQL for the monthly reports and indices."""

from pricetide.plans.shared_sql import (
    LEAF_LEVELS,
    LEAF_PRODUCTS,
    MONTH,
    MONTHS,
    POSITIVE_DAILY,
    START,
    first_daily_rows_sql,
    mean_level_sql,
)

_MONTHLY_LEVELS = f"""
SELECT category_id, weight, {MONTH} AS month, avg(index_level) AS mean_level,
       arg_max(index_level, date) AS closing_level
FROM ({LEAF_LEVELS}) GROUP BY ALL
"""

MONTHLY_INFLATION = f"""
WITH levels AS ({LEAF_LEVELS}),
daily AS (
    SELECT category_id::VARCHAR AS series, date, index_level FROM levels
    UNION ALL SELECT 'total', date, cpi FROM ({mean_level_sql("FROM levels WHERE weight > 0")})
)
SELECT *, mean_level / lag(mean_level) OVER history AS month_ratio,
       mean_level / lag(mean_level, 12) OVER history AS year_ratio
FROM (
    SELECT series, {MONTH} AS month, count(*)::INTEGER AS days, avg(index_level) AS mean_level
    FROM daily GROUP BY ALL
)
WINDOW history AS (PARTITION BY series ORDER BY month)
"""

CATEGORY_CONTRIBUTIONS = f"""
SELECT category_id, month, opening_level, closing_level,
       weight * (closing_level - opening_level)
           / sum(weight * opening_level) OVER (PARTITION BY month) AS contribution
FROM (
    SELECT *,
           lag(closing_level, 1, 1) OVER (PARTITION BY category_id ORDER BY month) AS opening_level
    FROM ({_MONTHLY_LEVELS}) WHERE weight > 0
)
"""

CORE_INFLATION = f"""
WITH ratios AS (
    SELECT *, mean_level / lag(mean_level) OVER (PARTITION BY category_id ORDER BY month) AS ratio
    FROM ({_MONTHLY_LEVELS}) WHERE weight > 0
), ranked AS (
    SELECT *, sum(weight) OVER (PARTITION BY month ORDER BY ratio, category_id) AS reached,
           sum(weight) OVER (PARTITION BY month) AS total
    FROM ratios
)
SELECT month, sum(weight * ratio) / sum(weight) AS mean_ratio,
       min(ratio) FILTER (2 * reached >= total) AS median_ratio,
       sum(ratio * greatest(least(reached / total, 0.9)
                            - greatest((reached - weight) / total, 0.1), 0)) / 0.8 AS trimmed_ratio
FROM ({MONTHS}) LEFT JOIN ranked USING (month) WHERE month > {START} GROUP BY month
"""

SEASONALLY_ADJUSTED_INDEX = f"""
WITH monthly AS ({_MONTHLY_LEVELS}),
trends AS (
    SELECT a.category_id, a.month, a.mean_level,
           CASE WHEN count(*) = 13 THEN sum(
               b.mean_level * IF(abs(date_diff('month', a.month, b.month)) = 6, 0.5, 1)
           ) / 12 END AS trend
    FROM monthly a JOIN monthly b
      ON a.category_id = b.category_id AND abs(date_diff('month', a.month, b.month)) <= 6
    GROUP BY a.category_id, a.month, a.mean_level
), factors AS (
    SELECT category_id, month(month) AS season, avg(mean_level / trend)
           / avg(avg(mean_level / trend)) OVER (PARTITION BY category_id) AS seasonal_factor
    FROM trends GROUP BY category_id, season
)
SELECT t.*, seasonal_factor, mean_level / seasonal_factor AS adjusted_level
FROM trends t JOIN factors f ON f.category_id = t.category_id AND f.season = month(t.month)
"""

MONTHLY_PRICES = f"""
SELECT category_id, product_id, {MONTH} AS month, avg(price::DOUBLE) AS price
FROM ({POSITIVE_DAILY}) JOIN ({LEAF_PRODUCTS}) USING (product_id) GROUP BY ALL
"""
MONTHLY_SALES = f"""
SELECT category_id, product_id, {MONTH} AS month, sum(sales_volume)::DOUBLE AS quantity,
       sum(price::DOUBLE * sales_volume) / sum(sales_volume) AS price
FROM ({first_daily_rows_sql("price > 0 AND sales_volume > 0")}) JOIN ({LEAF_PRODUCTS}) USING (product_id)
GROUP BY ALL
"""
_MATCHED_MONTHS_JOIN = """
monthly now JOIN monthly old ON old.category_id = now.category_id
 AND old.product_id = now.product_id AND old.month + INTERVAL 1 MONTH = now.month
"""

ELEMENTARY_FORMULAS = f"""
WITH monthly AS ({MONTHLY_PRICES})
SELECT now.category_id, now.month, count(*) AS matched,
       exp(avg(ln(now.price / old.price))) AS jevons, avg(now.price / old.price) AS carli,
       count(*) / sum(old.price / now.price) AS harmonic, sum(now.price) / sum(old.price) AS dutot
FROM {_MATCHED_MONTHS_JOIN} GROUP BY ALL
"""

VOLUME_WEIGHTED_INDEX = f"""
WITH monthly AS ({MONTHLY_SALES}),
pairs AS (
    SELECT now.category_id, now.month, old.price AS p0, old.quantity AS q0,
           now.price AS p1, now.quantity AS q1
    FROM {_MATCHED_MONTHS_JOIN}
), shares AS (
    SELECT *, (p0 * q0 / sum(p0 * q0) OVER leaf + p1 * q1 / sum(p1 * q1) OVER leaf) / 2 AS share
    FROM pairs WINDOW leaf AS (PARTITION BY category_id, month)
)
SELECT category_id, month, count(*) AS matched, sum(p1 * q0) / sum(p0 * q0) AS laspeyres,
       sum(p1 * q1) / sum(p0 * q1) AS paasche, sqrt(laspeyres * paasche) AS fisher,
       exp(sum(share * ln(p1 / p0))) AS tornqvist
FROM shares GROUP BY category_id, month
"""

_BILATERAL_INDICES = f"""
WITH monthly AS ({MONTHLY_PRICES})
SELECT category_id, a.month AS a, b.month AS b, exp(avg(ln(b.price / a.price))) AS j
FROM monthly a JOIN monthly b USING (category_id, product_id) GROUP BY ALL
"""

ROLLING_GEKS_INDEX = f"""
WITH direct AS ({_BILATERAL_INDICES}),
steps AS (
    SELECT category_id, a AS month,
           lag(a, 1, a) OVER (PARTITION BY category_id ORDER BY a) AS previous
    FROM direct WHERE a = b
), movements AS (
    SELECT s.category_id, month, count(out.j)::INTEGER AS bridges,
           coalesce(exp(avg(ln(out.j * back.j))), 1) AS movement
    FROM steps s
    JOIN direct back ON back.category_id = s.category_id AND back.b = month
     AND back.a BETWEEN month - INTERVAL 12 MONTHS AND month
    LEFT JOIN direct out ON out.category_id = s.category_id AND out.a = previous AND out.b = back.a
    GROUP BY s.category_id, month
)
SELECT category_id, month, bridges,
       product(movement) OVER (PARTITION BY category_id ORDER BY month) AS index_level
FROM movements
"""

GEKS_INDEX = f"""
WITH direct AS ({_BILATERAL_INDICES}),
from_first AS (
    SELECT * FROM direct QUALIFY a = min(a) OVER (PARTITION BY category_id)
)
SELECT onward.category_id, onward.b AS month, count(f.j)::INTEGER AS bridges,
       exp(avg(ln(f.j * onward.j))) AS index_level
FROM direct onward LEFT JOIN from_first f ON f.category_id = onward.category_id AND f.b = onward.a
GROUP BY ALL
"""

IMPUTED_MONTHLY_PRICES = f"""
WITH monthly AS ({MONTHLY_PRICES}),
grid AS (
    SELECT category_id, product_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM monthly GROUP BY category_id, product_id
), factors AS (
    SELECT category_id, product_id, month, price IS NULL AS imputed,
           coalesce(price, jevons, 1) AS factor,
           count(price) OVER (PARTITION BY category_id, product_id ORDER BY month) AS stretch
    FROM grid LEFT JOIN monthly USING (category_id, product_id, month)
    LEFT JOIN ({ELEMENTARY_FORMULAS}) USING (category_id, month)
)
SELECT category_id, product_id, month,
       product(factor) OVER (PARTITION BY category_id, product_id, stretch ORDER BY month) AS price,
       imputed
FROM factors
"""
