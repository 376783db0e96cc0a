"""DuckDB SQL equivalents of the expenditure weights and reweighted index jobs."""

from pricetide.plans.catalogue_sql import CATEGORY_ANCESTORS
from pricetide.plans.shared_sql import (
    CALENDAR,
    LEAF_LEVELS,
    LEAF_PRODUCTS,
    LEVEL_LEAVES,
    START,
    first_daily_rows_sql,
)

EXPENDITURE_WEIGHTS = f"""
WITH spent AS (
    SELECT year(date)::INTEGER AS year, ancestor_id AS category_id,
           sum(price::DECIMAL(24, 2) * sales_volume)::DECIMAL(38, 2) AS spending
    FROM ({first_daily_rows_sql("price > 0 AND sales_volume > 0")})
    JOIN (SELECT product_id, min(category_id) AS category_id FROM ({LEAF_PRODUCTS}) GROUP BY 1)
        USING (product_id)
    JOIN ({CATEGORY_ANCESTORS}) USING (category_id)
    GROUP BY 1, 2
), shares AS (
    SELECT year, category_id, hierarchy, spending, (spending * 100)::HUGEINT * 10000 AS scaled,
           sum((spending * 100)::HUGEINT) OVER (PARTITION BY year, hierarchy) AS total
    FROM spent JOIN categories USING (category_id)
)
SELECT year, category_id, hierarchy, spending,
       ((scaled // total + (
           row_number() OVER (level ORDER BY scaled % total DESC, category_id)
           <= 10000 - sum(scaled // total) OVER level
       )::INTEGER)::INTEGER * 0.0001)::DECIMAL(8, 4) AS weight
FROM shares
WINDOW level AS (PARTITION BY year, hierarchy)
"""

REWEIGHTED_INDEX = f"""
WITH RECURSIVE levels AS ({LEAF_LEVELS}),
used AS (
    FROM category_weights
    WHERE weight IS NOT NULL AND category_id IN (SELECT category_id FROM ({LEVEL_LEAVES}))
), links AS (
    SELECT date,
           greatest({START}, (SELECT max(valid_from) - 1 FROM used WHERE valid_from <= date))
               AS link_date
    FROM ({CALENDAR})
), weighted AS (
    SELECT l.category_id, date, index_level, greatest(used.weight, 0) AS weight
    FROM levels l JOIN used ON used.category_id = l.category_id AND valid_from <= date
    QUALIFY row_number() OVER (
        PARTITION BY l.category_id, date ORDER BY valid_from DESC, entry_id DESC) = 1
), means AS (
    SELECT links.date, link_date, coalesce(sum(w.weight), 0)::DECIMAL(18, 4) AS total_weight,
           coalesce(sum(w.weight * w.index_level / l.index_level) / nullif(sum(w.weight), 0), 1)
               AS mean
    FROM links LEFT JOIN weighted w USING (date)
    LEFT JOIN levels l ON l.category_id = w.category_id AND l.date = link_date
    GROUP BY 1, 2
), chained AS (
    SELECT {START} AS date, 1::DOUBLE AS cpi
    UNION ALL
    SELECT means.date, cpi * mean
    FROM chained JOIN means ON link_date = chained.date AND means.date > {START}
)
SELECT date, link_date, total_weight, cpi FROM means JOIN chained USING (date)
"""
