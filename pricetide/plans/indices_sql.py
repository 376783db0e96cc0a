"""DuckDB SQL for the daily indices, computed over a dense panel."""

from pricetide.plans.catalogue_sql import CATEGORY_ANCESTORS, REPLACEMENT_CHAINS
from pricetide.plans.indices import BASE_YEAR, DEFAULT_BASE_DATE
from pricetide.plans.panel_sql import TWO_PERIOD_PRICES
from pricetide.plans.shared_sql import (
    CALENDAR,
    DATE_SERIES,
    KNOWN_DAILY,
    LEAF_LEVELS,
    LEVEL_LEAVES,
    POSITIVE_DAILY,
    START,
    STRUCTURE_LEAVES,
    dense_panel_sql,
    jevons_sql,
    mean_level_sql,
)


def _fixed_base_leaf_indices_sql(
    daily: str, base_date: str = START, listings: str = "products"
) -> str:
    return f"""
    WITH panel AS ({dense_panel_sql(daily)}),
    bases AS (SELECT product_id, price AS base FROM panel WHERE date = {base_date} AND price > 0)
    SELECT category_id, date, count(*) AS pairs, {jevons_sql("price", "base")} AS price_index
    FROM panel JOIN bases USING (product_id) JOIN {listings} USING (product_id)
    WHERE price >= 0 GROUP BY ALL
    """


def _daily_leaf_links_sql(daily: str) -> str:
    return f"""
    SELECT category_id, date, {jevons_sql("price", "previous")} AS price_index
    FROM ({dense_panel_sql(daily)}) JOIN products USING (product_id)
    WHERE previous > 0 AND price >= 0 GROUP BY ALL
    """


def _weighted_sum_sql(indices: str, leaves: str, daily: str, condition: str) -> str:
    return f"""
    WITH priced AS (SELECT DISTINCT date FROM ({daily})),
    totals AS (
        SELECT date,
               round_even(round(sum(coalesce(weight, 0) * price_index), 12) * 1e4, 0) / 1e4 AS cpi
        FROM ({indices}) JOIN ({leaves}) USING (category_id) WHERE {condition} GROUP BY date
    )
    SELECT date, cpi FROM ({CALENDAR}) LEFT JOIN totals USING (date) ORDER BY date
    """


def _fixed_base_index_sql(
    leaves: str, base_date: str = START, daily: str = KNOWN_DAILY
) -> str:
    indices = _fixed_base_leaf_indices_sql(daily, base_date)
    return _weighted_sum_sql(indices, leaves, daily, "date IN (FROM priced)")


def chained_series_sql(daily: str) -> str:
    """Build a query for each day's ``(date, link, chained_cpi)`` from the given daily prices."""
    both_days_priced = "date IN (FROM priced) AND date - 1 IN (FROM priced)"
    return f"""
    SELECT date, cpi AS link,
           CASE WHEN cpi IS NOT NULL THEN product(cpi) OVER (ORDER BY date) END AS chained_cpi
    FROM ({_weighted_sum_sql(_daily_leaf_links_sql(daily), LEVEL_LEAVES, daily, both_days_priced)})
    """


FIXED_BASE_INDEX = _fixed_base_index_sql(LEVEL_LEAVES)

_LOWEST_DAILY = """
SELECT product_id, price_date AS date, min(price) AS price FROM prices
WHERE price IS NOT NULL GROUP BY ALL
"""

SERIES_OF_LOWEST_PRICES = f"""
SELECT date, cpi AS fixed_cpi, link, chained_cpi
FROM ({_fixed_base_index_sql(LEVEL_LEAVES, daily=_LOWEST_DAILY)})
JOIN ({chained_series_sql(_LOWEST_DAILY)}) USING (date)
"""

FIXED_BASE_INDEX_STRUCTURAL = _fixed_base_index_sql(STRUCTURE_LEAVES)

LINK_INDEX = (
    f"SELECT date, link AS cpi FROM ({chained_series_sql(KNOWN_DAILY)}) ORDER BY date"
)

CHAINED_INDEX = f"""
SELECT date, chained_cpi AS cpi FROM ({chained_series_sql(KNOWN_DAILY)})
WHERE link IS NOT NULL ORDER BY date
"""

TWO_PERIOD_INDEX = f"""
SELECT sum(coalesce(weight, 0) * price_index) AS cpi
FROM (
    SELECT category_id, {jevons_sql("report_price", "base_price")} AS price_index
    FROM ({TWO_PERIOD_PRICES}) JOIN products USING (product_id)
    WHERE ratio IS NOT NULL GROUP BY category_id
) JOIN ({STRUCTURE_LEAVES}) USING (category_id)
"""

CATEGORY_CHAINED_INDEX = mean_level_sql(LEAF_LEVELS)

PRICE_INDEX = f"""
SELECT 'fixed' AS algorithm, date, cpi
FROM ({_fixed_base_index_sql(LEVEL_LEAVES, f"DATE '{DEFAULT_BASE_DATE}'")})
UNION ALL SELECT 'chain', date, chained_cpi FROM ({chained_series_sql(KNOWN_DAILY)})
UNION ALL SELECT 'category_chain', date, cpi FROM ({CATEGORY_CHAINED_INDEX})
"""

CATEGORY_INDEX = f"""
SELECT category_id, date, pairs, price_index
FROM ({_fixed_base_leaf_indices_sql(KNOWN_DAILY)}) JOIN ({LEVEL_LEAVES}) USING (category_id)
"""

NORMALIZED_INDEX = f"""
SELECT date, coalesce(sum(weight), 0)::DECIMAL(18,4) AS covered_weight,
       sum(weight * price_index) / nullif(sum(weight), 0) AS cpi
FROM ({CALENDAR}) LEFT JOIN ({CATEGORY_INDEX}) USING (date)
LEFT JOIN ({LEVEL_LEAVES}) USING (category_id)
GROUP BY date
"""

CATEGORY_CHAIN = (
    f"SELECT category_id, date, pairs, link, index_level FROM ({LEAF_LEVELS})"
)

HIERARCHY_INDEX = f"""
SELECT ancestor_id AS category_id, date, sum(weight)::DECIMAL(18,4) AS leaf_weight,
       sum(weight * index_level) / sum(weight) AS index_level
FROM ({LEAF_LEVELS}) JOIN ({CATEGORY_ANCESTORS}) USING (category_id)
WHERE weight > 0 GROUP BY ancestor_id, date
"""

CHAIN_DRIFT = f"""
SELECT date, f.cpi AS fixed_cpi, c.cpi AS chained_cpi, k.cpi AS category_chained_cpi,
       c.cpi / nullif(f.cpi, 0) AS drift, k.cpi / nullif(f.cpi, 0) AS category_drift
FROM ({FIXED_BASE_INDEX}) f LEFT JOIN ({CHAINED_INDEX}) c USING (date)
JOIN ({CATEGORY_CHAINED_INDEX}) k USING (date)
"""


def _filtered_chain_sql(price_pairs: str) -> str:
    return f"""
    WITH leaf_links AS (
        SELECT category_id, date, weight, count_if(kept) AS pairs, count_if(NOT kept) AS excluded,
               exp(avg(ln(price::DOUBLE / previous::DOUBLE)) FILTER (kept)) AS link
        FROM ({price_pairs}) JOIN products USING (product_id) JOIN ({LEVEL_LEAVES}) USING (category_id)
        WHERE price IS NOT NULL AND previous IS NOT NULL GROUP BY ALL
    ), days AS (
        SELECT date, coalesce(sum(pairs), 0)::BIGINT AS pairs,
               coalesce(sum(excluded), 0)::BIGINT AS excluded,
               sum(weight * link) FILTER (weight > 0)
                   / sum(weight) FILTER (weight > 0 AND link IS NOT NULL) AS link
        FROM ({CALENDAR}) LEFT JOIN leaf_links USING (date) GROUP BY date
    )
    SELECT *, product(coalesce(link, 1)) OVER (ORDER BY date) AS cpi FROM days
    """


_USABLE_PRICES = f"""
SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY date) AS previous, true AS kept
FROM (
    SELECT product_id, date, CASE WHEN date - observed_date <= 30 THEN price END AS price
    FROM ({dense_panel_sql(POSITIVE_DAILY)})
)
"""
STALE_LIMITED_INDEX = (
    f"SELECT date, pairs, link, cpi FROM ({_filtered_chain_sql(_USABLE_PRICES)})"
)

OUTLIER_FILTERED_INDEX = _filtered_chain_sql(f"""
SELECT *, price <= 2 * previous AND previous <= 2 * price AS kept
FROM ({dense_panel_sql(POSITIVE_DAILY)})
""")

_FAMILY_DAILY = """
SELECT family_id AS product_id, price_date AS date, arg_min(price, row_id) AS price
FROM prices JOIN families USING (product_id) WHERE price > 0 GROUP BY family_id, price_date
"""
_FAMILY_LISTINGS = """
(SELECT DISTINCT family_id AS product_id, category_id
 FROM products JOIN families USING (product_id))
"""
REPLACEMENT_LINKED_INDEX = f"""
WITH families AS ({REPLACEMENT_CHAINS}),
totals AS (
    SELECT date, sum(weight * price_index) / sum(weight) AS cpi
    FROM ({_fixed_base_leaf_indices_sql(_FAMILY_DAILY, listings=_FAMILY_LISTINGS)})
    JOIN ({LEVEL_LEAVES}) USING (category_id) WHERE weight > 0 GROUP BY date
)
SELECT date, cpi FROM ({CALENDAR}) LEFT JOIN totals USING (date)
"""

REBASED_INDEX = f"""
WITH levels AS ({HIERARCHY_INDEX}),
bases AS (
    SELECT category_id, avg(index_level) AS base FROM levels
    WHERE date BETWEEN '{BASE_YEAR.start}' AND '{BASE_YEAR.end}' GROUP BY category_id
)
SELECT category_id, date, 100 * index_level / base AS points
FROM levels JOIN bases USING (category_id)
"""

LINK_CONTRIBUTORS = f"""
WITH effects AS (
    SELECT date, category_id, product_id, previous, price,
           weight::DOUBLE * count(*) * ln(price::DOUBLE / previous::DOUBLE)
               / sum(count(*)) OVER (PARTITION BY category_id, date) AS effect
    FROM ({dense_panel_sql(POSITIVE_DAILY)}) JOIN products USING (product_id)
    JOIN ({LEVEL_LEAVES}) USING (category_id)
    WHERE previous IS NOT NULL AND weight > 0
    GROUP BY date, category_id, weight, product_id, previous, price
)
SELECT date, row_number() OVER (
           PARTITION BY date ORDER BY round(abs(effect), 14) DESC, category_id, product_id
       )::INTEGER AS place, category_id, product_id, previous AS previous_price, price, effect
FROM effects WHERE price <> previous QUALIFY place <= 5
"""


def _item_series_sql(price_expr: str) -> str:
    """Build a query for the mean chained level of ``price_expr`` over positive-weight leaves."""
    return f"""
    WITH links AS (
        SELECT category_id, date, exp(avg(ln(price / previous))) AS link
        FROM ({dense_panel_sql(f"SELECT item AS product_id, date, {price_expr} AS price FROM item_days")})
        JOIN item_listings USING (product_id) WHERE previous IS NOT NULL GROUP BY ALL
    ), levels AS (
        SELECT date, weight, product(coalesce(link, 1))
                   OVER (PARTITION BY category_id ORDER BY date) AS index_level
        FROM (SELECT category_id, weight, {DATE_SERIES} FROM ({LEVEL_LEAVES}) WHERE weight > 0)
        LEFT JOIN links USING (category_id, date)
    )
    {mean_level_sql("FROM levels")}
    """


UNIT_PRICE_INDEX = f"""
WITH sized AS (
    SELECT product_id, family_id || measure AS item, pack_size * factor AS size
    FROM product_packs
    JOIN (VALUES ('g', 'mass', 1), ('kg', 'mass', 1000), ('ml', 'volume', 1), ('l', 'volume', 1000),
                 ('piece', 'pieces', 1)) units (name, measure, factor)
      ON name = lower(trim(unit, ' ')) AND strlen(unit) = length(unit)
    JOIN ({REPLACEMENT_CHAINS}) USING (product_id)
    WHERE pack_size > 0
    QUALIFY pack_id = max(pack_id) OVER (PARTITION BY product_id)
), item_days AS (
    SELECT item, price_date AS date, price::DOUBLE AS price, size::DOUBLE AS size
    FROM prices JOIN sized USING (product_id) WHERE price > 0
    QUALIFY row_id = min(row_id) OVER (PARTITION BY item, price_date)
), item_listings AS (
    SELECT DISTINCT item AS product_id, category_id FROM products JOIN sized USING (product_id)
)
SELECT date, units.cpi, packs.cpi AS pack_cpi
FROM ({_item_series_sql("price / size")}) units JOIN ({_item_series_sql("price")}) packs USING (date)
"""
