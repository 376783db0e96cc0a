"""DuckDB SQL queries for category ancestors and product replacements."""

from pricetide.plans.shared_sql import POSITIVE_DAILY

CATEGORY_ANCESTORS = """
WITH RECURSIVE walk AS (
    SELECT category_id, category_id AS ancestor_id, [category_id] AS visited FROM categories
    UNION ALL
    SELECT walk.category_id, above.category_id, list_append(visited, above.category_id)
    FROM walk JOIN categories here ON here.category_id = walk.ancestor_id
    JOIN categories above ON above.category_id = here.parent
    WHERE NOT list_contains(visited, above.category_id)
)
SELECT walk.category_id, ancestor_id, (len(visited) - 1)::INTEGER AS distance,
       here.category_name AS ancestor_name, above.category_id IS NULL AS is_root
FROM walk JOIN categories here ON here.category_id = walk.ancestor_id
LEFT JOIN categories above ON above.category_id = here.parent
"""

REPLACEMENT_CHAINS = """
WITH RECURSIVE named AS (
    SELECT product_id, replaces_id FROM products
    WHERE replaces_id IN (SELECT product_id FROM products)
), neighbours AS (
    SELECT product_id AS a, replaces_id AS b FROM named
    UNION SELECT replaces_id, product_id FROM named
), reach AS (
    SELECT DISTINCT product_id, product_id AS relative FROM products
    UNION
    SELECT product_id, b FROM reach JOIN neighbours ON a = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size
FROM reach GROUP BY product_id
"""

RELAUNCH_PRICE_JUMPS = f"""
WITH daily AS ({POSITIVE_DAILY}),
firsts AS (FROM daily QUALIFY date = min(date) OVER (PARTITION BY product_id)),
lasts AS (FROM daily QUALIFY date = max(date) OVER (PARTITION BY product_id))
SELECT DISTINCT p.product_id, p.replaces_id, n.date AS launch_date,
       (n.date - o.date)::INTEGER AS gap_days, o.price AS old_price, n.price AS new_price,
       n.price::DOUBLE / o.price::DOUBLE AS ratio
FROM products p JOIN firsts n ON n.product_id = p.product_id
JOIN lasts o ON o.product_id = p.replaces_id
WHERE p.product_id <> p.replaces_id
"""
