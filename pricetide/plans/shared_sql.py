"""Shared fragments for the ``*_sql`` modules, which define DuckDB reference queries for the jobs.

The queries implement the definitions directly, for example with a dense product-by-day panel. They
are too slow for production data, and exist to document each result and to test the jobs against.
"""

from pricetide.period import INDEX_PERIOD

START = f"DATE '{INDEX_PERIOD.start}'"
END = f"DATE '{INDEX_PERIOD.end}'"

DATE_SERIES = (
    f"CAST(unnest(generate_series({START}, {END}, INTERVAL 1 DAY)) AS DATE) AS date"
)
CALENDAR = f"SELECT {DATE_SERIES}"
MONTH = "CAST(date_trunc('month', date) AS DATE)"
MONTHS = f"SELECT DISTINCT {MONTH} AS month FROM ({CALENDAR})"

LEVEL_LEAVES = "SELECT category_id, weight FROM categories WHERE hierarchy = 3"
STRUCTURE_LEAVES = """
SELECT category_id, weight FROM categories c
WHERE NOT EXISTS (SELECT 1 FROM categories child WHERE child.parent = c.category_id)
"""
LEAF_PRODUCTS = f"""
SELECT DISTINCT product_id, category_id FROM products JOIN ({LEVEL_LEAVES}) USING (category_id)
"""


def first_daily_rows_sql(condition: str) -> str:
    """Return SQL for the first loaded price row matching ``condition`` per product and day."""
    return f"""
    SELECT product_id, price_date AS date, price, sales_volume, row_id FROM prices
    WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY product_id, price_date ORDER BY row_id) = 1
    """


KNOWN_DAILY = first_daily_rows_sql("price IS NOT NULL")
POSITIVE_DAILY = first_daily_rows_sql("price > 0")


def dense_panel_sql(daily_sql: str) -> str:
    """Return SQL for a product-by-day panel of forward-filled current and previous-day prices."""
    return f"""
    WITH observed AS (SELECT * FROM ({daily_sql}) WHERE date BETWEEN {START} AND {END}),
    grid AS (
        SELECT product_id, {DATE_SERIES} FROM (SELECT DISTINCT product_id FROM observed)
    )
    SELECT grid.product_id, grid.date, observed.price, observed.date AS observed_date,
           lag(observed.price) OVER (PARTITION BY grid.product_id ORDER BY grid.date) AS previous
    FROM grid ASOF JOIN observed
      ON grid.product_id = observed.product_id AND grid.date >= observed.date
    """


def jevons_sql(price: str, base_price: str) -> str:
    """Return SQL for the geometric mean of ``price / base_price``, which is 0 if any price is 0."""
    return f"""CASE WHEN min({price}) = 0 THEN 0
               ELSE exp(avg(ln(nullif({price}, 0)::DOUBLE / {base_price}::DOUBLE))) END"""


def leaf_levels_sql(daily_sql: str) -> str:
    """Return SQL for the weight, pair count, link and chained level per leaf category and day."""
    return f"""
    WITH links AS (
        SELECT category_id, date, count(*) AS pairs, {jevons_sql("price", "previous")} AS link
        FROM ({dense_panel_sql(daily_sql)}) JOIN products USING (product_id)
        WHERE previous IS NOT NULL GROUP BY ALL
    ), grid AS (
        SELECT category_id, coalesce(weight, 0) AS weight, {DATE_SERIES} FROM ({LEVEL_LEAVES})
    )
    SELECT category_id, date, weight, coalesce(pairs, 0) AS pairs, link,
           product(coalesce(link, 1)) OVER (PARTITION BY category_id ORDER BY date) AS index_level
    FROM grid LEFT JOIN links USING (category_id, date)
    """


LEAF_LEVELS = leaf_levels_sql(POSITIVE_DAILY)


def mean_level_sql(levels_sql: str) -> str:
    """Return SQL for the daily weighted mean of the leaf index levels."""
    return f"""
    SELECT date, sum(weight * index_level) / nullif(sum(weight), 0) AS cpi
    FROM ({CALENDAR}) LEFT JOIN ({levels_sql}) USING (date) GROUP BY date ORDER BY date
    """


def null_if_missing_sql(column: str) -> str:
    """Return SQL that converts missing-value markers in a string column to null."""
    return (
        f"CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN {column} END"
    )


def integer_id_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,18}}') THEN {column}::BIGINT END"


_DATE_PATTERN = (
    "[0-9]{8}|[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}"
    "( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?"
)
_DATE_FORMATS = ["%Y%m%d"] + [
    date_fmt + time_fmt
    for date_fmt in ("%Y-%m-%d", "%Y/%m/%d")
    for time_fmt in ("", " %H:%M", " %H:%M:%S")
]

CLASSIFIED_LINES = rf"""
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(change_date, ' '), '{_DATE_PATTERN}')
                  AND NOT starts_with(trim(change_date, ' '), '0000')
             THEN try_strptime(trim(change_date, ' '), {_DATE_FORMATS})::DATE END AS date,
        CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN trim(price, ' ')::DOUBLE END AS amount
    FROM price_drops
)
SELECT *, CASE WHEN date IS NULL THEN 'bad_date'
               WHEN {null_if_missing_sql("price")} IS NULL THEN 'missing_price'
               WHEN amount IS NULL THEN 'bad_price'
               WHEN amount <= 0 THEN 'nonpositive_price'
               WHEN {null_if_missing_sql("product_id")} IS NULL THEN 'missing_product'
               WHEN {null_if_missing_sql("category_id")} IS NULL THEN 'missing_category' END AS reason
FROM parsed
"""

VALID_LINES = f"""
SELECT drop_id, product_id, category_id, {null_if_missing_sql("product_name")} AS product_name,
       amount AS price, date, trim(price, ' ') AS price_text
FROM ({CLASSIFIED_LINES}) WHERE reason IS NULL
"""
DISTINCT_VALID_LINES = f"SELECT DISTINCT * FROM ({VALID_LINES})"
