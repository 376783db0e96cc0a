"""DuckDB SQL for parsing and chaining the saved link series."""

READ_INDEX_SERIES = r"""
WITH lines AS (
    SELECT series_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_no
    FROM (SELECT series_id, string_split_regex(csv_text, '\r?\n|\r$') AS parts FROM saved_links)
), fields AS (
    SELECT series_id, line_no, trim(split_part(line, ',', 1), ' ') AS day_text,
           trim(split_part(line, ',', 2), ' ') AS value_text
    FROM lines WHERE line_no > 1
)
SELECT series_id, line_no, TRY_CAST(day_text AS DATE) AS date, TRY_CAST(value_text AS DOUBLE) AS cpi
FROM fields
WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(date) > 0
  AND regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(cpi)
"""

CHAIN_SAVED_LINKS = f"""
WITH levels AS (
    SELECT *, product(link) OVER (PARTITION BY series_id ORDER BY date) AS cpi
    FROM (
        SELECT series_id, date, arg_max(cpi, line_no) AS link
        FROM ({READ_INDEX_SERIES}) GROUP BY ALL
    )
)
SELECT now.*,
       avg(now.cpi) OVER (PARTITION BY now.series_id ORDER BY now.date
                          RANGE INTERVAL 29 DAYS PRECEDING) AS mean_30_days,
       now.cpi / nullif(earlier.cpi, 0) AS year_ratio
FROM levels now LEFT JOIN levels earlier
  ON earlier.series_id = now.series_id AND earlier.date = now.date - 365
"""
