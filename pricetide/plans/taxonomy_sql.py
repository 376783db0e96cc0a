"""DuckDB SQL equivalents of the taxonomy jobs. Only ASCII and full-width digits are supported."""

from pricetide.plans.shared_sql import (
    LEAF_PRODUCTS,
    LEVEL_LEAVES,
    MONTH,
    MONTHS,
    POSITIVE_DAILY,
)

_SPACE = r"[\t-\r\x{85}\p{Z}]"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


EXTRACT_TAXONOMY = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_no
    FROM (SELECT doc_id, string_split(doc_text, chr(10)) AS parts FROM taxonomy_docs)
), coded AS (
    SELECT doc_id, line_no, rpad(left(regexp_extract(line, '\p{{Nd}}{{8,}}'), 10), 10, '0') AS code,
           string_split_regex({_trim_sql("line")}, '{_SPACE}{{2,}}') AS fields
    FROM lines WHERE regexp_matches(line, '\p{{Nd}}{{8}}') AND NOT contains(line, '续表')
), entries AS (
    SELECT doc_id, line_no, code, regexp_replace(fields[1], '\(\p{{Nd}}+\)', '', 'g') AS name,
           replace(coalesce(fields[2], ''), chr(12288), '') AS unit,
           TRY_CAST('0' || translate(regexp_extract(fields[1], '\((\p{{Nd}}+)\)', 1),
                                     '０１２３４５６７８９', '0123456789') AS BIGINT) AS required,
           CASE WHEN code LIKE '%00000000' THEN 1 WHEN code LIKE '%000000' THEN 2
                WHEN code LIKE '%0000' THEN 3 WHEN code LIKE '%00' THEN 4 ELSE 5 END AS level
    FROM coded
), candidates AS (
    SELECT doc_id, line_no, code, level, unnest(range(level + 1, 6)) AS above FROM entries
)
SELECT e.doc_id, e.line_no, e.code, {_trim_sql("e.name")} AS name, e.unit, e.required, e.level,
       CASE WHEN c.level = e.level - 1 THEN c.code END AS parent_code
FROM entries e ASOF LEFT JOIN candidates c
  ON e.doc_id = c.doc_id AND e.level = c.above AND e.line_no > c.line_no
"""

_FIRST_ENTRIES = f"""
SELECT * FROM ({EXTRACT_TAXONOMY}) JOIN (SELECT doc_id, scheme_id FROM taxonomy_docs) USING (doc_id)
QUALIFY row_number() OVER (PARTITION BY doc_id, code ORDER BY line_no) = 1
"""

TAXONOMY_AUDIT = f"""
SELECT doc_id, count(code) AS entries, count(code) - count(DISTINCT code) AS repeated_codes,
       count(*) FILTER (level > 1 AND parent_code IS NULL) AS orphans,
       count(*) FILTER (left(code, 2 * level - 2) <> left(parent_code, 2 * level - 2))
           AS wrong_parents,
       coalesce(sum(required) FILTER (place = 1), 0)::BIGINT AS required_total
FROM taxonomy_docs LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY doc_id, code ORDER BY line_no) AS place
    FROM ({EXTRACT_TAXONOMY})
) USING (doc_id)
GROUP BY doc_id
"""

TAXONOMY_CHANGES = f"""
WITH firsts AS ({_FIRST_ENTRIES}),
editions AS (
    SELECT doc_id, scheme_id,
           lag(doc_id) OVER (PARTITION BY scheme_id ORDER BY doc_id) AS previous_doc_id
    FROM (SELECT DISTINCT doc_id, scheme_id FROM firsts) QUALIFY previous_doc_id IS NOT NULL
), codes AS (
    SELECT e.*, code FROM editions e JOIN firsts f ON f.doc_id = e.doc_id
    UNION SELECT e.*, code FROM editions e JOIN firsts f ON f.doc_id = e.previous_doc_id
)
SELECT c.doc_id, c.code, c.scheme_id, c.previous_doc_id,
       CASE WHEN o.code IS NULL THEN 'added' WHEN n.code IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.name AS old_name, n.name AS new_name,
       o.required AS old_required, n.required AS new_required
FROM codes c
LEFT JOIN firsts o ON o.doc_id = c.previous_doc_id AND o.code = c.code
LEFT JOIN firsts n ON n.doc_id = c.doc_id AND n.code = c.code
WHERE o.name IS DISTINCT FROM n.name OR o.unit IS DISTINCT FROM n.unit
   OR o.required IS DISTINCT FROM n.required OR o.parent_code IS DISTINCT FROM n.parent_code
"""

REQUIRED_SAMPLE_CHECK = f"""
WITH latest AS (
    SELECT * FROM ({_FIRST_ENTRIES}) QUALIFY doc_id = max(doc_id) OVER (PARTITION BY scheme_id)
), needs AS (
    SELECT scheme_id, category_id, sum(required)::BIGINT AS required
    FROM latest JOIN ({LEVEL_LEAVES}) ON left(code, 6) = left(category_id::VARCHAR, 6)
    GROUP BY ALL HAVING sum(required) > 0
), counts AS (
    SELECT category_id, {MONTH} AS month, count(DISTINCT product_id) AS priced
    FROM ({POSITIVE_DAILY}) JOIN ({LEAF_PRODUCTS}) USING (product_id) GROUP BY ALL
), grid AS (SELECT *, unnest((SELECT list(month) FROM ({MONTHS}))) AS month FROM needs)
SELECT scheme_id, category_id, required, min(coalesce(priced, 0)) AS fewest_products,
       (count(*) FILTER (coalesce(priced, 0) < required))::INTEGER AS months_short
FROM grid LEFT JOIN counts USING (category_id, month) GROUP BY ALL
"""
