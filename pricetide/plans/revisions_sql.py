"""DuckDB SQL that fully recomputes the incremental and restated series."""

from pricetide.plans.indices_sql import FIXED_BASE_INDEX, chained_series_sql
from pricetide.plans.loading_sql import UPSERT_PRICES
from pricetide.plans.shared_sql import KNOWN_DAILY

APPEND_INDEX_DAYS = f"""
SELECT date, cpi AS fixed_cpi, link, chained_cpi
FROM ({FIXED_BASE_INDEX}) JOIN ({chained_series_sql(KNOWN_DAILY)}) USING (date)
"""

RESTATE_INDEX = f"""
SELECT date, b.link AS link_before, a.link AS link_after,
       b.chained_cpi AS chained_before, a.chained_cpi AS chained_after,
       b.link IS DISTINCT FROM a.link AS revised
FROM ({chained_series_sql(KNOWN_DAILY)}) b JOIN ({chained_series_sql(UPSERT_PRICES)}) a USING (date)
"""
