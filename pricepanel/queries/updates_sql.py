"""DuckDB SQL equivalents of the final results of the ``updates`` queries."""

from pricepanel.queries.panel_sql import ENRICHED_PANEL_SQL, NEIGHBOUR_IMPUTE_SQL

_DATED_QUOTES = "SELECT DISTINCT * FROM raw_prices WHERE price_date IS NOT NULL"

PRICE_UPSERT_SQL = f"""
SELECT area, city, grade, market, price_date, quote_id, price, count(*) OVER same_key AS n_versions
FROM ({_DATED_QUOTES})
WINDOW same_key AS (PARTITION BY area, city, grade, market, price_date)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, quote_id DESC) = 1
"""

COMBINED_PANEL_REFRESH_SQL = f"""
WITH earlier AS (SELECT * FROM panel_prices WHERE loaded_at < '2018-01-01'),
first_fills AS (
    WITH panel_prices AS (SELECT * FROM earlier)
    SELECT city_name, state, price_date, grade, price_imputed AS first_imputed
    FROM ({NEIGHBOUR_IMPUTE_SQL})
)
SELECT yr, price_date, city_name, state, state_name, market, grade, tax, price, price_imputed,
       CASE WHEN loaded_at >= '2018-01-01' THEN 'inserted'
            WHEN market = 'wholesale' AND price IS NULL
                 AND price_imputed IS DISTINCT FROM first_imputed THEN 'updated'
            ELSE 'kept' END AS outcome
FROM ({ENRICHED_PANEL_SQL}) LEFT JOIN first_fills USING (city_name, state, price_date, grade)
"""

STREAM_LATEST_PRICE_SQL = f"""
SELECT area, city, grade, market, price_date, quote_id, price FROM ({_DATED_QUOTES})
QUALIFY row_number() OVER (PARTITION BY area, city, grade, market
                           ORDER BY price_date DESC, received_at DESC, quote_id DESC) = 1
"""

STREAM_WEEKLY_COVERAGE_SQL = f"""
SELECT area, market, date_trunc('week', price_date)::DATE AS week_start, count(*) AS n_quotes,
       count(*) FILTER (price IS NULL) AS n_missing,
       count(*) FILTER (received_at::DATE - price_date > 7) AS n_late
FROM ({_DATED_QUOTES}) GROUP BY ALL
"""

STREAM_TAX_WEDGE_SQL = f"""
WITH priced AS (SELECT * FROM ({_DATED_QUOTES}) WHERE price IS NOT NULL)
SELECT inc.quote_id AS quote_id_inc, exc.quote_id AS quote_id_exc, area, city, grade, price_date,
       inc.price - exc.price AS tax_wedge
FROM priced inc JOIN priced exc USING (area, city, grade, price_date)
WHERE inc.market = 'retail_inc_tax' AND exc.market = 'retail_exc_tax'
  AND inc.received_at BETWEEN exc.received_at - INTERVAL 168 HOUR
                          AND exc.received_at + INTERVAL 168 HOUR
"""

STREAM_NEIGHBOUR_IMPUTE_SQL = NEIGHBOUR_IMPUTE_SQL
