"""DuckDB reference SQL for the ``economics`` queries."""

from pricepanel.queries.panel_sql import COMBINED_PANEL_SQL
from pricepanel.queries.roads_sql import NEAREST_NEIGHBOURS_SQL
from pricepanel.queries.series_sql import PRICE_SLIP_AUDIT_SQL
from pricepanel.queries.taxes_sql import TAXED_PANEL_SQL, USABLE_RATES_SQL

PUMP_PRICES_SQL = f"""
SELECT city_name, state, price_date, grade, min(price) AS price, min(tax) AS tax
FROM ({TAXED_PANEL_SQL})
WHERE market = 'retail_inc_tax' AND price_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

PRICE_MARGINS_SQL = f"""
SELECT city_name, state, price_date, grade,
       coalesce(min(price) FILTER (market = 'wholesale'), min(price_imputed)) AS wholesale,
       count(price) FILTER (market = 'wholesale') = 0 AND count(price_imputed) > 0 AS is_imputed,
       min(price) FILTER (market = 'retail_exc_tax') AS retail_exc_tax,
       min(price) FILTER (market = 'retail_inc_tax') AS retail_inc_tax,
       retail_exc_tax - wholesale AS retail_margin, retail_inc_tax - retail_exc_tax AS tax_wedge,
       min(tax) AS tax
FROM ({COMBINED_PANEL_SQL}) WHERE price_date IS NOT NULL
GROUP BY city_name, state, price_date, grade
"""

TAX_CHANGE_EFFECTS_SQL = f"""
WITH changes AS (
    SELECT state, tax_date, lag(tax) OVER (PARTITION BY state ORDER BY tax_date) AS tax_before,
           tax AS tax_after
    FROM ({USABLE_RATES_SQL}) QUALIFY tax_before != tax_after
),
nearby AS (
    SELECT c.*, grade, price, p.state = c.state AS own, price_date < tax_date AS earlier
    FROM changes c JOIN ({PUMP_PRICES_SQL}) p ON price_date BETWEEN tax_date - 28 AND tax_date + 27
)
SELECT state, tax_date, grade, tax_before, tax_after,
       count(*) FILTER (own AND earlier) AS n_before,
       count(*) FILTER (own AND NOT earlier) AS n_after,
       avg(price) FILTER (own AND earlier) AS mean_before,
       avg(price) FILTER (own AND NOT earlier) AS mean_after,
       avg(price) FILTER (NOT own AND earlier) AS others_before,
       avg(price) FILTER (NOT own AND NOT earlier) AS others_after
FROM nearby GROUP BY ALL HAVING n_before > 0 AND n_after > 0
"""

BORDER_PRICE_GAPS_SQL = f"""
WITH observed AS (SELECT * FROM ({PUMP_PRICES_SQL}) WHERE tax IS NOT NULL)
SELECT city_name_origin, state_origin, city_name_destination, state_destination, o.grade,
       year(o.price_date)::INT AS yr, count(*) AS n_dates,
       avg(o.price) AS price_origin, avg(d.price) AS price_destination,
       avg(o.tax) AS tax_origin, avg(d.tax) AS tax_destination
FROM ({NEAREST_NEIGHBOURS_SQL})
JOIN observed o ON o.city_name = city_name_origin AND o.state = state_origin
JOIN observed d ON d.city_name = city_name_destination AND d.state = state_destination
               AND d.price_date = o.price_date AND d.grade = o.grade
WHERE state_origin != state_destination GROUP BY ALL
"""

QUARTERLY_MARGINS_SQL = """
WITH margins AS (
    SELECT city_name, state, quarter(price_date) AS season,
           min(price) FILTER (market = 'retail_exc_tax')
               - min(price) FILTER (market = 'wholesale') AS margin
    FROM panel_prices GROUP BY city_name, state, price_date, grade
)
SELECT city_name, state,
       median(margin) FILTER (season = 1) AS margin_q1,
       median(margin) FILTER (season = 2) AS margin_q2,
       median(margin) FILTER (season = 3) AS margin_q3,
       median(margin) FILTER (season = 4) AS margin_q4
FROM margins WHERE margin IS NOT NULL GROUP BY ALL HAVING count(DISTINCT season) = 4
"""

PANEL_WITHOUT_SLIPS_SQL = f"""
SELECT p.* REPLACE (if(is_slip, NULL, p.price) AS price)
FROM panel_prices p
LEFT JOIN (SELECT DISTINCT price_date, grade, market, price, true is_slip
           FROM ({PRICE_SLIP_AUDIT_SQL})) USING (price_date, grade, market, price)
"""

STATE_PRICE_INDEX_SQL = f"""
WITH prices AS (
    SELECT state, grade, market, city_name, date_trunc('week', price_date)::DATE AS week_start,
           min(price) AS price,
           dense_rank() OVER (PARTITION BY state, grade, market ORDER BY week_start) AS nth
    FROM ({PANEL_WITHOUT_SLIPS_SQL}) WHERE price IS NOT NULL AND price_date IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
),
weeks AS (
    SELECT state, grade, market, now.week_start, count(*) AS n_cities, avg(now.price) AS mean_price,
           count(earlier.price) AS n_matched, geomean(now.price / earlier.price) AS factor
    FROM prices now
    LEFT JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM prices) earlier
        USING (state, grade, market, city_name, nth)
    GROUP BY ALL
),
chained AS (
    SELECT *, max(week_start) FILTER (n_matched = 0)
              OVER (PARTITION BY state, grade, market ORDER BY week_start) AS base_week
    FROM weeks
)
SELECT * EXCLUDE factor, 100 * product(coalesce(factor, 1))
       OVER (PARTITION BY state, grade, market, base_week ORDER BY week_start) AS price_index
FROM chained
"""
