"""DuckDB SQL equivalents of the ``taxes`` queries."""

from pricepanel.queries.series_sql import PRICE_SLIP_AUDIT_SQL

USABLE_RATES_SQL = """
SELECT state, tax_date, min(tax) AS tax FROM tax_rates WHERE tax_date IS NOT NULL
GROUP BY state, tax_date HAVING count(DISTINCT tax) = 1
"""

TAXED_PANEL_SQL = f"""
WITH in_force AS (
    SELECT state, price_date, arg_max(tax, tax_date) AS tax, max(tax_date) AS tax_date
    FROM (SELECT DISTINCT state, price_date FROM panel_prices)
         JOIN ({USABLE_RATES_SQL}) USING (state)
    WHERE tax_date <= price_date GROUP BY state, price_date
)
SELECT *, coalesce(price_date > (SELECT max(tax_date) FROM tax_rates), false) AS past_schedule
FROM panel_prices LEFT JOIN in_force USING (state, price_date)
"""

ASOF_RATE_JOIN_SQL = f"""
SELECT city_name, state, price_date, grade, market, price, tax, tax_date, past_schedule
FROM ({TAXED_PANEL_SQL})
"""

TAX_SCHEDULE_CHECK_SQL = f"""
WITH wedges AS (
    SELECT state, area, city, grade, price_date,
           min(price) FILTER (market = 'retail_inc_tax')
               - min(price) FILTER (market = 'retail_exc_tax') AS wedge
    FROM panel_prices ANTI JOIN ({PRICE_SLIP_AUDIT_SQL}) USING (price_date, grade, market, price)
    GROUP BY ALL HAVING wedge IS NOT NULL
), weeks AS (
    SELECT state, now.price_date, count(*) AS n_series,
           median(earlier.wedge) AS wedge_before, median(now.wedge) AS wedge_after
    FROM wedges now JOIN wedges earlier USING (state, area, city, grade)
    WHERE earlier.price_date = now.price_date - 7 GROUP BY ALL
), rates AS ({USABLE_RATES_SQL}), taxed AS (
    SELECT weeks.*, arg_max(tax, tax_date) FILTER (tax_date <= price_date - 7) AS tax_before,
           arg_max(tax, tax_date) FILTER (tax_date <= price_date) AS tax_after
    FROM weeks LEFT JOIN rates USING (state) GROUP BY ALL
)
SELECT *, CASE WHEN tax_before IS NULL OR tax_after IS NULL THEN 'no_rate'
               WHEN round((wedge_after - wedge_before) - (tax_after - tax_before), 6)
                    BETWEEN -1 AND 1 THEN 'agrees'
               WHEN tax_before = tax_after THEN 'unscheduled' ELSE 'differs' END AS outcome
FROM taxed
"""

DAILY_TAX_CALENDAR_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(tax_date), max(tax_date), INTERVAL 1 DAY))::DATE AS today
    FROM tax_rates
),
calendar AS (SELECT state, today FROM (SELECT DISTINCT state FROM tax_rates), days)
SELECT c.state, today AS tax_date, tax, r.tax_date AS effective_from
FROM calendar c ASOF LEFT JOIN ({USABLE_RATES_SQL}) r ON c.state = r.state AND today >= r.tax_date
"""
