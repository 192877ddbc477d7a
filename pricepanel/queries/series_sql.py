"""DuckDB SQL equivalents of the ``series`` queries."""

_SERIES_KEY = "city_name, state, grade, market"

_SERIES_POINTS_SQL = f"""
SELECT {_SERIES_KEY}, price_date, min(price) AS price FROM panel_prices
WHERE price_date IS NOT NULL GROUP BY ALL
"""

WESTERN_COVERAGE_SQL = """
SELECT state, state_name, city_name, count(*) AS n_rows,
       count(*) OVER (PARTITION BY state, state_name) AS n_cities
FROM panel_prices WHERE state IN ('VK', 'TL', 'HX', 'RM') GROUP BY state, state_name, city_name
"""

ENTITIES_PER_REGION_SQL = """
SELECT state, state_name, count(DISTINCT city_name) AS n_cities FROM panel_prices GROUP BY ALL
"""

PRICE_SLIP_AUDIT_SQL = """
WITH logged AS (
    SELECT *, log10(if(price > 0, price, NULL)) AS digits,
           median(floor(1000 * digits + 0.5))
               OVER (PARTITION BY date_trunc('month', price_date), grade, market)
               / 1000 AS usual_digits
    FROM panel_prices WHERE price IS NOT NULL AND price_date IS NOT NULL
)
SELECT city_name, state, city, price_date, grade, market, price,
       pow(10, usual_digits) AS usual_price, round(digits - usual_digits)::INT AS places
FROM logged WHERE price <= 0 OR places != 0
"""

SERIES_KEY_AUDIT_SQL = f"""
WITH dates AS (
    SELECT {_SERIES_KEY}, price_date, count(*) AS n, count(price) AS n_prices,
           price_date - lag(price_date) OVER (PARTITION BY {_SERIES_KEY} ORDER BY price_date) AS gap
    FROM panel_prices GROUP BY {_SERIES_KEY}, price_date
)
SELECT {_SERIES_KEY}, sum(n)::BIGINT AS n_rows, sum(if(price_date IS NULL, n, 0))::BIGINT AS n_undated,
       count(price_date) AS n_dates, count(price_date) FILTER (n > 1) AS n_repeated_dates,
       list_reduce(list(gap) FILTER (gap IS NOT NULL), lambda a, b: gcd(a, b))::INT AS step_days,
       sum(n_prices) = 0 AS all_missing
FROM dates GROUP BY {_SERIES_KEY}
"""

FILL_TIME_GAPS_SQL = f"""
WITH dated AS (
    SELECT {_SERIES_KEY}, date_trunc('week', price_date)::DATE AS week_start, price_date, price
    FROM panel_prices WHERE price_date IS NOT NULL
),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM dated
)
SELECT {_SERIES_KEY}, week_start, count(price_date) AS n_rows, min(price) AS price
FROM (SELECT * FROM (SELECT DISTINCT {_SERIES_KEY} FROM dated), weeks)
LEFT JOIN dated USING ({_SERIES_KEY}, week_start)
GROUP BY ALL
"""

FORWARD_FILL_SQL = f"""
SELECT *, arg_max(price, price_date) OVER so_far AS price_filled,
       max(if(price IS NULL, NULL, price_date)) OVER so_far AS filled_from
FROM ({_SERIES_POINTS_SQL}) WINDOW so_far AS (PARTITION BY {_SERIES_KEY} ORDER BY price_date)
"""

MISSING_SPELLS_SQL = f"""
SELECT {_SERIES_KEY}, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) AS n_dates, resumed_on
FROM (SELECT *, min(if(price IS NULL, NULL, price_date))
                    OVER (PARTITION BY {_SERIES_KEY} ORDER BY price_date DESC) AS resumed_on
      FROM ({_SERIES_POINTS_SQL}))
WHERE price IS NULL GROUP BY ALL
"""

PRICE_CHART_SERIES_SQL = """
SELECT grade, market, city, state,
       row_number() OVER (PARTITION BY grade, market, city, state
                          ORDER BY price_date, price NULLS LAST) AS point_no,
       price_date, price, state = 'VK' AS highlighted, state IN ('VK', 'TL', 'HX', 'RM') AS western
FROM panel_prices WHERE price_date IS NOT NULL
"""
