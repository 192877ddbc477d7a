"""DuckDB reference SQL for the ``panel`` queries."""

from pricepanel.queries.roads_sql import NEAREST_NEIGHBOURS_SQL
from pricepanel.queries.taxes_sql import TAXED_PANEL_SQL

_OBSERVED_PRICES_SQL = """
SELECT city_name, state, price_date, grade, min(price) AS price FROM panel_prices
WHERE market = 'wholesale' AND price_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

DONOR_CANDIDATES_SQL = f"""
WITH gaps AS (
    SELECT DISTINCT city_name, state, price_date, grade FROM panel_prices
    WHERE market = 'wholesale' AND price_date IS NOT NULL AND price IS NULL
)
SELECT g.*, coalesce(neighbour_rank, 0) AS neighbour_rank, city_name_destination, state_destination,
       d.price AS price_destination
FROM gaps g
LEFT JOIN ({NEAREST_NEIGHBOURS_SQL}) ON city_name_origin = g.city_name AND state_origin = g.state
LEFT JOIN ({_OBSERVED_PRICES_SQL}) d ON d.city_name = city_name_destination AND d.state = state_destination
                         AND d.price_date = g.price_date AND d.grade = g.grade
"""

NEIGHBOUR_IMPUTE_SQL = f"""
SELECT city_name, state, price_date, grade, city_name_destination, state_destination,
       neighbour_rank AS rank_imputed, price_destination AS price_imputed
FROM ({DONOR_CANDIDATES_SQL}) WHERE price_destination IS NOT NULL
QUALIFY neighbour_rank = min(neighbour_rank) OVER (PARTITION BY city_name, state, price_date, grade)
"""

ENRICHED_PANEL_SQL = f"""
SELECT p.* REPLACE (if(past_schedule, NULL, tax) AS tax),
       if(market = 'wholesale' AND price IS NULL, f.price_imputed, NULL) AS price_imputed
FROM ({TAXED_PANEL_SQL}) p
LEFT JOIN ({NEIGHBOUR_IMPUTE_SQL}) f USING (city_name, state, price_date, grade)
"""

COMBINED_PANEL_SQL = f"""
SELECT yr, price_date, city_name, state, state_name, market, grade, tax, price, price_imputed
FROM ({ENRICHED_PANEL_SQL})
"""

STAGE_CSV_ROUNDTRIP_SQL = """
WITH texts AS (
    SELECT yr, price_date, price,
           nullif(nullif(COLUMNS('^(area|city|state|grade|market)'), ''), 'NA')
    FROM panel_prices
)
SELECT area, yr, price_date, city_name, city, state, state_name, grade, market, price FROM texts
"""

CHART_SERIES_SQL = f"""
SELECT city_name, state, grade, market,
       row_number() OVER (PARTITION BY city_name, state, grade, market ORDER BY price_date)::INT
           AS point_no,
       price_date, coalesce(min(c.price), min(price_imputed)) AS price,
       count(c.price) = 0 AND count(price_imputed) > 0 AS is_imputed, min(tax) AS tax
FROM ({COMBINED_PANEL_SQL}) c
WHERE state IN ('VK', 'TL', 'HX', 'RM') AND price_date IS NOT NULL
GROUP BY city_name, state, grade, market, price_date
"""

IMPUTATION_BACKTEST_SQL = f"""
WITH cases AS ({_OBSERVED_PRICES_SQL}),
errors AS (
    SELECT c.state, c.grade, neighbour_rank, abs(d.price - c.price) AS miss
    FROM cases c
    JOIN ({NEAREST_NEIGHBOURS_SQL}) ON city_name_origin = c.city_name AND state_origin = c.state
    JOIN cases d ON d.city_name = city_name_destination AND d.state = state_destination
                AND d.price_date = c.price_date AND d.grade = c.grade
    QUALIFY neighbour_rank
        = min(neighbour_rank) OVER (PARTITION BY c.city_name, c.state, c.price_date, c.grade)
)
SELECT state, grade, neighbour_rank, count(*) AS n_cases,
       avg(miss) AS mean_abs_error, max(miss) AS max_abs_error
FROM errors GROUP BY ALL
"""

MISSING_BY_YEAR_SQL = """
SELECT year(price_date)::INT AS yr, city_name, state, grade, count(*) AS n_missing
FROM panel_prices WHERE market = 'wholesale' AND price IS NULL GROUP BY 1, 2, 3, 4
"""

NO_DONOR_AUDIT_SQL = f"""
SELECT year(price_date)::INT AS yr, city_name, state, grade, count(*) AS n_gaps
FROM (SELECT city_name, state, price_date, grade FROM ({DONOR_CANDIDATES_SQL})
      GROUP BY ALL HAVING count(price_destination) = 0)
GROUP BY ALL
"""

RESIDUAL_MISSING_SQL = f"""
SELECT yr, city_name, state, market, grade, count(*) AS n_missing
FROM ({COMBINED_PANEL_SQL}) WHERE price IS NULL AND price_imputed IS NULL GROUP BY ALL
"""

_EDITIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS table_name, {state_col} AS state, ({row_cols})::VARCHAR AS row, is_early
        FROM (SELECT {non_string_cols}, nullif(nullif(COLUMNS('^(area|city|state|grade|market)'), ''), 'NA'),
                     coalesce({cutoff_predicate}, false) AS is_early
              FROM {source_table})"""
    for stage, source_table, state_col, non_string_cols, row_cols, cutoff_predicate in (
        (
            *("prices", "panel_prices", "state", "yr, price_date, price"),
            "area, yr, price_date, city_name, city, state_name, grade, market, price",
            "loaded_at < DATE '2018-01-01'",
        ),
        (
            *("tax_rates", "tax_rates", "state", "tax_date, tax"),
            "state_name, tax_date, tax",
            "tax_date < DATE '2018-01-01'",
        ),
        (
            *("distances", "city_distances", "state_origin", "road_distance"),
            "city_name_origin, city_name_destination, state_destination, road_distance",
            "true",
        ),
    )
)

STAGE_REPUBLISH_SQL = f"""
SELECT table_name, state, count(*) FILTER (is_early) AS n_before, count(*) AS n_after,
       count(DISTINCT row) - count(DISTINCT row) FILTER (is_early) AS n_new
FROM ({_EDITIONS_SQL}) GROUP BY table_name, state
"""
