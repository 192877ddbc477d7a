"""DuckDB reference SQL for the ``names`` queries, which scores all pairs by brute force."""

from pricepanel.queries.landing_sql import JSON_PAIRS_SCAN_SQL

# DuckDB compares bytes, so first map each distinct character in a pair to a single ASCII code.
_JARO_WINKLER_SQL_TEMPLATE = """
SELECT * EXCLUDE (letters, codes, jaro, prefix),
       if(round(jaro, 9) > 0.7, jaro + 0.1::DOUBLE * prefix * (1 - jaro), jaro) AS jw
FROM (
    SELECT *, array_to_string(list_sort(list_distinct(string_split(city || city_name, ''))), '')
                  AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes,
           jaro_similarity(translate(city, letters, codes), translate(city_name, letters, codes))
               AS jaro,
           len([n FOR n IN [1, 2, 3, 4] IF left(city, n) = left(city_name, n)]) AS prefix
    FROM {pairs}
)
"""

SCORE_NAME_PAIRS_SQL = f"SELECT review_id, jw FROM ({_JARO_WINKLER_SQL_TEMPLATE.format(pairs='name_reviews')})"

RANKED_PLACES_SQL = f"""
WITH pairs AS (
    FROM (SELECT DISTINCT city FROM raw_prices)
    LEFT JOIN (SELECT DISTINCT city_name, state FROM ({JSON_PAIRS_SCAN_SQL})) ON true
)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY round(jw, 9) DESC, city_name, state)::INT
           AS candidate_rank,
       city_name, state, jw
FROM ({_JARO_WINKLER_SQL_TEMPLATE.format(pairs="pairs")})
"""

FUZZY_BEST_MATCH_SQL = f"""
SELECT city, city_name, state, jw FROM ({RANKED_PLACES_SQL}) WHERE candidate_rank = 1
"""

MATCH_CANDIDATES_SQL = f"""
FROM ({RANKED_PLACES_SQL}) WHERE city_name IS NOT NULL
QUALIFY count(*) FILTER (city = city_name) OVER (PARTITION BY city) != 1 AND candidate_rank <= 3
"""

IMPERFECT_MATCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY round(jw, 9), city)::INT AS review_rank, *
FROM ({FUZZY_BEST_MATCH_SQL}) WHERE jw < 1 QUALIFY review_rank <= 100
"""

SPELLING_VARIANTS_SQL = f"""
SELECT city_name, state, count(*) AS n_spellings, list(city ORDER BY city) AS spellings
FROM ({FUZZY_BEST_MATCH_SQL}) WHERE city_name IS NOT NULL GROUP BY ALL HAVING n_spellings > 1
"""
