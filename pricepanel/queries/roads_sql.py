"""DuckDB SQL equivalents of the ``roads`` queries."""

_PAIR_COLUMNS = (
    "city_name_origin, state_origin, city_name_destination, state_destination"
)
_REVERSED_PAIR_COLUMNS = (
    "city_name_destination, state_destination, city_name_origin, state_origin"
)

UNORDERED_PAIRS_SQL = """
WITH members AS (SELECT DISTINCT area, city_name, state FROM panel_prices)
SELECT DISTINCT a.city_name AS city_name_origin, a.state AS state_origin,
                b.city_name AS city_name_destination, b.state AS state_destination
FROM members a JOIN members b USING (area)
WHERE (a.city_name, a.state) < (b.city_name, b.state)
"""

PENDING_ROUTE_REQUESTS_SQL = f"""
SELECT {_PAIR_COLUMNS},
       replace(printf('https://routes.example/json?units=imperial&origins=%s,%s&destinations=%s,%s',
                      {_PAIR_COLUMNS}), ' ', '+') AS link,
       count(DISTINCT attempt) AS n_attempts
FROM ({UNORDERED_PAIRS_SQL}) LEFT JOIN route_responses USING ({_PAIR_COLUMNS})
GROUP BY {_PAIR_COLUMNS} HAVING count(body) FILTER (status = 200) = 0
"""

SYMMETRIZE_EDGES_SQL = f"""
SELECT {_PAIR_COLUMNS}, min(road_distance) AS road_distance
FROM (SELECT {_PAIR_COLUMNS}, road_distance FROM city_distances
      UNION ALL SELECT {_REVERSED_PAIR_COLUMNS}, road_distance FROM city_distances)
WHERE road_distance IS NOT NULL
  AND (city_name_origin, state_origin) != (city_name_destination, state_destination)
GROUP BY {_PAIR_COLUMNS}
"""

NEAREST_NEIGHBOURS_SQL = f"""
SELECT {_PAIR_COLUMNS},
       row_number() OVER (PARTITION BY city_name_origin, state_origin
                          ORDER BY road_distance, city_name_destination, state_destination)::INT
           AS neighbour_rank,
       road_distance
FROM ({SYMMETRIZE_EDGES_SQL}) QUALIFY neighbour_rank <= 10
"""

DISTANCE_EDGE_AUDIT_SQL = f"""
WITH unordered AS (
    SELECT {_PAIR_COLUMNS}, road_distance FROM city_distances
    WHERE (city_name_origin, state_origin) <= (city_name_destination, state_destination)
    UNION ALL
    SELECT {_REVERSED_PAIR_COLUMNS}, road_distance FROM city_distances
    WHERE (city_name_origin, state_origin) > (city_name_destination, state_destination)
)
SELECT {_PAIR_COLUMNS},
       CASE WHEN city_name_origin = city_name_destination AND state_origin = state_destination
                THEN 'self'
            WHEN count(road_distance) = 0 THEN 'missing'
            WHEN count(DISTINCT road_distance) > 1 THEN 'conflict'
            WHEN count(*) > 1 THEN 'repeated' END AS problem,
       count(*) AS n_rows, min(road_distance) AS min_distance, max(road_distance) AS max_distance
FROM unordered GROUP BY {_PAIR_COLUMNS} HAVING problem IS NOT NULL
"""
