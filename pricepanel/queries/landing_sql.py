"""DuckDB reference SQL for the ``landing`` queries."""

SOURCE_MANIFEST_SQL = """
WITH areas AS (SELECT area FROM price_pages UNION SELECT area FROM price_workbooks),
kinds AS (
    SELECT 'html' AS file_type, 'DAILY' AS frequency, unnest(range(2016, 2019))::INT AS yr
    UNION ALL SELECT 'html', 'WEEKLY', unnest(range(2000, 2017))::INT
    UNION ALL SELECT 'xlsx', 'WEEKLY', unnest(range(2017, 2019))::INT
),
sources AS (
    SELECT area, file_type, frequency, yr, grade,
           if(file_type = 'html', replace(name, ' ', '%20'), name) AS market
    FROM areas, kinds, (VALUES ('Unleaded'), ('Premium')) grades(grade),
         (VALUES ('Retail (Incl. Tax)'), ('Retail (Excl. Tax)'), ('Wholesale')) markets(name)
)
SELECT *,
       format(if(file_type = 'html',
                 'https://reports.example/{0}/{1}/{2}/{3}/{4}/{1}_{2}_{3}_{4}.htm',
                 '{0}/{1}_{2}_{3}_{4}.xlsx'),
              area, grade, market, frequency, yr) AS locator
FROM sources
"""

ATTACH_PAYLOADS_SQL = f"""
WITH chosen AS (
    SELECT * FROM price_pages WHERE status = 200 AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY attempt, fetch_id) = 1
)
SELECT locator,
       (SELECT count(DISTINCT attempt) FROM price_pages p WHERE p.link = locator) AS n_attempts,
       fetch_id, body
FROM ({SOURCE_MANIFEST_SQL}) LEFT JOIN chosen ON link = locator
WHERE file_type = 'html'
"""

JSON_PAIRS_SCAN_SQL = r"""
WITH outlines AS (
    SELECT *, regexp_replace(regexp_replace(body, '"([^"\\]|\\.)*"|null', '@', 'g'), '\s', '', 'g')
                  AS outline
    FROM gazetteer_files
), files AS (
    SELECT file_id, try(from_json(body, '[["VARCHAR"]]')) AS entries FROM outlines
    WHERE regexp_full_match(outline, '\[(\[(@(,@)*)?\](,\[(@(,@)*)?\])*)?\]')
)
SELECT file_id, entry_idx::INT AS entry_idx, entry[1] AS city_name, entry[2] AS state
FROM (SELECT *, generate_subscripts(entries, 1) AS entry_idx, unnest(entries) AS entry FROM files)
WHERE city_name != '' AND state != ''
"""

STAGE_SNAPSHOT_SQL = """
WITH contents(table_name, yr, is_null, n_bytes) AS (
    SELECT 'price_pages', yr, body IS NULL, coalesce(strlen(body), 0) FROM price_pages
    UNION ALL SELECT 'price_workbooks', yr, false, octet_length(payload) FROM price_workbooks
    UNION ALL SELECT 'raw_prices', yr, price IS NULL, 0 FROM raw_prices
)
SELECT table_name, yr, count(*) AS n_rows, count(*) FILTER (is_null) AS n_null,
       sum(n_bytes)::BIGINT AS n_bytes
FROM contents GROUP BY table_name, yr
"""
