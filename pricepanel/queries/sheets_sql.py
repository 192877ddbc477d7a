"""DuckDB SQL equivalents of the ``sheets`` queries."""

_FIRST_NUMBER = r"""
try_cast(replace(regexp_extract(cell, '-?(\d[\d,]*(\.\d+)?|\.\d+)'), ',', '') AS DOUBLE)"""

_STRICT_NUMBER = r"""
if(regexp_full_match(regexp_replace(cell, '%', ''), '-?(\d+(\.\d+)?|\.\d+)'),
   try_cast(regexp_replace(cell, '%', '') AS DOUBLE), NULL)"""

_PAGE_CELLS = """
SELECT sheet_id, row_idx, cells[1] AS row_label,
       generate_subscripts(cells, 1)::INT AS col_idx, unnest(cells) AS cell
FROM sheet_rows WHERE layout = 'page' AND row_idx > 2
"""

UNPIVOT_WIDE_SQL = """
WITH sized AS (
    SELECT *, if(layout = 'tax', 4, 3) AS header_idx,
           max(len(cells)) OVER (PARTITION BY sheet_id) AS width
    FROM sheet_rows
),
body AS (
    SELECT *, unnest(range(2, width + 1))::INT AS col_idx FROM sized WHERE row_idx > header_idx
)
SELECT b.sheet_id, b.row_idx, col_idx, b.cells[1] AS row_label,
       h.cells[col_idx] AS column_head, b.cells[col_idx] AS cell
FROM body b LEFT JOIN sheet_rows h ON h.sheet_id = b.sheet_id AND h.row_idx = b.header_idx
"""

HEADER_DATES_SQL = rf"""
WITH cells AS ({_PAGE_CELLS}),
headers AS (
    SELECT sheet_id, row_idx, {_FIRST_NUMBER} AS yr
    FROM cells WHERE col_idx = 1 AND contains(cell, 'DATE')
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY sheet_id)
)
SELECT sheet_id, col_idx, cell AS column_head,
       try(make_date(if(yr % 1 = 0 AND yr BETWEEN 1 AND 9999, yr, NULL)::INT,
                     regexp_extract(cell, '^(\d\d?)/(\d\d?)', 1)::INT,
                     regexp_extract(cell, '^(\d\d?)/(\d\d?)', 2)::INT)) AS price_date,
       EXISTS (FROM cells a
               WHERE a.sheet_id = c.sheet_id AND a.col_idx = c.col_idx AND a.cell = 'Average')
           AS is_average
FROM cells c JOIN headers USING (sheet_id, row_idx) WHERE col_idx > 1
"""

HEADER_BROADCAST_SQL = f"""
SELECT sheet_id, row_idx, col_idx, cells[1] AS row_label, price_date, cells[col_idx] AS cell
FROM sheet_rows JOIN ({HEADER_DATES_SQL}) USING (sheet_id)
WHERE layout = 'page' AND row_idx > 2 AND NOT is_average
  AND NOT contains(coalesce(cells[1], ''), 'DATE')
"""

BLOCK_HEADING_SQL = """
WITH labels AS (
    SELECT sheet_id, row_idx, nullif(cells[1], '') AS row_label
    FROM sheet_rows WHERE layout = 'tax' AND row_idx > 4
),
blocks AS (
    SELECT *, sum((row_label IS NULL)::INT) OVER (PARTITION BY sheet_id ORDER BY row_idx)::INT
                  AS block_no
    FROM labels
)
SELECT *, nth_value(row_label, 2) OVER (
              PARTITION BY sheet_id, block_no ORDER BY row_idx
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS heading
FROM blocks
"""

DROPPED_ROW_AUDIT_SQL = r"""
SELECT sheet_id, row_idx, cells[1] AS row_label,
       CASE WHEN row_idx <= 2 THEN 'title'
            WHEN coalesce(cells[1], '') = '' THEN 'blank'
            WHEN regexp_matches(cells[1], '\([SVP]\)|S-Simple|prices as of|To print') THEN 'noise'
            WHEN row_number() OVER (PARTITION BY sheet_id, cells[1], row_idx > 2
                                    ORDER BY row_idx) > 1 THEN 'repeat'
            WHEN contains(cells[1], 'DATE') THEN 'header'
            WHEN cells[1] = 'NATIONAL AVERAGE' THEN 'national'
            WHEN len(cells) > 1 AND list_count(cells) = len(cells) AND list_unique(cells) = 1
                THEN 'banner'
            ELSE 'data' END AS outcome
FROM sheet_rows WHERE layout = 'page'
"""

REPEATED_LABEL_AUDIT_SQL = """
WITH repeats AS (
    SELECT sheet_id, row_idx, cells,
           first(row_idx) OVER same_label AS first_row_idx, first(cells) OVER same_label AS kept
    FROM sheet_rows WHERE layout = 'page' AND row_idx > 2 AND cells[1] != ''
    WINDOW same_label AS (PARTITION BY sheet_id, cells[1] ORDER BY row_idx)
)
SELECT sheet_id, row_idx, cells[1] AS row_label, first_row_idx, count(*)::INT AS n_differing
FROM (SELECT *, unnest(range(1, greatest(len(cells), len(kept)) + 1)) AS i FROM repeats)
WHERE cells[i] IS DISTINCT FROM kept[i]
GROUP BY ALL
"""

SHEET_LAYOUT_AUDIT_SQL = f"""
WITH shapes AS (
    SELECT sheet_id, count(*) AS n_rows, max(width)::INT AS n_cols,
           count(*) FILTER (len(cells) < width) AS n_short_rows
    FROM (SELECT *, max(len(cells)) OVER (PARTITION BY sheet_id) AS width
          FROM sheet_rows WHERE layout = 'page')
    GROUP BY sheet_id
),
marks AS (
    SELECT sheet_id, count(DISTINCT row_label) FILTER (contains(row_label, 'DATE')) AS headers,
           count(DISTINCT col_idx) FILTER (cell = 'Average') AS averages
    FROM ({_PAGE_CELLS}) GROUP BY sheet_id
)
SELECT shapes.*, coalesce(headers, 0) AS n_headers, coalesce(averages, 0) AS n_average_cols,
       n_headers = 1 AND n_average_cols = 1 AS is_valid
FROM shapes LEFT JOIN marks USING (sheet_id)
"""

SHEET_TAILS_SQL = """
SELECT sheet_id, row_idx,
       row_number() OVER (PARTITION BY sheet_id ORDER BY row_idx DESC)::INT AS from_end,
       cells[1] AS row_label, cells[2] AS first_cell
FROM sheet_rows WHERE row_idx > 2 QUALIFY from_end <= 15
"""

CELL_NUMBERS_SQL = f"""
SELECT cell, count(*) AS n_cells, {_FIRST_NUMBER} AS first_number, {_STRICT_NUMBER} AS strict_number
FROM (SELECT unnest(cells) AS cell FROM sheet_rows) WHERE cell IS NOT NULL GROUP BY cell
"""

PUBLISHED_AVERAGE_CHECK_SQL = f"""
WITH cells AS (SELECT *, {_FIRST_NUMBER} AS number FROM ({_PAGE_CELLS})),
averages AS (
    SELECT sheet_id, min(col_idx) AS average_idx FROM cells WHERE cell = 'Average'
    GROUP BY sheet_id HAVING count(DISTINCT col_idx) = 1
)
SELECT sheet_id, row_idx, row_label, max(number) FILTER (col_idx = average_idx) AS published,
       count(number) FILTER (col_idx NOT IN (1, average_idx)) AS n_prices,
       avg(number) FILTER (col_idx NOT IN (1, average_idx)) AS mean_price
FROM cells JOIN averages USING (sheet_id)
GROUP BY sheet_id, row_idx, row_label HAVING published IS NOT NULL
"""

RATE_SCHEDULE_SQL = rf"""
WITH codes AS (
    SELECT key AS heading, value ->> '$' AS code
    FROM (SELECT body FROM region_files WHERE file_name = 'tax_headings.json'), json_each(body)
)
SELECT sheet_id, coalesce(code, heading) AS state, heading AS state_name,
       try_cast(replace(column_head, '/', '-') AS DATE) AS tax_date, {_STRICT_NUMBER} AS tax
FROM ({UNPIVOT_WIDE_SQL}) JOIN ({BLOCK_HEADING_SQL}) USING (sheet_id, row_idx, row_label)
     LEFT JOIN codes USING (heading)
WHERE contains(row_label, 'Gasoline') AND cell != '' AND tax_date IS NOT NULL
  AND regexp_full_match(column_head, '\d\d\d\d[-/]\d\d?[-/]\d\d?')
"""
