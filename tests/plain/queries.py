"""Reference implementations of queries not expressible in SQL. Each takes a DuckDB connection."""

import heapq
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from statistics import fmean
from types import SimpleNamespace

import duckdb
import numpy as np

from pricepanel.queries import (
    economics_sql,
    landing_sql,
    panel_sql,
    roads_sql,
    taxes_sql,
)
from tests.awkward import arrow_table
from tests.plain import formats
from tests.plain.formats import first_number, jaro_winkler, rank_places, title

CUTOFF = datetime(2018, 1, 1)
MARKETS = {
    "Wholesale": "wholesale",
    "Retail (Excl. Tax)": "retail_exc_tax",
    "Retail (Incl. Tax)": "retail_inc_tax",
}


def _read_table(db, name, where="true"):
    relation = db.sql(f"SELECT * FROM {name} WHERE {where}")
    return [
        SimpleNamespace(**dict(zip(relation.columns, row)))
        for row in relation.fetchall()
    ]


def _run_sql_on_tables(sql, **tables):
    db = duckdb.connect()
    for name, rows in tables.items():
        db.register(name, arrow_table(name, rows))
    return db.sql(sql).fetchall()


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _enumerate_with_key(key, items):
    return [(key, idx, item) for idx, item in enumerate(items or [], start=1)]


def _read_successful_fetches(db, name, where="true"):
    return _read_table(db, name, f"status = 200 AND body IS NOT NULL AND {where}")


def _first_successful_pages(db, where="true"):
    pages = _read_successful_fetches(db, "price_pages", where)
    return {
        p.link: p
        for p in sorted(pages, key=lambda p: (p.attempt, p.fetch_id), reverse=True)
    }


def _latest_readable_workbooks(db):
    files = sorted(
        _read_table(db, "price_workbooks"), key=lambda f: (f.landed_at, f.file_id)
    )
    return {f.file_name: f for f in files if formats.xlsx_grid(f.payload) is not None}


def html_table_scan(db):
    for page in _read_successful_fetches(db, "price_pages"):
        yield from _enumerate_with_key(page.fetch_id, formats.html_grid(page.body))


def html_paragraph_text(db):
    for page in _read_table(db, "price_pages", "body IS NOT NULL"):
        yield from _enumerate_with_key(
            page.fetch_id, formats.html_paragraphs(page.body)
        )


def workbook_scan(db):
    for file in _read_table(db, "price_workbooks"):
        yield from _enumerate_with_key(file.file_id, formats.xlsx_grid(file.payload))


def csv_grid_scan(db):
    for report in _read_table(db, "tax_reports", "file_type = 'csv'"):
        yield from _enumerate_with_key(
            report.report_id, formats.csv_grid(report.body or "")
        )


def json_pairs_scan(db, where="true"):
    for file in _read_table(db, "gazetteer_files", where):
        entries = formats.parse_json(file.body)
        if isinstance(entries, list) and all(
            isinstance(entry, list)
            and all(isinstance(part, str | None) for part in entry)
            for entry in entries
        ):
            for idx, entry in enumerate(entries, start=1):
                if len(entry) > 1 and entry[0] and entry[1]:
                    yield file.file_id, idx, *entry[:2]


def empty_source_audit(db):
    landed = {p.link for p in _read_table(db, "price_pages")}
    landed |= {f.file_name for f in _read_table(db, "price_workbooks")}
    grids = {
        link: formats.html_grid(p.body)
        for link, p in _first_successful_pages(db).items()
    }
    grids |= {
        name: formats.xlsx_grid(f.payload)
        for name, f in _latest_readable_workbooks(db).items()
    }
    for s in _read_table(db, f"({landing_sql.SOURCE_MANIFEST_SQL})"):
        if not grids.get(s.locator):
            reason = "failed" if s.locator in landed else "not_landed"
            reason = "no_table" if s.locator in grids else reason
            yield s.locator, s.area, s.file_type, s.frequency, s.yr, reason


def _clean_page(rows):
    skip_markers = ("(S)", "(V)", "(P)", "S-Simple", "prices as of", "To print")
    rows_by_label = {}
    for row in rows:
        if row and row[0] and not any(marker in row[0] for marker in skip_markers):
            rows_by_label.setdefault(row[0], row)
    header = next(
        (row for label, row in rows_by_label.items() if "DATE" in label), [""]
    )
    for idx in range(1, len(header)):
        day = formats.parse_month_day(first_number(header[0]), header[idx])
        column = {
            label: (row[idx : idx + 1] or [None])[0]
            for label, row in rows_by_label.items()
        }
        if day and "Average" not in column.values():
            for label, cell in column.items():
                if (
                    cell != label
                    and "DATE" not in label
                    and label != "NATIONAL AVERAGE"
                ):
                    yield day, label, first_number(cell)


def _page_prices(page):
    source = (
        page.area,
        page.yr,
        page.grade,
        MARKETS.get(page.market.replace("%20", " ")),
    )
    return [
        (*source, *price) for price in _clean_page(formats.html_grid(page.body)[2:])
    ]


def tidy_html_prices(db, where="frequency = 'WEEKLY' AND yr >= 2010"):
    for page in _first_successful_pages(db, where).values():
        yield from _page_prices(page)


def tidy_daily_prices(db):
    return tidy_html_prices(db, "frequency = 'DAILY'")


def stream_page_ingest(db):
    for page in _read_successful_fetches(
        db, "price_pages", "frequency = 'WEEKLY' AND yr >= 2010"
    ):
        yield from ((page.fetch_id, *price) for price in _page_prices(page))


def tidy_saved_prices(db):
    rows = _read_table(
        db, "sheet_rows", "layout = 'page' AND row_idx > 2 ORDER BY row_idx"
    )
    for sheet_id, sheet in _group_by_key((row.sheet_id, row) for row in rows).items():
        first_row_by_label = {row.cells[0]: row for row in reversed(sheet) if row.cells}
        for day, label, price in _clean_page(row.cells for row in sheet):
            row = first_row_by_label[label]
            yield sheet_id, row.area, row.yr, row.grade, row.market, day, label, price


def workbook_prices(file):
    grid = formats.xlsx_grid(file.payload)
    source = file.area, file.yr, file.grade, MARKETS.get(file.market)
    for label, *cells in grid[3:]:
        if label and not any(
            marker in label for marker in ("(S)", "(V)", "(P)", "S-Simple")
        ):
            for header, cell in zip(grid[2][1:], cells):
                yield *source, formats.parse_month_day(
                    file.yr, header
                ), label, formats.decimal(cell)


def tidy_workbook_prices(db):
    for file in _latest_readable_workbooks(db).values():
        yield from workbook_prices(file)


def report_revisions(db):
    def get_min_prices(prices):
        grouped = _group_by_key(
            ((label, day), price) for *_, day, label, price in prices if day
        )
        return {
            key: min(set(values) - {None}, default=None)
            for key, values in grouped.items()
        }

    versions = [
        (
            ("html", page.link),
            (page.attempt, page.fetch_id, get_min_prices(_page_prices(page))),
        )
        for page in _read_successful_fetches(db, "price_pages")
    ] + [
        (
            ("xlsx", file.file_name),
            (file.landed_at, file.file_id, get_min_prices(workbook_prices(file))),
        )
        for file in _read_table(db, "price_workbooks")
        if formats.xlsx_grid(file.payload) is not None
    ]
    for report, history in _group_by_key(versions).items():
        for (_, previous, before), (_, version, after) in pairwise(sorted(history)):
            for key in {key for key, _ in before.items() ^ after.items()}:
                outcome = (
                    "added"
                    if key not in before
                    else "changed" if key in after else "removed"
                )
                yield *report, version, previous, *key, outcome, before.get(
                    key
                ), after.get(key)


def retail_price_response(db):
    margins = _run_sql_on_tables(
        economics_sql.PRICE_MARGINS_SQL,
        panel_prices=db.sql(economics_sql.PANEL_WITHOUT_SLIPS_SQL).fetchall(),
        city_distances=db.sql("FROM city_distances").fetchall(),
        tax_rates=[],
    )
    wholesale, retail = ({row[:4]: row[idx] for row in margins} for idx in (4, 6))
    observations = defaultdict(list)
    for city, state, day, grade in retail:
        lag_keys = [
            (city, state, day - timedelta(weeks=lag), grade) for lag in range(5)
        ]
        costs, prices = list(map(wholesale.get, lag_keys)), list(
            map(retail.get, lag_keys[:2])
        )
        if None not in costs + prices:
            features = [
                clip(curr - prev, 0)
                for curr, prev in pairwise(costs)
                for clip in (max, min)
            ]
            observations[state, grade].append([1, *features, prices[0] - prices[1]])
    for key, rows in observations.items():
        coefficients, _, rank, _ = np.linalg.lstsq(
            np.array(rows)[:, :-1], np.array(rows)[:, -1]
        )
        for lag, pair in enumerate(coefficients[1:].reshape(4, 2).tolist()):
            yield *key, lag, len(rows), *(pair if rank == 9 else [None, None])


def union_sources(db):
    return [*tidy_html_prices(db), *tidy_workbook_prices(db)]


def daily_weekly_reconciliation(db):
    daily, weekly = (
        _group_by_key(
            ((area, grade, market, city, day - timedelta(day.weekday())), price)
            for area, _, grade, market, day, city, price in rows
            if market
        )
        for rows in (tidy_daily_prices(db), tidy_html_prices(db))
    )
    for key, prices in daily.items():
        prices = [price for price in prices if price is not None]
        weekly_min = min(
            (price for price in weekly[key] if price is not None), default=None
        )
        yield *key, len(prices), fmean(prices) if prices else None, weekly_min


def daily_page_job(db):
    pages = _first_successful_pages(db)
    for s in _read_table(
        db, f"({landing_sql.SOURCE_MANIFEST_SQL})", "frequency = 'DAILY'"
    ):
        page = pages.get(s.locator)
        fetched = (
            (page.fetch_id, formats.html_grid(page.body) or None)
            if page
            else (None, None)
        )
        yield s.area, s.yr, s.grade, s.market, *fetched


def _read_dictionary(db, name):
    files = _read_table(db, "region_files", f"file_name = '{name}'")
    return (files and formats.parse_json(files[0].body)) or {}


def region_dimension(db):
    return {
        code: (code, title(name), file)
        for file in ("territories.json", "provinces.json")
        for code, name in _read_dictionary(db, file).items()
    }.values()


def _read_places(db, where="true"):
    return {row[2:] for row in json_pairs_scan(db, where)}


def _read_labels(db, where="true"):
    return {quote.city for quote in _read_table(db, "raw_prices", where)}


def _best_match(label, places):
    return (rank_places(label, places) or [(None, None, None)])[0]


def label_dictionary(db, labels=None):
    places = _read_places(db)
    states = {code: name for code, name, _ in region_dimension(db)}
    for label in _read_labels(db) if labels is None else labels:
        name, state, _ = _best_match(label, places)
        yield label, title(label), title(name), state, states.get(state)


def _resolve_labels(db, prices):
    label_lookup = {
        row[0]: row[1:] for row in label_dictionary(db, {row[5] for row in prices})
    }
    for area, yr, grade, market, day, label, price in prices:
        label, name, *state = label_lookup[label]
        yield area, yr, day, name, label, *state, grade, market, price


def weekly_price_job(db):
    return _resolve_labels(db, union_sources(db))


def canonical_panel(db):
    return _resolve_labels(
        db, [row[1:-1] for row in db.sql("FROM raw_prices").fetchall()]
    )


def score_name_pairs(db):
    for pair in _read_table(db, "name_reviews"):
        names = pair.city, pair.city_name
        yield pair.review_id, None if None in names else jaro_winkler(*names)


def fuzzy_best_match(db):
    places = _read_places(db)
    return [(label, *_best_match(label, places)) for label in _read_labels(db)]


def blocked_best_match(db):
    for area, label in db.sql("SELECT DISTINCT area, city FROM raw_prices").fetchall():
        yield area, label, *_best_match(label, _read_places(db, f"area = '{area}'"))


def imperfect_matches(db):
    inexact = [row for row in fuzzy_best_match(db) if row[3] is not None and row[3] < 1]
    inexact.sort(key=lambda row: (round(row[3], 9), row[0]))
    return [(rank, *row) for rank, row in enumerate(inexact[:100], start=1)]


def spelling_variants(db):
    places = _group_by_key((row[1:3], row[0]) for row in fuzzy_best_match(db) if row[1])
    return [
        (*place, len(labels), sorted(labels))
        for place, labels in places.items()
        if labels[1:]
    ]


def match_candidates(db):
    places = _read_places(db)
    name_counts = Counter(name for name, _ in places)
    for label in _read_labels(db):
        if name_counts[label] != 1:
            for rank, place in enumerate(rank_places(label, places)[:3], start=1):
                yield label, rank, *place


def similar_place_pairs(db):
    for a, b in combinations(sorted(_read_places(db)), 2):
        if round(jaro_winkler(a[0], b[0]), 9) >= 0.95:
            yield *a, *b, jaro_winkler(a[0], b[0])


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def spelling_clusters(db):
    quote_counts = Counter(
        city
        for city, _ in {(q.city, q.quote_id) for q in _read_table(db, "raw_prices")}
    )
    edges = [
        pair
        for pair in combinations(quote_counts, 2)
        if round(jaro_winkler(*pair), 9) >= 0.95
    ]
    for label, cluster in find_connected_components(quote_counts, edges).items():
        yield label, min(
            cluster, key=lambda member: (-quote_counts[member], member)
        ), len(cluster)


def match_table_refresh(db):
    old_labels = _read_labels(db, f"received_at < '{CUTOFF}'")
    old_places = _read_places(db, f"landed_at < '{CUTOFF}'")
    for label, *match in fuzzy_best_match(db):
        changed = list(_best_match(label, old_places)[:2]) != match[:2]
        yield label, *match, (
            "new" if label not in old_labels else "rematched" if changed else "kept"
        )


def stream_price_enrich(db):
    matches = {row[0]: row[1:3] for row in fuzzy_best_match(db)}
    rates = _group_by_key(
        (row[0], row[1:]) for row in db.sql(taxes_sql.USABLE_RATES_SQL).fetchall()
    )
    for q in _read_table(db, "(SELECT DISTINCT * FROM raw_prices)"):
        name, state = matches[q.city]
        prior_rates = [
            rate for rate in rates[state] if q.price_date and rate[0] <= q.price_date
        ]
        tax = max(prior_rates)[1] if prior_rates else None
        yield q.quote_id, name, state, q.price_date, q.grade, q.market, q.price, tax


def tax_schedule_job(db):
    codes = _read_dictionary(db, "tax_headings.json")
    for report in _read_table(
        db, "tax_reports", "file_type IN ('html', 'csv') AND body IS NOT NULL"
    ):
        grid = (formats.html_grid if report.file_type == "html" else formats.csv_grid)(
            report.body
        )
        blocks = [[]]
        for row in grid[4:]:
            blocks += [[]] * (not row[0])
            blocks[-1].append(row)
        for block in blocks:
            heading = block[1][0] if len(block) > 1 else None
            source = (
                report.report_id,
                report.file_type,
                codes.get(heading, heading),
                heading,
            )
            for label, *cells in block:
                for date_header, cell in zip(grid[3][1:], cells):
                    day = formats.make_date(*re.split("[-/]", date_header or ""))
                    if "Gasoline" in (label or "") and day and cell:
                        yield *source, day, formats.decimal(cell.replace("%", "", 1))


def _unambiguous_tax_rates(db):
    rates_by_key = _group_by_key(
        ((report_id, state, day), tax)
        for report_id, _, state, _, day, tax in tax_schedule_job(db)
        if state is not None and tax is not None
    )
    return [
        (*key, taxes[0])
        for key, taxes in sorted(rates_by_key.items())
        if len(set(taxes)) == 1
    ]


def _report_recency_keys(db):
    return {
        r.report_id: (r.edition, r.landed_at, r.report_id)
        for r in _read_table(db, "tax_reports")
    }


def tax_step_series(db):
    series = _group_by_key((row[:2], row[2:]) for row in _unambiguous_tax_rates(db))
    for (report_id, state), steps in series.items():
        end_dates = [day for day, _ in steps[1:]] + [None]
        for step_no, ((day, tax), end_date) in enumerate(
            zip(steps, end_dates), start=1
        ):
            if state in ("VK", "TL", "HX", "RM"):
                yield report_id, state, step_no, day, end_date, tax


def tax_schedule_merge(db):
    recency = _report_recency_keys(db)
    for key, rows in _group_by_key(
        (row[1:3], row) for row in _unambiguous_tax_rates(db)
    ).items():
        report_id, *_, tax = max(rows, key=lambda row: recency[row[0]])
        yield *key, tax, report_id, len(rows), len({row[3] for row in rows})


def _parse_route(body):
    payload = formats.parse_json(body)
    if payload is None:
        payload = formats.parse_json([*formats.html_paragraphs(body), None][0])
    if not isinstance(payload, dict):
        return False, None, None, None, None, None
    try:
        distance = payload["rows"][0]["elements"][0]["distance"]
    except (LookupError, TypeError):
        distance = {}
    text = distance.get("text")
    unit = text.rsplit(" ", 1)[1] if " " in (text or "") else None
    return (
        True,
        payload.get("status"),
        text,
        distance.get("value"),
        first_number(text),
        unit,
    )


def _pair_key(r):
    return (
        r.city_name_origin,
        r.state_origin,
        r.city_name_destination,
        r.state_destination,
    )


def _first_successful_routes(db):
    responses = _read_successful_fetches(
        db, "route_responses", "true ORDER BY attempt DESC, response_id DESC"
    )
    return {_pair_key(response): _parse_route(response.body) for response in responses}


def json_field_extract(db):
    return [
        (r.response_id, *_parse_route(r.body))
        for r in _read_successful_fetches(db, "route_responses")
    ]


def route_unit_audit(db):
    for pair, (*_, metres, distance, unit) in _first_successful_routes(db).items():
        if distance is not None and unit != "mi":
            yield *pair, distance, unit, metres / 1609.344


def distance_job(db, pairs=None):
    distances = {pair: route[4] for pair, route in _first_successful_routes(db).items()}
    pairs = db.sql(roads_sql.UNORDERED_PAIRS_SQL).fetchall() if pairs is None else pairs
    return [(*pair, distances.get(pair)) for pair in pairs]


def stream_nearest_neighbours(db):
    distances = [
        (*_pair_key(r), _parse_route(r.body)[4])
        for r in _read_successful_fetches(db, "route_responses")
    ]
    return _run_sql_on_tables(
        roads_sql.NEAREST_NEIGHBOURS_SQL, city_distances=distances
    )


def main_run(db):
    tables = _group_by_key((f"tax_{row[1]}", row[4:]) for row in tax_schedule_job(db))
    tables["prices"] = [(row[2], row[-1]) for row in weekly_price_job(db)]
    for name in ("prices", "tax_html", "tax_csv"):
        days = [day for day, _ in tables[name] if day]
        n_missing = sum(value is None for _, value in tables[name])
        yield name, len(tables[name]), n_missing, min(days, default=None), max(
            days, default=None
        )


def raw_to_combined(db):
    panel = [
        (name, state, state_name, label, area, yr, day, grade, market, price, None)
        for area, yr, day, name, label, state, state_name, grade, market, price in weekly_price_job(
            db
        )
    ]
    pairs = _run_sql_on_tables(roads_sql.UNORDERED_PAIRS_SQL, panel_prices=panel)
    reports = _group_by_key(
        (row[0], row[2:]) for row in tax_schedule_job(db) if row[1] == "csv"
    )
    return _run_sql_on_tables(
        panel_sql.COMBINED_PANEL_SQL,
        panel_prices=panel,
        city_distances=distance_job(db, pairs),
        tax_rates=reports[max(reports, key=_report_recency_keys(db).get, default=None)],
    )


def _neighbours(db):
    rows = db.sql(
        f"FROM ({roads_sql.NEAREST_NEIGHBOURS_SQL}) ORDER BY neighbour_rank"
    ).fetchall()
    return _group_by_key((row[:2], row[2:4]) for row in rows)


def _read_cities(db, where="true"):
    cities = db.sql(f"SELECT DISTINCT city_name, state FROM panel_prices WHERE {where}")
    return set(cities.fetchall())


def multi_hop_impute(db):
    neighbours = _neighbours(db)
    rows = db.sql(
        """SELECT price_date, grade, city_name, state, min(price) FROM panel_prices
           WHERE market = 'wholesale' AND price_date IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    for date_grade, prices in _group_by_key(
        (row[:2], (row[2:4], row[4])) for row in rows
    ).items():
        filled = {
            city: (0, price, *city) for city, price in prices if price is not None
        }
        missing = [city for city, price in prices if price is None]
        for hop in range(1, len(missing) + 1):
            prev_filled = dict(filled)
            for city in missing:
                donor = next(
                    (other for other in neighbours[city] if other in prev_filled), None
                )
                if donor and city not in prev_filled:
                    filled[city] = (hop, *prev_filled[donor][1:])
            if len(filled) == len(prev_filled):
                break
        yield from (
            (*city, *date_grade, *filled.get(city, [None] * 4)) for city in missing
        )


def neighbour_components(db):
    endpoints = {
        row[idx : idx + 2]
        for row in db.sql("FROM city_distances").fetchall()
        for idx in (0, 2)
    }
    edges = [
        (city, other) for city, others in _neighbours(db).items() for other in others
    ]
    markets = _read_cities(db, "market = 'wholesale' AND price IS NOT NULL")
    for city, component in find_connected_components(
        _read_cities(db) | endpoints, edges
    ).items():
        yield *city, *min(component), len(component), len(component & markets)


def _build_adjacency_list(db):
    return _group_by_key(
        (row[idx : idx + 2], (row[2 - idx : 4 - idx], row[4]))
        for row in db.sql("FROM city_distances WHERE road_distance >= 0").fetchall()
        for idx in (0, 2)
    )


def _shortest_distances(start, adjacency):
    distances, queue = {}, [(0.0, start)]
    while queue:
        distance, city = heapq.heappop(queue)
        if city not in distances:
            distances[city] = distance
            for neighbour, length in adjacency[city]:
                heapq.heappush(queue, (distance + length, neighbour))
    return distances


def market_distances(db):
    """Return the shortest-path distance from each panel city to every reachable market."""
    markets = _read_cities(db, "market = 'wholesale' AND price IS NOT NULL")
    adjacency = _build_adjacency_list(db)
    result = {}
    for start in _read_cities(db):
        distances = _shortest_distances(start, adjacency)
        result[start] = {
            city: distance for city, distance in distances.items() if city in markets
        }
    return result


def distance_completion(db):
    area_cities = db.sql(
        "SELECT DISTINCT area, city_name, state FROM panel_prices"
    ).fetchall()
    groups = list(_group_by_key((row[0], row[1:]) for row in area_cities).values())
    groups += [{row[:2], row[2:4]} for row in db.sql("FROM city_distances").fetchall()]
    pairs = {pair for group in groups for pair in combinations(sorted(group), 2)}
    adjacency = _build_adjacency_list(db)
    for origin, destinations in _group_by_key(pairs).items():
        distances = _shortest_distances(origin, adjacency)
        for city in destinations:
            direct = [
                length for neighbour, length in adjacency[origin] if neighbour == city
            ]
            outcome = (
                "measured"
                if direct
                else "estimated" if city in distances else "unreachable"
            )
            yield *origin, *city, min(direct, default=distances.get(city)), outcome


def dummy_regression_slope(units, dates, x, y):
    """Return the OLS slope of ``y`` on ``x``, with unit and date fixed effects as dummies."""
    codes = [
        np.unique(list(map(str, keys)), return_inverse=True)[1]
        for keys in (units, dates)
    ]
    indicators = np.hstack([np.eye(code.max() + 1)[code] for code in codes])
    x, y = np.array(x), np.array(y)
    x_resid = x - indicators @ np.linalg.lstsq(indicators, x)[0]
    return (
        float(x_resid @ y / (x_resid @ x_resid)) if x_resid @ x_resid > 1e-12 else None
    )


def tax_pass_through(db):
    rows = _read_table(db, f"({economics_sql.PUMP_PRICES_SQL})", "tax IS NOT NULL")
    by_grade = _group_by_key(
        (r.grade, ((r.city_name, r.state), r.price_date, r.tax, r.price)) for r in rows
    )
    for grade, observations in by_grade.items():
        cities, dates, *values = zip(*observations)
        slope = dummy_regression_slope(cities, dates, *values)
        yield grade, len(dates), len(set(cities)), len(set(dates)), slope
