"""Offline tests for the downloader, using mock services and a fake access key."""

import io
from email.message import Message
from urllib.error import HTTPError, URLError

import pytest

from pricepanel.conventions import ReportYearRanges
from pricepanel.plans import downloads
from pricepanel.plans.distances import find_unanswered_pairs
from pricepanel.sources import download
from pricepanel.sources.catalog import load, load_all
from pricepanel.sources.download import Downloader, AccessKeyTransport, http_get, waves
from pricepanel.sources.tables import Table
from tests.support import assert_same_rows, create_df, collect_rows

REQUESTS_SCHEMA = "link string, last_attempt int"


def test_retries_only_transient_failures_and_skips_completed_links(spark, tmp_path):
    responses = {
        "good": (200, "page"),
        "gone": (404, ""),
        "busy": (503, ""),
        "mute": (None, None),
    }
    responses["barred"] = 403, ""
    requests = create_df(
        spark,
        REQUESTS_SCHEMA,
        [(link, 4 if link == "good" else None) for link in responses],
    )
    log = Downloader(responses.get, tries=2, pause=0).download(requests, str(tmp_path))
    attempts = [("good", 5, 200), ("gone", 1, 404), ("busy", 1, 503), ("busy", 2, 503)]
    attempts += [("mute", 1, None), ("mute", 2, None), ("barred", 1, 403)]
    assert_same_rows(collect_rows(log.select("link", "attempt", "status")), attempts)

    log = Downloader(lambda link: (200, "page")).download(requests, str(tmp_path))
    attempts += [("barred", 2, 200), ("busy", 3, 200), ("mute", 3, 200)]
    assert_same_rows(collect_rows(log.select("link", "attempt", "status")), attempts)


def test_interrupted_download_keeps_completed_batches(spark, tmp_path):
    def fail_after_first_batch(link):
        if (tmp_path / "_journal").exists():
            raise InterruptedError("stopped on purpose")
        return 200, "first run"

    requests = create_df(
        spark, REQUESTS_SCHEMA, [(f"link {i}", None) for i in range(30)]
    )
    with pytest.raises(Exception, match="on purpose"):
        downloader = Downloader(fail_after_first_batch, connections=2, wave_links=10)
        downloader.download(requests, str(tmp_path))
    n_committed = Table.open(spark, str(tmp_path)).read().count()
    log = Downloader(lambda link: (200, "second run")).download(requests, str(tmp_path))
    assert 0 < n_committed < 30
    body_counts = dict(collect_rows(log.groupBy("body").count()))
    assert body_counts == {"first run": n_committed, "second run": 30 - n_committed}


def test_each_batch_reads_only_its_own_links(spark):
    links = [(f"link {i}", None) for i in range(60)]
    batches = list(waves(create_df(spark, REQUESTS_SCHEMA, links), 4))
    files = [file for batch in batches for file in batch.inputFiles()]
    assert len(files) == len(set(files)) == 4
    assert_same_rows([row for batch in batches for row in collect_rows(batch)], links)


def test_downloads_all_route_pairs_without_storing_access_key(
    spark, awkward_folder, tmp_path
):
    def mock_service(link):
        return (
            (200, f"you asked {link}")
            if link.endswith("&key=made%2Fup")
            else (403, "no key")
        )

    panel, responses = load_all(
        spark, awkward_folder, "panel_prices", "route_responses"
    )
    downloader = Downloader(AccessKeyTransport("made/up", mock_service))
    log = downloads.download_routes(panel, responses, str(tmp_path), downloader)
    assert log.count() == find_unanswered_pairs(panel, responses).count()
    assert find_unanswered_pairs(panel, responses.unionByName(log)).isEmpty()
    assert "made" not in repr(collect_rows(log)) + repr(downloader)


def test_downloaded_reports_match_input_schemas(spark, empty_folder, tmp_path):
    pages, workbooks = load_all(spark, empty_folder, "price_pages", "price_workbooks")
    years = ReportYearRanges(daily_pages=(2018, 2018), weekly_pages=(2015, 2016))
    downloader = Downloader(lambda link: (200, link))
    log = downloads.download_reports(
        pages, workbooks, str(tmp_path), downloader, years, new_areas=["north"]
    )
    assert pages.unionByName(downloads.extract_landed_pages(log)).count() == 3 * 2 * 3
    landed = downloads.extract_landed_tax_reports(log)
    reports = load(spark, empty_folder, "tax_reports").unionByName(landed)
    assert dict(collect_rows(reports.select("edition", "file_type"))) == {
        2016: "html",
        2019: "csv",
    }


def test_http_get_returns_status_for_http_errors_and_none_for_network_errors(
    monkeypatch,
):
    def mock_urlopen(url, timeout):
        if "down" in url:
            raise URLError("no route to host")
        raise HTTPError(url, 503, "busy", Message(), io.BytesIO(url.encode()))

    monkeypatch.setattr(download, "urlopen", mock_urlopen)
    assert http_get("https://down.example") == (None, None)
    assert http_get("https://a.example/(%20)?c=Ô+d") == (
        503,
        "https://a.example/(%20)?c=%C3%94+d",
    )
    assert http_get("https://a.example/?b=c+&+d&e=f") == (
        503,
        "https://a.example/?b=c+%26+d&e=f",
    )
