"""Build a weekly fuel price panel from landed price, tax and distance reports."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricepanel import queries
from pricepanel.conventions import REPORT_BASE_URL, ROUTE_SERVICE_URL, ReportYearRanges
from pricepanel.plans import (
    combined,
    completion,
    distances,
    downloads,
    intake,
    inventory,
)
from pricepanel.plans.outputs import STAGE_SCHEMAS, Outputs
from pricepanel.plans.runs import Run
from pricepanel.session import build_session
from pricepanel.sources.catalog import load, load_all
from pricepanel.sources.csv_tables import read_csv
from pricepanel.sources.download import (
    Downloader,
    Transport,
    AccessKeyTransport,
    http_get,
)
from pricepanel.sources.published import Published
from pricepanel.sources.tables import Table

_YEAR_RANGES = {
    "daily_pages": "years for which daily pages are expected",
    "weekly_pages": "years for which weekly pages are expected",
    "workbooks": "years for which workbooks are expected",
    "panel": "years to put in the panel, if not all",
}

_RAW_FILE_OPTIONS = {
    "workbooks": "price workbooks, named [AREA/]GRADE_MARKET_WEEKLY_YEAR.xlsx",
    "taxes": "tax reports, named ..._EDITION.csv",
    "gazetteer": "JSON lists of places, named AREA.json or AREA/....json",
    "regions": "the JSON dictionaries of states and tax headings",
}

_DOWNLOAD_SETTINGS = {
    "tries": "attempts per link",
    "pause": "seconds before the second attempt, doubled for each further one",
    "connections": "requests at a time",
    "wave_links": "links between two writes to the log",
}

_PATH_OPTIONS = {
    "inputs": "folder of input tables",
    "output": "folder for the results",
    "table": "folder of a stored table",
    "files": "folder of loose files",
    "log": "folder for the log of attempts",
    "prices": "CSV file or folder with the price panel",
    "distances": "CSV file or folder with the road distances",
    "tax_rates": "CSV file or folder with the tax rates",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricepanel").setLevel(logging.INFO)
    args.command(args)


def _clean(args: argparse.Namespace) -> None:
    """Run or resume the price and tax jobs."""
    _run(args).clean().show()


def _build(args: argparse.Namespace) -> None:
    """Run or resume all four jobs to build the combined panel."""
    _run(args).build()


def _distances(args: argparse.Namespace) -> None:
    """Run the distance job on a panel read from CSV."""
    spark = build_session()
    responses = load(spark, args.inputs, "route_responses")
    distances.run_distance_job(
        _read_stage_csv(spark, args, "prices"), responses, Outputs(spark, args.output)
    )


def _complete(args: argparse.Namespace) -> None:
    """Estimate distances missing from a CSV table and write OUTPUT/completed_distances."""
    outputs = Outputs(build_session(), args.output)
    stage_dfs = [
        _read_stage_csv(outputs.spark, args, name) for name in ("prices", "distances")
    ]
    completion.run_completion_job(*stage_dfs, outputs)


def _merge(args: argparse.Namespace) -> None:
    """Run the merge job on three stage tables read from CSV."""
    outputs = Outputs(build_session(), args.output)
    stage_dfs = [
        _read_stage_csv(outputs.spark, args, name)
        for name in ("prices", "distances", "tax_rates")
    ]
    outputs.combined().refresh(combined.run_merge_job(*stage_dfs, outputs))


def _inventory(args: argparse.Namespace) -> None:
    """Report every file under a directory with its parse outcome."""
    outputs = Outputs(build_session(), args.output)
    files = outputs.report("inventory").replace(
        inventory.build_file_inventory(outputs.spark, args.files)
    )
    files.groupBy("file_type", "outcome").count().orderBy("file_type", "outcome").show()


def _land(args: argparse.Namespace) -> None:
    """Ingest directories of raw files into the input tables, creating any missing tables."""
    source_dirs = {kind: getattr(args, kind) for kind in _RAW_FILE_OPTIONS}
    spark = build_session()
    skipped_files = intake.land_files(
        spark, args.inputs, **source_dirs, area=args.area, n_buckets=args.buckets
    )
    if args.tables:
        intake.land_tables(spark, args.tables, args.inputs)
    for file in skipped_files.toLocalIterator():
        print(f"left out, {file.problem}: {file.file_name}")


def _fetch_pages(args: argparse.Namespace) -> None:
    """Download the price and tax reports that have not been fetched yet."""
    landed = load_all(build_session(), args.inputs, "price_pages", "price_workbooks")
    downloader = _build_downloader(http_get, args)
    fetch_log = downloads.download_reports(
        *landed, args.log, downloader, _years_from_args(args), args.url, args.area
    )
    if args.land:
        intake.land(
            downloads.extract_landed_pages(fetch_log), args.inputs, "price_pages"
        )
        intake.land(
            downloads.extract_landed_tax_reports(fetch_log), args.inputs, "tax_reports"
        )


def _fetch_routes(args: argparse.Namespace) -> None:
    """Query the distance service for city pairs that have no response yet."""
    spark = build_session()
    responses = load(spark, args.inputs, "route_responses")
    if args.cleaned:
        panel = Outputs(spark, args.cleaned).stage("prices").read()
    else:
        panel = load(spark, args.inputs, "panel_prices")
    transport = (
        AccessKeyTransport(os.environ[args.key_variable])
        if args.key_variable
        else http_get
    )
    downloader = _build_downloader(transport, args)
    fetch_log = downloads.download_routes(
        panel, responses, args.log, downloader, args.url
    )
    if args.land:
        intake.land(fetch_log, args.inputs, "route_responses")


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query and write the result to the table OUTPUT/NAME."""
    spark = build_session()
    result = queries.run(args.name, spark, args.inputs, args.output)
    Published(spark, f"{args.output}/{args.name}").replace(result).show()


def _compact(args: argparse.Namespace) -> None:
    """Compact a table under OUTPUT/state into a single load. Stop its merge or stream first."""
    Table.open(build_session(), args.table).compact()


def _recover(args: argparse.Namespace) -> None:
    """Finish an interrupted table publish without rerunning its job."""
    Published(build_session(), args.table).recover()


def _list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in queries.get_queries().items()
    }
    print("\n".join(f"{name:28} {summary}" for name, summary in summaries.items()))


def _run(args: argparse.Namespace) -> Run:
    return Run(
        args.inputs,
        Outputs(build_session(), args.output),
        _years_from_args(args),
        not args.afresh,
    )


def _years_from_args(args: argparse.Namespace) -> ReportYearRanges:
    return ReportYearRanges(
        **{
            kind: tuple(year_range)
            for kind in _YEAR_RANGES
            if (year_range := getattr(args, kind))
        }
    )


def _build_downloader(transport: Transport, args: argparse.Namespace) -> Downloader:
    return Downloader(
        transport, **{name: getattr(args, name) for name in _DOWNLOAD_SETTINGS}
    )


def _read_stage_csv(
    spark: SparkSession, args: argparse.Namespace, stage: str
) -> DataFrame:
    return read_csv(spark, getattr(args, stage), STAGE_SCHEMAS[stage])


def _to_option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    year_options = argparse.ArgumentParser(add_help=False)
    for kind, help_text in _YEAR_RANGES.items():
        year_options.add_argument(
            _to_option_flag(kind),
            nargs=2,
            type=int,
            metavar=("FROM", "TO"),
            help=help_text,
        )

    resume_options = argparse.ArgumentParser(add_help=False)
    resume_options.add_argument(
        "--afresh", action="store_true", help="redo finished stages too"
    )

    fetch_options = argparse.ArgumentParser(add_help=False)
    for name, help_text in _DOWNLOAD_SETTINGS.items():
        default = getattr(Downloader, name)
        fetch_options.add_argument(
            _to_option_flag(name), type=type(default), default=default, help=help_text
        )
    fetch_options.add_argument(
        "--land", action="store_true", help="add the log to the input tables"
    )

    parser = argparse.ArgumentParser(prog="pricepanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Callable,
        path_options: Sequence[str],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        for option in path_options:
            subparser.add_argument(
                _to_option_flag(option), required=True, help=_PATH_OPTIONS[option]
            )
        return subparser

    add_command("clean", _clean, ["inputs", "output"], year_options, resume_options)
    add_command("build", _build, ["inputs", "output"], year_options, resume_options)
    add_command("distances", _distances, ["inputs", "prices", "output"])
    add_command("complete", _complete, ["prices", "distances", "output"])
    add_command("merge", _merge, ["prices", "distances", "tax_rates", "output"])
    add_command("inventory", _inventory, ["files", "output"])
    land_parser = add_command("land", _land, ["inputs"])
    for kind, help_text in _RAW_FILE_OPTIONS.items():
        land_parser.add_argument(f"--{kind}", metavar="FOLDER", help=help_text)
    land_parser.add_argument(
        "--area", help="the area of workbooks that lie in no subfolder"
    )
    land_parser.add_argument(
        "--tables", metavar="FOLDER", help="other input tables, to copy from"
    )
    land_parser.add_argument(
        "--buckets", type=int, help="buckets of new fetch logs; 0 for none"
    )
    pages_parser = add_command(
        "fetch-pages", _fetch_pages, ["inputs", "log"], year_options, fetch_options
    )
    pages_parser.add_argument(
        "--url", default=REPORT_BASE_URL, help="where the reports are published"
    )
    pages_parser.add_argument(
        "--area", action="append", default=[], help="an area not fetched before"
    )
    routes_parser = add_command(
        "fetch-routes", _fetch_routes, ["inputs", "log"], fetch_options
    )
    routes_parser.add_argument(
        "--url", default=ROUTE_SERVICE_URL, help="the distance service"
    )
    routes_parser.add_argument(
        "--key-variable", help="environment variable that holds the access key"
    )
    routes_parser.add_argument(
        "--cleaned", help="output folder of a run, to take the cities from"
    )
    query_parser = add_command("query", _query, ["inputs", "output"])
    query_parser.add_argument("name", choices=queries.get_queries(), metavar="NAME")
    add_command("compact", _compact, ["table"])
    add_command("recover", _recover, ["table"])
    add_command("list", _list, [])
    return parser
