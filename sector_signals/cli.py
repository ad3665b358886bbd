"""The command line: refresh the report by its jobs or by its streams, or run any named query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from sector_signals.clock import Clock
from sector_signals.jobs.news_ingest import NewsOptions
from sector_signals.jobs.report_refresh import (
    NEWS,
    REGISTRY,
    NoReportError,
    RegistryOptions,
    refresh_report,
)
from sector_signals.plans.catalog import QUERIES
from sector_signals.session import build_session
from sector_signals.sources.releases import MissingColumnsError
from sector_signals.sources.report_store import read_report_file, write_report_file
from sector_signals.sources.schemas import SCHEMAS
from sector_signals.sources.tables import Tables
from sector_signals.streaming.report import stream_report

log = logging.getLogger("sector_signals")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 if an input is missing or invalid."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(
            build_session(options.master),
            options,
            Clock(options.now or datetime.now(timezone.utc)),
        )
    except (FileNotFoundError, MissingColumnsError, NoReportError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_refresh(
    spark: SparkSession, options: argparse.Namespace, clock: Clock
) -> None:
    tables = Tables(spark, options.data, dict(options.table))
    history = read_report_file(spark, options.previous) if options.previous else None
    jobs = [options.only] if options.only else [NEWS, REGISTRY]
    if options.command == "follow":
        result = stream_report(
            tables, options.out, clock, jobs, history, options.require_markers
        )
    else:
        recovery_options = {
            "isolate_failures": options.isolate,
            "realign": options.realign,
            "repair": options.repair,
        }
        news = NewsOptions(
            options.labeller, options.retry_with, options.archive, **recovery_options
        )
        load_releases = options.load_releases or options.require_markers
        registry = RegistryOptions(
            load_releases,
            options.require_markers,
            options.snapshots_until,
            dict(options.snapshot),
        )
        result = refresh_report(
            tables, options.out, clock, jobs, history, news, registry
        )
    if options.export:
        write_report_file(spark, result.version, options.export)
    status = "Published" if result.published else "Nothing has changed since"
    log.info("%s report version %d.", status, result.version.version_id)


def _run_query(spark: SparkSession, options: argparse.Namespace, clock: Clock) -> None:
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name, value in (("out_dir", options.out), ("clock", clock))
        if name in query_params
    }
    result = query(spark, options.data, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name among {', '.join(SCHEMAS)}"
        )
    return name, path


def _parse_snapshot_date(text: str) -> tuple[str, date]:
    name, _, date_str = text.partition("=")
    return name, date.fromisoformat(date_str)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder with the input tables, as <name>.parquet"
    )
    common.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="run time in ISO format, UTC unless it has a zone",
    )
    common.add_argument("--master", help="Spark master; leave out under spark-submit")

    parser = argparse.ArgumentParser(prog="sector-signals", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    shared = argparse.ArgumentParser(add_help=False, parents=[common])
    shared.add_argument(
        "--out",
        required=True,
        help="folder for the report versions and the stored tables",
    )
    shared.add_argument(
        "--only", choices=(NEWS, REGISTRY), help="run just one of the two"
    )
    shared.add_argument(
        "--table",
        type=_parse_table_path,
        action="append",
        default=[],
        help="NAME=PATH or NAME=table:VIEW",
    )
    shared.add_argument("--previous", help="an existing report file to continue from")
    shared.add_argument(
        "--export", help="where to write the JSON file for the front end"
    )
    shared.add_argument(
        "--require-markers",
        action="store_true",
        help="never load a snapshot without its marker",
    )
    shared.set_defaults(run=_run_refresh)

    subparsers.add_parser(
        "follow",
        parents=[shared],
        help="run the headline and snapshot streams into the report",
    )
    refresh = subparsers.add_parser(
        "refresh", parents=[shared], help="run the news and registry jobs"
    )
    refresh.add_argument(
        "--labeller",
        type=resolve_name,
        help="MODULE:NAME to call in place of reading the reply log",
    )
    refresh.add_argument(
        "--retry-with",
        type=resolve_name,
        help="MODULE:NAME to call for articles without a label",
    )
    refresh.add_argument(
        "--isolate",
        action="store_true",
        help="halve a failed call until the bad titles are found",
    )
    refresh.add_argument(
        "--realign",
        action="store_true",
        help="allow for logged replies that skip a title",
    )
    refresh.add_argument(
        "--repair",
        action="store_true",
        help="put back the accented letters that headlines have lost",
    )
    refresh.add_argument(
        "--archive",
        action="store_true",
        help="fill months without articles from the archive",
    )
    refresh.add_argument(
        "--load-releases",
        action="store_true",
        help="keep the registry's releases in a store",
    )
    refresh.add_argument(
        "--snapshot",
        type=_parse_snapshot_date,
        action="append",
        default=[],
        help="TABLE=DATE to use",
    )
    refresh.add_argument(
        "--snapshots-until",
        type=date.fromisoformat,
        help="use no snapshot after this day",
    )

    query = subparsers.add_parser("query", parents=[common], help="run a named query")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--out",
        help="folder for what the query stores; reuse it to continue a stream or a load",
    )
    query.add_argument(
        "--save",
        help="new folder to write the result to, as Parquet, in place of showing it",
    )
    query.add_argument("--rows", type=int, default=40, help="number of rows to show")
    query.set_defaults(run=_run_query)
    return parser
