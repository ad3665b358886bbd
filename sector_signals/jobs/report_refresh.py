"""Run the weekly news job, the monthly registry job or both, and publish a single report."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from sector_signals.clock import Clock
from sector_signals.jobs import registry_load
from sector_signals.jobs.loaded_structure import build_loaded_structure
from sector_signals.jobs.news_ingest import (
    NewsOptions,
    store_history,
    store_labelled_articles,
)
from sector_signals.operators import report
from sector_signals.operators.news_blocks import sector_news
from sector_signals.operators.pages import HIT_ORDER
from sector_signals.operators.structure import build_sector_structure
from sector_signals.session import run_concurrently
from sector_signals.sources.report_store import ReportStore, ReportVersion
from sector_signals.sources.scratch import materialize
from sector_signals.sources.tables import Tables

NEWS = "news"
REGISTRY = "registry"

MergeFn = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


class NoReportError(RuntimeError):
    """Raised when the registry job, which can only update an existing report, finds no readable report."""


@dataclass(frozen=True)
class RefreshResult:
    """The current report version, whether this run published it, and any sectors with prefix rules missing from it."""

    version: ReportVersion
    published: bool
    skipped_sectors: list[str]


@dataclass(frozen=True)
class RegistryOptions:
    """Registry job options. By default, the job reads each table's latest snapshot directly from its releases."""

    # Whether to load new and changed releases into the output directory first, then read from there.
    load: bool = False
    # Whether loading requires a completion marker even for a table that has never had one.
    require_markers: bool = False
    # Inclusive upper bound on the snapshot date.
    until: date | None = None
    # Pinned snapshot dates, keyed by table name.
    snapshots: Mapping[str, date] = field(default_factory=dict)


def open_report_store(
    tables: Tables, out_dir: str, history: DataFrame | None = None
) -> ReportStore:
    """Open the report store in ``out_dir``, continuing from ``history`` (default: the ``report_versions`` table)."""
    if history is None and tables.has("report_versions"):
        history = tables.read("report_versions")
    return ReportStore(tables.spark, f"{out_dir}/reports", history)


def order_jobs(jobs: Sequence[str]) -> list[str]:
    """Validate the job names and return them in the order their report blocks are merged."""
    ordered_jobs = [job for job in (NEWS, REGISTRY) if job in jobs]
    if not ordered_jobs or set(ordered_jobs) != set(jobs):
        raise ValueError(
            f"Choose jobs among '{NEWS}' and '{REGISTRY}', not {list(jobs)}."
        )
    return ordered_jobs


def refresh_report(
    tables: Tables,
    out_dir: str,
    clock: Clock,
    jobs: Sequence[str] = (NEWS, REGISTRY),
    history: DataFrame | None = None,
    news: NewsOptions = NewsOptions(),
    registry: RegistryOptions = RegistryOptions(),
) -> RefreshResult:
    """Recompute the selected jobs' report blocks and publish a new report version if anything changed.

    Publishing is the last step and the only one visible to readers, so an interrupted run leaves the report unchanged.
    """
    available_steps = {
        NEWS: partial(_build_news_merge, tables, out_dir, clock, news),
        REGISTRY: partial(_build_structure_merge, tables, out_dir, clock, registry),
    }
    steps = {name: available_steps[name] for name in order_jobs(jobs)}
    report_store = open_report_store(tables, out_dir, history)

    skipped_sectors: list[str] = []
    if REGISTRY in steps:
        report_sector_ids = (
            tables.sector_ids if NEWS in steps else _get_report_sector_ids(report_store)
        )
        skipped_sectors = sorted(
            set(tables.prefixes.sector_ids) - set(report_sector_ids)
        )
    if skipped_sectors:
        log.warning(
            "Skipping the structure of sectors that the report does not list: %s",
            ", ".join(skipped_sectors),
        )
    merge_fns = run_concurrently(tables.spark, list(steps.values()))

    def apply_merges(previous_report: DataFrame) -> DataFrame:
        return reduce(lambda acc, merge_fn: merge_fn(acc), merge_fns, previous_report)

    return RefreshResult(
        *report_store.update(apply_merges, "+".join(steps), clock.now), skipped_sectors
    )


def _build_news_merge(
    tables: Tables, out_dir: str, clock: Clock, options: NewsOptions
) -> MergeFn:
    articles = (store_history if options.use_archive else store_labelled_articles)(
        tables, out_dir, clock, options
    )
    has_archive_records = (
        options.use_archive and not articles.filter("origin = 'archive'").isEmpty()
    )
    news = materialize(sector_news(articles, tables.sector_ids, clock, HIT_ORDER))
    return partial(
        report.merge_news,
        news=news,
        sectors=tables.sectors,
        clock=clock,
        from_archive=has_archive_records,
    )


def _build_structure_merge(
    tables: Tables, out_dir: str, clock: Clock, options: RegistryOptions
) -> MergeFn:
    spark = tables.spark
    table_names = list(registry_load.NORMALIZED_SCHEMAS)
    if options.load:
        registry_load.load_landed_snapshots(tables, out_dir, options.require_markers)
        snapshot_dates = registry_load.get_latest_snapshot_dates(
            spark, out_dir, options.until
        ) | dict(options.snapshots)
        snapshots = registry_load.read_loaded_snapshots(spark, out_dir, snapshot_dates)
        structure = build_loaded_structure(
            spark, out_dir, snapshot_dates, tables.prefixes, clock
        )
    else:
        read_snapshot = partial(
            registry_load.read_snapshot, tables, out_dir=out_dir, until=options.until
        )
        snapshots = run_concurrently(
            spark,
            [
                partial(read_snapshot, name, day=options.snapshots.get(name))
                for name in table_names
            ],
        )
        structure = build_sector_structure(*snapshots, tables.prefixes, clock)
    for name, day in options.snapshots.items():
        if name not in table_names or snapshots[table_names.index(name)].isEmpty():
            raise FileNotFoundError(f"There is no {name} snapshot of {day}.")
    return partial(report.merge_structure, structure=materialize(structure))


def _get_report_sector_ids(report_store: ReportStore) -> list[str]:
    latest = report_store.latest()
    if latest.body is None:
        raise NoReportError(
            f"There is no report in {report_store.folder} or before it. Run the news job first."
        )
    sector_ids, is_readable = (
        report.parse_reports(latest.frame(report_store.spark))
        .select("ids", "readable")
        .first()
    )
    if not is_readable:
        raise NoReportError(
            f"Report version {latest.version_id} is unreadable. Restore it or run the news job."
        )
    return sector_ids
