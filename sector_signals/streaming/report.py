"""The news and registry streaming jobs that refresh the published report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sector_signals.clock import Clock
from sector_signals.jobs.registry_load import load_landed_snapshots
from sector_signals.jobs.report_refresh import (
    NEWS,
    REGISTRY,
    RefreshResult,
    order_jobs,
    open_report_store,
)
from sector_signals.operators import report
from sector_signals.session import run_concurrently
from sector_signals.sources.tables import Tables
from sector_signals.streaming.news import refresh_news
from sector_signals.streaming.news_basis import NewsConfiguration
from sector_signals.streaming.structure import refresh_structure, open_structure_table


def ingest_headlines(
    tables: Tables, out_dir: str, clock: Clock, delivery_id: int | None = None
) -> DataFrame:
    """Ingest new headlines, apply any clock or configuration changes, and return every sector's news."""
    configuration = NewsConfiguration(
        tables.sectors, tables.event_rules, tables.read("company_names")
    )
    return refresh_news(
        tables.stream("raw_articles"), configuration, out_dir, clock, delivery_id
    )


def ingest_snapshots(
    tables: Tables, out_dir: str, clock: Clock, require_markers: bool = False
) -> DataFrame:
    """Load the complete snapshots that are new or have changed, and return every sector's stored structure."""
    load_landed_snapshots(tables, out_dir, require_markers)
    return refresh_structure(tables.spark, tables.prefixes, out_dir, clock)


def stream_report(
    tables: Tables,
    out_dir: str,
    clock: Clock,
    jobs: Sequence[str] = (NEWS, REGISTRY),
    history: DataFrame | None = None,
    require_markers: bool = False,
) -> RefreshResult:
    """Run the selected streams on all available data, and publish a new report version if anything changed.

    Both jobs merge the stored structure, so a sector added to the report by the news job gets its structure
    immediately. If there is no readable report, the structure merge is deferred until the news job runs.
    """
    jobs = order_jobs(jobs)
    job_runners = {
        NEWS: lambda: ingest_headlines(tables, out_dir, clock),
        REGISTRY: lambda: load_landed_snapshots(tables, out_dir, require_markers),
    }
    results = dict(
        zip(jobs, run_concurrently(tables.spark, [job_runners[job] for job in jobs]))
    )
    if REGISTRY in jobs:
        refresh_structure(tables.spark, tables.prefixes, out_dir, clock)

    def merge_report(current: DataFrame) -> DataFrame:
        # Reopen the table on each attempt so that a retry after a concurrent commit does not write back stale data.
        structure = open_structure_table(tables.spark, out_dir)
        if NEWS in jobs:
            current = report.merge_news(current, results[NEWS], tables.sectors, clock)
        elif not report.parse_reports(current).select("readable").first()[0]:
            return current
        return (
            report.merge_structure(current, structure.read())
            if structure.version
            else current
        )

    version, published = open_report_store(tables, out_dir, history).update(
        merge_report, "+".join(jobs), clock.now
    )
    return RefreshResult(
        version,
        published,
        sorted(set(tables.prefixes.sector_ids) - set(tables.sector_ids)),
    )
