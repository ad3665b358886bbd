"""Queries that refresh the report and read back the published output, and queries on its stored versions."""

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_format,
    lit,
    map_entries,
    sort_array,
    to_json,
    transform,
    try_element_at,
    variant_get,
    when,
)

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.functions.json_values import (
    as_integer,
    as_array,
    as_number,
    as_string,
    get_path,
)
from sector_signals.functions.literals import typed_literal
from sector_signals.jobs.news_ingest import NewsOptions
from sector_signals.jobs.news_store import NewsStore
from sector_signals.jobs.report_refresh import (
    NEWS,
    REGISTRY,
    RefreshResult,
    refresh_report,
)
from sector_signals.labellers import make_keyword_labeller
from sector_signals.operators import report_history
from sector_signals.operators.batches import Labeller
from sector_signals.operators.counts import daily_counts
from sector_signals.operators.momentum import window_counts, with_momentum
from sector_signals.operators.news_blocks import FEED_FIELDS
from sector_signals.operators.report import (
    extract_positional_column,
    published_structure,
    report_entries,
)
from sector_signals.plans.inputs import resolve_output_folder
from sector_signals.sources.report_store import read_report_file, write_report_file
from sector_signals.sources.stored_table import read_stored
from sector_signals.sources.tables import Tables
from sector_signals.streaming.report import stream_report

EXPORT_FILE = "report.json"
# Day offsets from the clock's date for the backfill and the daily runs that follow it.
DAILY_RUNS = (-20, 1, 2)


def news_backfill_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Run the weekly news job and return each sector's entry in the resulting report."""
    tables = Tables(spark, data_dir)
    return _refresh_report_entries(tables, out_dir, clock, NEWS).select(
        "sector_id",
        _sector_order(tables),
        as_string("entry", "$.nome").alias("nome"),
        as_string("entry", "$.cor").alias("cor"),
        *_published_news_columns(),
        to_json(get_path("entry", "$.estrutura")).alias("estrutura"),
        to_json(get_path("entry", "$.fonteSetorial")).alias("fonte_setorial"),
        to_json(get_path("entry", "$.teses")).alias("teses"),
    )


def news_archive_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Run the news job, backfilling empty months from the archive, and return the exported metrics."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    refresh = refresh_report(
        tables, folder, clock, [NEWS], news=NewsOptions(use_archive=True)
    )
    archive_by_sector = (
        read_stored(spark, f"{folder}/article_history")
        .filter("origin = 'archive'")
        .groupBy("sector_id")
    )
    archive_by_sector = archive_by_sector.agg(
        count("*").alias("n"),
        collect_set(date_format("month", "yyyy-MM")).alias("months"),
    )
    return (
        report_entries(_export_and_read_report(spark, refresh, folder))
        .join(archive_by_sector, "sector_id", "left")
        .select(
            "sector_id",
            *_published_news_columns(),
            coalesce("n", lit(0)).alias("archive_articles"),
            sort_array(coalesce("months", array())).alias("archive_months"),
            _teses_count(),
        )
    )


def news_daily_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Run a news backfill, then daily loads for the two days after the clock's date; return counts and metrics per run."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    run_results = []
    for day_offset in DAILY_RUNS:
        run_clock = replace(clock, now=clock.now + timedelta(days=day_offset))
        options = NewsOptions(
            landed_before=None if day_offset == DAILY_RUNS[-1] else run_clock.now
        )
        version = refresh_report(
            tables, folder, run_clock, [NEWS], news=options
        ).version
        store = NewsStore(spark, folder)
        in_this_run = col("loaded_at") == lit(run_clock.now)
        dfs_to_count = {
            "new_pages": store.pages.receipts().filter(in_this_run),
            "new_replies": store.replies.receipts().filter(in_this_run),
            "articles": read_stored(spark, f"{folder}/labelled_articles"),
        }
        entries = _with_row_counts(report_entries(version.frame(spark)), dfs_to_count)
        run_results.append(
            entries.select(
                lit(run_clock.today).alias("run_date"),
                "sector_id",
                *dfs_to_count,
                *_published_news_columns(),
            )
        )
    return reduce(DataFrame.union, run_results)


def label_recovery_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    labeller: Labeller | None = None,
) -> DataFrame:
    """Publish the news, relabel articles that fell back to the default label, and return the corrected report."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    retry_options = NewsOptions(
        retry_with=labeller or make_keyword_labeller(tables.event_rules, lenient=True)
    )
    refresh_report(tables, folder, clock, [NEWS])
    corrected_entries = report_entries(
        refresh_report(tables, folder, clock, [NEWS], news=retry_options).version.frame(
            spark
        )
    )
    labelled = read_stored(spark, f"{folder}/labelled_articles")
    dfs_to_count = {
        "defaulted_before": labelled.filter("defaulted OR recovered"),
        "defaulted_after": labelled.filter("defaulted"),
        "removed": labelled.filter("recovered AND NOT relevante"),
    }
    # Before the retry, every recovered article had the default label and so counted as relevant.
    daily = daily_counts(labelled.filter("relevante OR recovered"))
    old_momentum = with_momentum(window_counts(daily, tables.sector_ids, clock))
    old_momentum = old_momentum.select(
        "sector_id", col("momentum").alias("old_momentum")
    )
    comparison = _with_row_counts(corrected_entries, dfs_to_count).join(
        old_momentum, "sector_id"
    )
    return comparison.select(
        "sector_id", *dfs_to_count, "old_momentum", *_published_news_columns()
    )


def registry_structure_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Run the monthly registry job and return the report fields it updated for each sector."""
    tables = Tables(spark, data_dir)
    return _refresh_report_entries(tables, out_dir, clock, REGISTRY).select(
        "sector_id",
        _has_prefix_rules(tables).alias("updated"),
        *_null_unless_updated(tables, published_structure()),
        as_integer("entry", "$.news.count").alias("kept_count30"),
        as_string("document", "$.meta.baseCNPJ").alias("base_cnpj"),
    )


def sector_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Run the news and registry jobs and return each sector's news momentum and company structure."""
    tables = Tables(spark, data_dir)
    return _refresh_report_entries(tables, out_dir, clock, NEWS, REGISTRY).select(
        "sector_id",
        _sector_order(tables),
        as_string("entry", "$.nome").alias("nome"),
        as_integer("entry", "$.news.count").alias("count30"),
        as_number("entry", "$.news.momentum").alias("momentum"),
        as_string("entry", "$.news.trend").alias("trend"),
        array_size(as_array("entry", "$.feed")).alias("feed_items"),
        *_non_news_columns(tables),
    )


def stream_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    require_markers: bool = False,
) -> DataFrame:
    """Update the report from the headline and snapshot streams, and return the exported metrics of both."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    refresh = stream_report(tables, folder, clock, require_markers=require_markers)
    entries = report_entries(_export_and_read_report(spark, refresh, folder))
    return entries.select(
        "sector_id",
        _sector_order(tables),
        *_published_news_columns(),
        *_non_news_columns(tables),
    )


def report_export_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Run the news and registry jobs, export the front end's JSON file, and return its flattened contents."""
    folder = resolve_output_folder(spark, out_dir)
    refresh = refresh_report(Tables(spark, data_dir), folder, clock)
    return report_history.flatten_report(
        _export_and_read_report(spark, refresh, folder)
    )


def report_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of published metrics per sector."""
    return report_history.extract_published_metrics(
        Tables(spark, data_dir).read("report_versions")
    )


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sectors added, removed or altered between report versions."""
    return report_history.changed_sectors(
        Tables(spark, data_dir).read("report_versions")
    )


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored reports against the documented format and return the violations."""
    return report_history.find_format_violations(
        Tables(spark, data_dir).read("report_versions")
    )


def _refresh_report_entries(
    tables: Tables, out_dir: str | None, clock: Clock, *jobs: str
) -> DataFrame:
    refresh = refresh_report(
        tables, resolve_output_folder(tables.spark, out_dir), clock, jobs
    )
    return report_entries(refresh.version.frame(tables.spark))


def _export_and_read_report(
    spark: SparkSession, refresh: RefreshResult, folder: str
) -> DataFrame:
    """Write the report to the JSON file that the front end loads, then read it back."""
    write_report_file(spark, refresh.version, f"{folder}/{EXPORT_FILE}")
    return read_report_file(spark, f"{folder}/{EXPORT_FILE}")


def _with_row_counts(
    entries: DataFrame, dfs_to_count: dict[str, DataFrame]
) -> DataFrame:
    """Add a per-sector row count column for each DataFrame in ``dfs_to_count``, named after its key."""
    for name, df in dfs_to_count.items():
        entries = entries.join(
            df.groupBy("sector_id").agg(count("*").alias(name)), "sector_id", "left"
        )
    return entries.fillna(0, list(dfs_to_count))


def _published_news_columns() -> list[Column]:
    event_counts = map_entries(
        variant_get("entry", "$.news.eventos", "map<string,string>")
    )
    formatted_counts = transform(
        event_counts, lambda pair: concat_ws(":", pair["key"], pair["value"])
    )
    return [
        as_integer("entry", "$.news.count").alias("count30"),
        as_integer("entry", "$.news.avg90").alias("avg90"),
        as_number("entry", "$.news.momentum").alias("momentum"),
        as_string("entry", "$.news.trend").alias("trend"),
        extract_positional_column("$.news.serie", 1, "bigint").alias("serie"),
        sort_array(formatted_counts).alias("eventos"),
        extract_positional_column("$.feed", FEED_FIELDS.index("title"), "string").alias(
            "feed_titles"
        ),
    ]


def _non_news_columns(tables: Tables) -> list[Column]:
    metrics = {
        "fonte": as_string("entry", "$.estrutura.fonte"),
        "ativas": as_integer("entry", "$.estrutura.ativas"),
        "net12m": as_integer("entry", "$.estrutura.aberturas12m")
        - as_integer("entry", "$.estrutura.baixas12m"),
        "capital_medio": as_integer("entry", "$.estrutura.capitalMedio"),
    }
    return [
        *_null_unless_updated(tables, metrics),
        _teses_count(),
        as_string("document", "$.meta.geradoEm").alias("gerado_em"),
        as_string("document", "$.meta.baseCNPJ").alias("base_cnpj"),
    ]


def _teses_count() -> Column:
    return coalesce(array_size(as_array("entry", "$.teses")), lit(0)).alias(
        "teses_count"
    )


def _sector_order(tables: Tables) -> Column:
    order_by_sector = typed_literal(
        {sector.sector_id: sector.sector_order for sector in tables.sectors},
        "map<string,bigint>",
    )
    return try_element_at(order_by_sector, col("sector_id")).alias("sector_order")


def _has_prefix_rules(tables: Tables) -> Column:
    return col("sector_id").isin(tables.prefixes.sector_ids)


def _null_unless_updated(tables: Tables, metrics: dict[str, Column]) -> list[Column]:
    return [
        when(_has_prefix_rules(tables), metric).alias(name)
        for name, metric in metrics.items()
    ]
