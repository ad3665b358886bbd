"""Persisted stages of the news job: hits, articles, labelled articles and backfilled history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sector_signals.clock import Clock
from sector_signals.jobs.labelling import classify_headlines, recover_labels
from sector_signals.jobs.news_store import NewsStore
from sector_signals.operators import archive, articles, labels, pages
from sector_signals.operators.batches import Labeller
from sector_signals.sources.scratch import materialize, scratch_scope
from sector_signals.sources.stored_table import StoredTable, overwrite_table
from sector_signals.sources.tables import Tables

ARTICLE_STORE_SCHEMA = (
    "sector_id string, fingerprint string, stamp_month string, seen_ts timestamp, page_id bigint, pos int, "
    "date date, date_imputed boolean, title string, source string, url string, inserted_run int, written_run int"
)
LOADED_PAGES_SCHEMA = "page_id bigint, run int"


@dataclass(frozen=True)
class NewsOptions:
    """News job options. By default, the job ingests all landed pages and reads labels from the model reply log."""

    # Labeller to call instead of reading the reply log. Failed titles are retried in the next run.
    labeller: Labeller | None = None
    # Fallback labeller for articles that still have the default label.
    retry_with: Labeller | None = None
    # Whether to backfill months with no search results from the archive.
    use_archive: bool = False
    # Exclude pages and replies that landed at or after this time.
    landed_before: datetime | None = None
    # Whether to bisect a batch rejected by either labeller to isolate the failing titles.
    isolate_failures: bool = False
    # Whether to realign labels with their headlines when a logged reply skipped a title.
    realign: bool = False
    # Whether to restore missing accented characters, both for deduplication and in published titles.
    repair: bool = False


def parse_search_hits(tables: Tables) -> DataFrame:
    """Parse the hits from all valid search responses."""
    return pages.read_article_pages(tables.read("article_pages"))


def parse_model_labels(tables: Tables) -> DataFrame:
    """Return one validated label for each title in the model reply log."""
    return labels.read_replies(tables.read("label_replies"))


def build_labelled_articles(
    tables: Tables,
    clock: Clock,
    fields: Sequence[str] = (*articles.ARTICLE_FIELDS, *labels.LABEL_FIELDS),
    hits: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated search articles joined with their latest model label.

    The result always includes ``title``, ``batch_id``, ``relevante`` and ``defaulted``. Other article and label
    columns are parsed and shuffled only if listed in ``fields``. Pass ``hits`` to avoid reparsing the pages.
    """
    selected_fields = {"title", "relevante", *fields}
    article_fields = [
        field for field in articles.ARTICLE_FIELDS if field in selected_fields
    ]
    deduplicated = articles.articles_from_hits(
        parse_search_hits(tables) if hits is None else hits, clock, article_fields
    )
    model_labels = parse_model_labels(tables).drop(
        *[field for field in labels.LABEL_FIELDS if field not in selected_fields]
    )
    return labels.attach_latest_labels(deduplicated, model_labels)


def extract_archive_records(tables: Tables, clock: Clock) -> DataFrame:
    """Return each sector's archive records within the horizon."""
    return archive.filter_gkg(
        archive.scan_gkg(tables.read("gkg"), clock), tables.sectors
    )


def store_hits(tables: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the pages once, and return the stored hits and the quarantined pages with their rejection reasons."""
    parsed_pages = pages.unpack_pages(tables.read("article_pages"))
    status_partition = when(col("reason").isNull(), "usable").otherwise("quarantined")
    table = overwrite_table(parsed_pages, f"{out_dir}/hits", status_partition)
    return pages.select_hits(table.read(["usable"])), pages.select_unusable_pages(
        table.read(["quarantined"])
    )


def store_articles(tables: Tables, out_dir: str, clock: Clock) -> DataFrame:
    """Overwrite the articles table with the deduplicated articles within the horizon."""
    return overwrite_table(
        articles.articles_from_hits(parse_search_hits(tables), clock),
        f"{out_dir}/articles",
    ).read()


def store_labelled_articles(
    tables: Tables, out_dir: str, clock: Clock, options: NewsOptions = NewsOptions()
) -> DataFrame:
    """Ingest the data that landed since the last run, and store the labelled articles within the horizon."""
    news_store = NewsStore(
        tables.spark, out_dir, options.landed_before, options.realign
    )
    news_store.load(tables, clock, replies=options.labeller is None)
    deduplicate = (
        articles.articles_from_repaired_hits
        if options.repair
        else articles.articles_from_hits
    )
    with scratch_scope():
        deduplicated = deduplicate(news_store.hits(clock), clock)
        if options.labeller is None:
            labelled = labels.attach_latest_labels(
                deduplicated, news_store.labels(tables)
            )
        else:
            deduplicated = materialize(deduplicated)
            labelled = classify_headlines(
                deduplicated,
                pages.HIT_ORDER,
                options.labeller,
                out_dir,
                retry_failed=True,
                isolate=options.isolate_failures,
            )
        recovered = recover_labels(
            labelled, out_dir, options.retry_with, options.isolate_failures
        )
        if options.repair:
            recovered = recovered.withColumn("title", col("repaired")).drop("repaired")
        return overwrite_table(recovered, f"{out_dir}/labelled_articles").read()


def store_history(
    tables: Tables, out_dir: str, clock: Clock, options: NewsOptions = NewsOptions()
) -> DataFrame:
    """Store the relevant articles, backfilling months with no search results from the archive."""
    labelled = store_labelled_articles(tables, out_dir, clock, options)
    backfilled = archive.backfill_history(
        labelled, extract_archive_records(tables, clock)
    )
    return overwrite_table(backfilled, f"{out_dir}/article_history").read()


def load_new_pages(
    landed_pages: DataFrame,
    out_dir: str,
    clock: Clock,
    run_id: int,
    fetched_before: datetime | None = None,
) -> DataFrame:
    """Upsert the articles from unprocessed pages into the article store, and return its contents.

    Only month partitions with new hits are read and rewritten. Pages are marked as loaded, and the run as
    complete, after the articles are written. The upsert is idempotent, so reprocessing pages is safe.
    """
    spark = landed_pages.sparkSession
    article_store = StoredTable(
        spark, f"{out_dir}/article_store", ARTICLE_STORE_SCHEMA, col("stamp_month")
    )
    loaded_pages = StoredTable(spark, f"{out_dir}/loaded_pages", LOADED_PAGES_SCHEMA)
    if fetched_before is not None:
        landed_pages = landed_pages.filter(col("fetched_at") < lit(fetched_before))

    pending = materialize(
        landed_pages.select("page_id", "fetched_at").join(
            loaded_pages.read(), "page_id", "left_anti"
        )
    )
    completed_runs = loaded_pages.progress.get("completed_runs", [])
    has_pending = not pending.isEmpty()
    if has_pending:
        # The lower bound on fetched_at lets the scan skip the bodies of old pages.
        recent_pages = landed_pages.filter(
            col("fetched_at") >= pending.select(F.min("fetched_at")).scalar()
        )
        hits = pages.read_article_pages(
            recent_pages.join(pending, "page_id", "left_semi")
        )
        updates = articles.articles_from_hits(
            hits, clock, ("stamp_month", *articles.ARTICLE_FIELDS)
        )
        article_store.upsert(
            updates.withColumns(
                {"inserted_run": lit(run_id), "written_run": lit(run_id)}
            ),
            _upsert_earliest,
        )
    if has_pending or run_id not in completed_runs:
        loaded_pages.append(
            pending.withColumn("run", lit(run_id)),
            completed_runs=sorted({*completed_runs, run_id}),
        )
    return article_store.read()


def _upsert_earliest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    combined = stored.unionByName(fresh)
    first_run = F.min("inserted_run").alias("first_run")
    fields = ("written_run", "inserted_run", "stamp_month", *articles.ARTICLE_FIELDS)
    deduplicated = articles.dedup_articles(combined, pages.HIT_ORDER, fields, first_run)
    return deduplicated.withColumn("inserted_run", col("first_run"))
