"""Incremental refresh of sector news, matching a full recompute as the headlines, clock and configuration change.

A run logs the new headlines, then atomically commits the article changes together with their ``Basis``. The article
and count tables are updated from those changes alone. Each table records the last change version it applied, so the
next run can resume after an interruption at any point.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit
from pyspark.sql.types import StructType

from sector_signals.clock import Clock
from sector_signals.operators.articles import (
    ARTICLE_KEY,
    FEED_ORDER,
    MALFORMED_TIMESTAMP_BUCKET,
    timestamp_bucket_name,
)
from sector_signals.operators.count_changes import (
    cell_deltas,
    upsert_counts,
    with_new_counts,
)
from sector_signals.operators.labels import filter_relevant
from sector_signals.operators.news_blocks import (
    feed_days,
    latest_feed,
    build_news_and_feed,
)
from sector_signals.scaling.bounded import collect_distinct_values
from sector_signals.session import run_concurrently
from sector_signals.sources.scratch import scratch_scope
from sector_signals.sources.stored_table import StoredTable, overwrite_table
from sector_signals.streaming.article_changes import (
    JOIN_KEY,
    PLACE_FIELDS,
    ArticleRevision,
)
from sector_signals.streaming.headline_log import article_partition, log_headlines
from sector_signals.streaming.news_basis import Basis, NewsConfiguration

_KEY_SCHEMA = "sector_id string, fingerprint string"
_ARTICLE_SCHEMA = (
    "seen_ts timestamp, seq bigint, seendate string, stamp_days string, date date, date_imputed boolean, title string, "
    "source string, url string, relevante boolean, tipo string, empresas array<string>, valor string"
)
_COUNTS_SCHEMA = "sector_id string, date date, tipo string, relevante boolean, n bigint"
_COUNT_CHANGES_SCHEMA = (
    f"delivery int, {_COUNTS_SCHEMA}, added bigint, retracted bigint"
)
_COUNT_KEY = ("sector_id", "date", "tipo", "relevante")


def refresh_news(
    headlines: DataFrame,
    configuration: NewsConfiguration,
    out_dir: str,
    clock: Clock,
    delivery_id: int | None = None,
) -> DataFrame:
    """Process new or changed inputs, then overwrite every sector's ``news``, ``feed`` and ``stored`` count.

    All changes from one run share a ``delivery`` ID in the count change log. IDs increment from 1, unless
    the caller supplies ``delivery_id``.
    """
    tables = NewsTables(headlines.sparkSession, out_dir)
    tables.advance(
        log_headlines(headlines, f"{out_dir}/headline_log"),
        configuration,
        clock,
        delivery_id,
    )
    news = tables.news([sector.sector_id for sector in configuration.sectors], clock)
    return overwrite_table(news, f"{out_dir}/sector_news").read()


class NewsTables:
    """The labelled ``articles`` within the time horizon, their ``counts``, and the ``count_changes`` log."""

    def __init__(self, spark: SparkSession, out_dir: str):
        article_schema = StructType.fromDDL(_ARTICLE_SCHEMA)
        before_schema = StructType([article_schema[name] for name in PLACE_FIELDS])
        change_schema = (
            StructType.fromDDL(_KEY_SCHEMA)
            .add("before", before_schema)
            .add("after", article_schema)
        )
        self._spark = spark
        self._changes = StoredTable(spark, f"{out_dir}/article_changes", change_schema)
        self.articles = StoredTable(
            spark,
            f"{out_dir}/current_articles",
            f"{_KEY_SCHEMA}, {_ARTICLE_SCHEMA}",
            article_partition(),
            compact=True,
        )
        self.count_changes = StoredTable(
            spark, f"{out_dir}/count_changes", _COUNT_CHANGES_SCHEMA
        )
        self.counts = StoredTable(spark, f"{out_dir}/article_counts", _COUNTS_SCHEMA)

    def advance(
        self,
        headline_log: StoredTable,
        configuration: NewsConfiguration,
        clock: Clock,
        delivery_id: int | None = None,
    ) -> None:
        """Update all tables to reflect the headline log for the given configuration and clock."""
        self._follow_changes()
        new_basis = Basis.of(headline_log.version, clock, configuration)
        stored_basis = self._changes.progress.get("basis")
        old_basis = (
            Basis.from_json(stored_basis)
            if stored_basis
            else replace(new_basis, searches={})
        )
        if new_basis == old_basis:
            return
        with scratch_scope():
            changes = ArticleRevision(
                headline_log, self.articles, old_basis, new_basis, configuration
            ).changes()
            next_delivery_id = (
                self._changes.progress.get("delivery", 0) + 1
                if delivery_id is None
                else delivery_id
            )
            self._changes.replace(
                changes, basis=new_basis.to_json(), delivery=next_delivery_id
            )
        self._follow_changes()

    def news(self, sector_ids: list[str], clock: Clock) -> DataFrame:
        """Build the report's news blocks from the counts, reading only the article partitions that the feeds need."""
        counts = self.counts.read()
        daily_counts = filter_relevant(counts)
        feed_partitions = collect_distinct_values(
            feed_days(daily_counts),
            timestamp_bucket_name(date_format("date", "yyyyMMdd")),
            "days of the feeds",
        )
        feed = latest_feed(
            filter_relevant(
                self.articles.read([*feed_partitions, MALFORMED_TIMESTAMP_BUCKET])
            ),
            FEED_ORDER,
        )
        totals = counts.groupBy("sector_id").agg(F.sum("n").alias("stored"))
        return (
            build_news_and_feed(daily_counts, feed, sector_ids, clock, FEED_ORDER)
            .join(totals, "sector_id", "left")
            .fillna(0)
        )

    def relevant_changes(self) -> DataFrame:
        """Return the change log of the counts used for momentum, with each resulting count as ``articles``."""
        log = filter_relevant(self.count_changes.read())
        return log.select(
            "delivery",
            "sector_id",
            "date",
            "tipo",
            "added",
            "retracted",
            col("n").alias("articles"),
        )

    def _follow_changes(self) -> None:
        run_concurrently(self._spark, [self._update_articles, self._update_counts])

    def _is_behind(self, table: StoredTable) -> bool:
        return table.progress.get("changes", 0) < self._changes.version

    def _update_articles(self) -> None:
        if not self._is_behind(self.articles):
            return
        changes = self._changes.read()
        old_rows, new_rows = (
            changes.filter(col(side).isNotNull()).select(f"{side}.*")
            for side in ("before", "after")
        )
        affected_partitions = self.articles.partitions_of(
            old_rows.union(new_rows.select(*PLACE_FIELDS))
        )
        unchanged = self.articles.read(affected_partitions).join(
            changes, list(JOIN_KEY), "left_anti"
        )
        upserts = changes.filter(col("after").isNotNull()).select(
            *ARTICLE_KEY, "after.*"
        )
        self.articles.replace_partitions(
            unchanged.unionByName(upserts),
            affected_partitions,
            changes=self._changes.version,
        )

    def _update_counts(self) -> None:
        log = self.count_changes
        version = self._changes.version
        if self._is_behind(log):
            deltas = cell_deltas(
                self._changes.read(), _COUNT_KEY[:1], _COUNT_KEY[1:], identity="seq"
            )
            entries = with_new_counts(deltas, self.counts.read(), _COUNT_KEY)
            log.append(
                entries.withColumn("delivery", lit(self._changes.progress["delivery"])),
                changes=version,
            )
        if self._is_behind(self.counts):
            latest_entries = log.read(since=log.version - 1)
            self.counts.replace(
                upsert_counts(self.counts.read(), latest_entries, _COUNT_KEY),
                changes=version,
            )
