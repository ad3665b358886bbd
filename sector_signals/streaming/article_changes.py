"""Incrementally compute the changes needed for the stored articles to match a full recomputation.

=====================  ==========================================================================================
New headlines          Deduplicate against the stored articles in the same two-day buckets.
Run time changed       Add headlines entering the horizon and replace expired articles with their next duplicate.
New or changed search  Replay the log within the horizon for that sector only.
Rule or name changes   Relabel the stored articles without repeating sector matching or deduplication.
=====================  ==========================================================================================
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, struct, when

from sector_signals.functions.lists import evaluate_once
from sector_signals.operators import articles
from sector_signals.operators.articles import (
    ARTICLE_FIELDS,
    ARTICLE_KEY,
    FEED_ORDER,
    MALFORMED_TIMESTAMP_BUCKET,
)
from sector_signals.operators.labels import LABEL_FIELDS
from sector_signals.operators.rules import (
    classify_by_rules,
    with_deal_details,
    with_rule_events,
)
from sector_signals.scaling.bounded import collect_distinct_values
from sector_signals.sources.scratch import materialize
from sector_signals.sources.stored_table import StoredTable
from sector_signals.streaming.headline_log import prune_partitions_by_time
from sector_signals.streaming.news_basis import Basis, NewsConfiguration

COPY_FIELDS = (*FEED_ORDER, "seendate", "stamp_days", *ARTICLE_FIELDS)
# The only fields needed to retract an article: they identify its partition and the aggregates it was counted in.
PLACE_FIELDS = (
    *FEED_ORDER,
    "seendate",
    "stamp_days",
    "date",
    "date_imputed",
    "relevante",
    "tipo",
)
# Put the fingerprint first so that sort-merge joins can order rows by the key prefix alone.
JOIN_KEY = ARTICLE_KEY[::-1]


class ArticleRevision:
    """Diffs the articles ``stored`` under the ``old`` basis against those derived from ``log`` under ``new``."""

    def __init__(
        self,
        log: StoredTable,
        stored: StoredTable,
        old: Basis,
        new: Basis,
        configuration: NewsConfiguration,
    ):
        self._log = log
        self._stored = stored
        self._old = old
        self._new = new
        self._configuration = configuration
        self._continued = old.same_searches(new)
        self._relabels = (old.rules, old.names) != (new.rules, new.names)
        self._crossed: set[str] = set()
        if old.clock != new.clock and self._continued:
            self._crossed |= prune_partitions_by_time(
                log.partitions, old.clock.horizon_start, new.clock.horizon_start
            )
            self._crossed |= prune_partitions_by_time(
                log.partitions, old.clock.now, new.clock.now
            )

    def changes(self) -> DataFrame:
        """Return changed keys with ``before`` (retraction fields) and ``after`` (full record), each null if absent."""
        labelled_df = self._labelled(materialize(self._elected(self._candidates())))
        comparison_df = labelled_df.withColumn(
            "label", evaluate_once(struct(*LABEL_FIELDS))
        ).drop(*LABEL_FIELDS)
        changed_df = comparison_df.filter("NOT label <=> standing").select(
            "*", "label.*"
        )
        after = when(col("title").isNotNull(), struct(*COPY_FIELDS, *LABEL_FIELDS))
        return changed_df.select(*ARTICLE_KEY, "before", after.alias("after"))

    def _candidates(self) -> DataFrame:
        """Return the earliest record per key among those not yet compared with the stored articles."""
        clock = self._new.clock
        sectors = self._configuration.sectors
        incremental_sectors = [
            sector for sector in sectors if sector.sector_id in self._continued
        ]
        backfill_sectors = [
            sector for sector in sectors if sector.sector_id not in self._continued
        ]
        incoming_df = self._log.read(
            None if incremental_sectors else [], since=self._old.log_version
        )
        articles_df = articles.prepare_feed_articles(
            incoming_df.union(self._revived()), incremental_sectors, clock
        )
        if backfill_sectors:
            horizon_df = self._log.read(
                prune_partitions_by_time(
                    self._log.partitions, clock.horizon_start, clock.now
                )
            )
            articles_df = articles_df.unionByName(
                articles.prepare_feed_articles(horizon_df, backfill_sectors, clock)
            )
        return articles.dedup_articles(articles_df, FEED_ORDER, COPY_FIELDS)

    def _revived(self) -> DataFrame:
        """Return logged headlines that may now be the earliest for their key only because the run time changed."""
        if not self._crossed:
            return self._log.read([])
        expired_df = self._stored.read(self._crossed).filter(self._has_lapsed())
        affected_buckets = collect_distinct_values(
            expired_df, "stamp_days", "two-day buckets"
        )
        digits = articles.timestamp_date_digits()
        needs_replay = (
            ~articles.in_horizon(self._old.clock)
            | digits.isNull()
            | articles.timestamp_bucket_name(digits).isin(affected_buckets)
        )
        return self._log.read([*self._crossed, *affected_buckets]).filter(needs_replay)

    def _has_lapsed(self) -> Column:
        """Return whether an article is outside the horizon or has a fingerprint based on the previous run's date."""
        has_stale_fingerprint = articles.timestamp_date_digits().isNull() & lit(
            self._old.clock != self._new.clock
        )
        return ~articles.in_horizon(self._new.clock) | has_stale_fingerprint

    def _elected(self, candidates_df: DataFrame) -> DataFrame:
        """Select the earliest record and ``before`` fields per affected key, reusing labels if the title is unchanged.

        If the stored record is retained as is, only its label can change, and ``standing`` holds the existing label.
        """
        is_incremental = col("sector_id").isin(sorted(self._continued))
        affected_partitions = None
        if (
            self._continued
            and not self._relabels
            and self._continued == set(self._old.searches)
        ):
            candidates_df = materialize(candidates_df)
            buckets = collect_distinct_values(
                candidates_df.filter(is_incremental), "stamp_days", "two-day buckets"
            )
            affected_partitions = [*buckets, *self._crossed, MALFORMED_TIMESTAMP_BUCKET]

        record = struct(*COPY_FIELDS)
        reimputed = record.withField(
            "date",
            when(col("date_imputed"), self._new.clock.today).otherwise(col("date")),
        )
        valid_stored_record = when(is_incremental & ~self._has_lapsed(), reimputed)
        incoming_df = candidates_df.select(*ARTICLE_KEY, record.alias("rival"))
        joined_df = self._stored.read(affected_partitions).join(
            incoming_df, list(JOIN_KEY), "full"
        )
        merged_df = joined_df.withColumn("winner", least(valid_stored_record, "rival"))
        is_unchanged = col("winner").eqNullSafe(record)
        same_title = col("title") == col("winner.title")
        return (
            merged_df if self._relabels else merged_df.filter(~is_unchanged)
        ).select(
            *ARTICLE_KEY,
            when(col("title").isNotNull(), struct(*PLACE_FIELDS)).alias("before"),
            when(is_unchanged, struct(*LABEL_FIELDS)).alias("standing"),
            "winner.*",
            *[when(same_title, col(name)).alias(name) for name in LABEL_FIELDS],
        )

    def _labelled(self, merged_df: DataFrame) -> DataFrame:
        rules = self._configuration.rules
        company_names = self._configuration.company_names
        unlabelled_df = merged_df.filter("title IS NOT NULL AND tipo IS NULL").drop(
            *LABEL_FIELDS
        )
        labelled_df = merged_df.filter("tipo IS NOT NULL")
        if self._old.rules != self._new.rules:
            labelled_df = with_rule_events(labelled_df.drop("relevante", "tipo"), rules)
        if self._old.names != self._new.names:
            labelled_df = with_deal_details(
                labelled_df.drop("empresas", "valor"), company_names
            )
        dfs = [
            merged_df.filter("title IS NULL"),
            labelled_df,
            classify_by_rules(unlabelled_df, rules, company_names),
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
