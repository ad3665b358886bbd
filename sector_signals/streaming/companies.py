"""Streaming jobs that sessionize company mentions into episodes and raise deal and distress alerts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, struct

from sector_signals.functions.dates import (
    month_start,
    add_duration,
    count_intervals_since,
    to_utc_date,
)
from sector_signals.operators.mentions import unambiguous_mentions
from sector_signals.operators.signals import company_news
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.sessions import sessionize, throttle_events
from sector_signals.settings import EventRule
from sector_signals.sources.scratch import materialize, scratch_scope
from sector_signals.sources.stored_table import StoredTable
from sector_signals.streaming.runner import (
    process_available_batches,
    is_batch_applied,
    get_last_applied_batch_id,
)
from sector_signals.vocabulary import DEAL_TYPES

EPISODE_GAP = timedelta(hours=72)
ALERT_COOLDOWN = timedelta(days=14)
ALERT_TYPES = (*DEAL_TYPES, "Distress")

MENTIONS_SCHEMA = "cnpj_basico string, seq bigint, seen_ts timestamp, batch_id bigint"
EPISODES_SCHEMA = (
    "cnpj_basico string, started timestamp, ended timestamp, headlines bigint"
)
SIGNALS_SCHEMA = (
    "cnpj_basico string, tipo string, seq bigint, seen_ts timestamp, batch_id bigint"
)
ALERTS_SCHEMA = "cnpj_basico string, tipo string, seq bigint, seen_ts timestamp, muted_before bigint"
MUTE_STATE_SCHEMA = (
    "cnpj_basico string, tipo string, seen_ts timestamp, seq bigint, absorbed bigint, "
    "handled struct<seen_ts:timestamp,seq:bigint>"
)

_HEADLINE_COLUMNS = ("seq", "seen_ts", "title")
_ALERT_KEY = ["cnpj_basico", "tipo"]


def track_episodes(
    headlines: DataFrame,
    company_names: DataFrame,
    out_dir: str,
    gap: timedelta = EPISODE_GAP,
) -> DataFrame:
    """Sessionize each company's mentions into episodes separated by an inactivity ``gap``, and return all episodes.

    A late-arriving headline may extend an existing episode or merge two episodes.
    """
    spark = headlines.sparkSession
    mentions = StoredTable(
        spark,
        f"{out_dir}/company_mentions",
        MENTIONS_SCHEMA,
        month_start(to_utc_date("seen_ts")),
    )
    episodes = StoredTable(
        spark,
        f"{out_dir}/company_episodes",
        EPISODES_SCHEMA,
        month_start(to_utc_date("ended")),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(unambiguous_mentions(batch, company_names))
        months = mentions.partitions_of(incoming)
        new_mentions = incoming.join(
            mentions.read(months), ["cnpj_basico", "seq"], "left_anti"
        )
        # Tag mentions with the batch ID so that a retry after this write can still find the uncounted ones.
        mentions.append(new_mentions.withColumn("batch_id", lit(batch_id)))
        pending_mentions = mentions.read(months).filter(col("batch_id") == batch_id)

        lookback_months = episodes.partitions_of(
            incoming.select(add_duration("seen_ts", -gap).alias("ended"))
        )
        affected_months = [
            month
            for month in episodes.partitions
            if lookback_months and month >= lookback_months[0]
        ]
        episodes.replace_partitions(
            _merge_episodes(episodes.read(affected_months), pending_mentions, gap),
            affected_months,
            batch_id=batch_id,
        )

    process_available_batches(
        headlines.select(*_HEADLINE_COLUMNS), episodes, process_batch
    )
    return episodes.read()


def raise_alerts(
    headlines: DataFrame,
    company_names: DataFrame,
    rules: Sequence[EventRule],
    out_dir: str,
    cooldown: timedelta = ALERT_COOLDOWN,
) -> DataFrame:
    """Append an alert per company and event type, suppressing repeats during ``cooldown``, and return all alerts.

    Signals from all pending files are first deduplicated by ``seq`` and company and stored, then throttled in
    ``seen_ts`` and ``seq`` order, so the result is independent of file order and batch boundaries. Alerts cannot be
    retracted: a signal older than the last one that a previous run processed for its key goes to ``late_signals``.
    """
    spark = headlines.sparkSession
    signals = StoredTable(
        spark,
        f"{out_dir}/deal_signals",
        SIGNALS_SCHEMA,
        month_start(to_utc_date("seen_ts")),
    )
    alerts = StoredTable(spark, f"{out_dir}/deal_alerts", ALERTS_SCHEMA)
    late_signals = StoredTable(spark, f"{out_dir}/late_signals", SIGNALS_SCHEMA)
    mute_state = StoredTable(spark, f"{out_dir}/alert_mutes", MUTE_STATE_SCHEMA)

    def store_signals(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(company_news(batch, company_names, rules, ALERT_TYPES))
        new_signals = incoming.join(
            signals.read(signals.partitions_of(incoming)),
            ["seq", "cnpj_basico"],
            "left_anti",
        )
        signals.append(
            new_signals.withColumn("batch_id", lit(batch_id)), batch_id=batch_id
        )

    def process_pending_signals(batch_id: int) -> None:
        state = mute_state.read()
        pending = signals.read().filter(
            col("batch_id").between(get_last_applied_batch_id(mute_state) + 1, batch_id)
        )
        pending = Lookup(state.select(*_ALERT_KEY, "handled")).join(
            pending, _ALERT_KEY, "left", stored=True
        )
        is_in_order = coalesce(struct("seen_ts", "seq") > col("handled"), lit(True))
        on_time = materialize(
            pending.filter(is_in_order).select(*_ALERT_KEY, "seen_ts", "seq")
        )
        # Seed the throttle with each affected key's last alert, weighted to include the signals it already suppressed.
        affected_state = state.join(
            on_time.select(_ALERT_KEY).distinct(), _ALERT_KEY, "left_semi"
        )
        last_alerts = affected_state.select(
            *on_time.columns, (col("absorbed") + 1).alias("n")
        )
        emitted = materialize(
            throttle_events(
                last_alerts.union(on_time.withColumn("n", lit(1))), _ALERT_KEY, cooldown
            )
        )

        if not is_batch_applied(alerts, batch_id):
            muted_before = lag("absorbed", default=0).over(
                Window.partitionBy(*_ALERT_KEY).orderBy("seen_ts")
            )
            new_alerts = emitted.withColumn("muted_before", muted_before).join(
                state, [*_ALERT_KEY, "seq"], "left_anti"
            )
            alerts.append(new_alerts, batch_id=batch_id)
        if not is_batch_applied(late_signals, batch_id):
            late_signals.append(pending.filter(~is_in_order), batch_id=batch_id)
        mute_state.replace(
            _update_mute_state(state, on_time, emitted), batch_id=batch_id
        )

    process_available_batches(
        headlines.select(*_HEADLINE_COLUMNS), signals, store_signals
    )
    # If a run was interrupted after writing its alerts, finish it with the same signals before processing newer ones.
    for last_batch_id in (
        get_last_applied_batch_id(alerts),
        get_last_applied_batch_id(signals),
    ):
        if not is_batch_applied(mute_state, last_batch_id):
            with scratch_scope():
                process_pending_signals(last_batch_id)
    return alerts.read()


def _merge_episodes(
    episodes: DataFrame, mentions: DataFrame, gap: timedelta
) -> DataFrame:
    time_buckets = mentions.groupBy(
        "cnpj_basico", count_intervals_since("seen_ts", gap).alias("slot")
    ).agg(
        F.min("seen_ts").alias("started"),
        F.max("seen_ts").alias("ended"),
        count("*").alias("headlines"),
    )
    return (
        sessionize(
            episodes.unionByName(time_buckets.drop("slot")), ["cnpj_basico"], gap
        )
        .groupBy("cnpj_basico", "session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("headlines").alias("headlines"),
        )
    )


def _update_mute_state(
    state: DataFrame, signals: DataFrame, emitted: DataFrame
) -> DataFrame:
    """Return each key's latest alert, its suppressed signal count, and the last processed signal (``handled``)."""
    alert = struct("seen_ts", "seq", "absorbed").alias("alert")
    return (
        state.select(*_ALERT_KEY, alert, "handled")
        .unionByName(emitted.select(*_ALERT_KEY, alert), allowMissingColumns=True)
        .unionByName(
            signals.select(*_ALERT_KEY, struct("seen_ts", "seq").alias("handled")),
            allowMissingColumns=True,
        )
        .groupBy(*_ALERT_KEY)
        .agg(F.max("alert").alias("alert"), F.max("handled").alias("handled"))
        .select(*_ALERT_KEY, "alert.*", "handled")
    )
