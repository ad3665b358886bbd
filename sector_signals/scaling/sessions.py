"""Sessionization and throttling of events per key. No single task holds all events of a hot key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count_if,
    desc,
    get,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from sector_signals.functions.dates import to_micros, add_duration
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import asof_join_forward, running_sum
from sector_signals.sources.scratch import materialize
from sector_signals.tuning import get_tuning_value


def sessionize(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add a ``session`` number that increments when ``started`` is at least ``gap`` after every earlier ``ended``.

    Events in a time bucket no longer than ``gap`` always share a session. Callers therefore pre-aggregate
    by bucket, which bounds the number of spans per key by the time range covered.
    """
    window = Window.partitionBy(*keys).orderBy("started")
    last_end = F.max("ended").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = unix_micros("started") - unix_micros(last_end) >= to_micros(gap)
    return spans.withColumn("session", is_new_session).withColumn(
        "session", count_if("session").over(window)
    )


def throttle_events(
    events: DataFrame, keys: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Keep the first event per key, then each next event at least ``cooldown`` after the last retained one.

    ``events`` has the keys, ``seen_ts``, the tie-breaker ``seq`` and a weight ``n``. Each retained event gets
    ``absorbed``: the total weight from that event up to the next retained one, minus one for itself.

    Each decision depends on the previous one. Keys with few distinct timestamps are processed sequentially in
    one task; hot keys use an equivalent parallel algorithm.
    """
    instants = materialize(
        events.groupBy(*keys, "seen_ts").agg(
            F.min("seq").alias("seq"), F.sum("n").alias("n")
        )
    )
    max_instants = get_tuning_value(events.sparkSession, "instantsPerTask")
    hot_keys_df = (
        instants.groupBy(*keys)
        .count()
        .filter(col("count") > max_instants)
        .select(*keys)
    )
    if hot_keys_df.isEmpty():
        return _throttle_by_fold(instants, keys, cooldown)
    hot_keys = Lookup(hot_keys_df)
    folded_df = _throttle_by_fold(
        hot_keys.join(instants, keys, "left_anti", stored=True), keys, cooldown
    )
    return folded_df.unionByName(
        _throttle_by_pointer_jumping(
            materialize(hot_keys.join(instants, keys, "left_semi", stored=True)),
            keys,
            cooldown,
        )
    )


def _throttle_by_fold(
    instants: DataFrame, keys: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Fold over each key's sorted timestamps, adding suppressed weights to the last retained event (``open``)."""

    def make_state(closed: Column, open_event: Column, weight: Column) -> Column:
        open_struct = struct(
            open_event["seen_ts"].alias("seen_ts"),
            open_event["seq"].alias("seq"),
            weight.alias("n"),
        )
        return struct(closed.alias("closed"), open_struct.alias("open"))

    def flush_state(acc: Column) -> Column:
        return array_append(acc["closed"], acc["open"])

    def update_state(acc: Column, instant: Column) -> Column:
        open_event = acc["open"]
        cooldown_elapsed = instant["seen_ts"] >= add_duration(
            open_event["seen_ts"], cooldown
        )
        merged_state = make_state(
            acc["closed"], open_event, open_event["n"] + instant["n"]
        )
        return when(
            cooldown_elapsed, make_state(flush_state(acc), instant, instant["n"])
        ).otherwise(merged_state)

    timelines = instants.groupBy(*keys).agg(
        sort_array(collect_list(struct("seen_ts", "seq", "n"))).alias("all")
    )
    empty_array = array().cast("array<struct<seen_ts:timestamp,seq:bigint,n:bigint>>")
    retained = aggregate(
        "all",
        make_state(empty_array, get("all", 0), lit(0).cast("bigint")),
        update_state,
        flush_state,
    )
    return timelines.select(*keys, inline(retained)).select(
        *keys, "seen_ts", "seq", (col("n") - 1).alias("absorbed")
    )


def _throttle_by_pointer_jumping(
    instants: DataFrame, keys: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Link each timestamp to the first one at least ``cooldown`` later, then traverse the links by pointer jumping."""
    join_keys = [*keys, "seen_ts"]
    timestamps = instants.select(*join_keys)
    probes = timestamps.withColumns(
        {"origin": col("seen_ts"), "seen_ts": add_duration(col("seen_ts"), cooldown)}
    )
    successors = asof_join_forward(probes, timestamps, keys, "seen_ts", "next").filter(
        col("next").isNotNull()
    )
    pointers = Lookup(
        successors.select(
            *keys, col("origin").alias("seen_ts"), col("next.seen_ts").alias("target")
        )
    )
    retained = timestamps.groupBy(*keys).agg(F.min("seen_ts").alias("seen_ts"))
    while not pointers.table.isEmpty():
        retained = materialize(
            retained.union(
                retained.join(pointers.table, join_keys).select(*keys, "target")
            )
        )
        first_hop = pointers.table.withColumnRenamed("target", "via")
        pointers = Lookup(
            pointers.join(
                first_hop, [*keys, "via"], renamed={"seen_ts": "via"}, stored=True
            ).drop("via")
        )
    suffix_sums = running_sum(instants, keys, [desc("seen_ts")], col("n"), "remaining")
    next_remaining = lead("remaining", default=0).over(
        Window.partitionBy(*keys).orderBy("seen_ts")
    )
    suppressed = col("remaining") - next_remaining - 1
    return suffix_sums.join(retained, join_keys, "left_semi").select(
        *join_keys, "seq", suppressed.alias("absorbed")
    )
