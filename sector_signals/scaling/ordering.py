"""Order-dependent operations that avoid sorting an entire group in one task.

There are only a handful of sectors, so a window partitioned by sector would run as a handful of tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sector_signals.scaling.joins import Lookup
from sector_signals.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, plus ``extra_aggs``. Partial aggregation deduplicates before the shuffle."""
    return _select_row_per_key(df, keys, order_by, F.min, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key. See ``first_per_key``."""
    return _select_row_per_key(df, keys, order_by, F.max, extra_aggs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. ``order_by`` must have no ties, and keys must not be null.

    Rows are range-partitioned, sorted and materialized with consecutive IDs within each partition. Each key
    then only needs one offset per partition: its row count in the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_columns = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    partitioned_df = materialize(sorted_df.withColumns(id_columns))
    running_count = F.sum(count("*")).over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = Lookup(
        partitioned_df.groupBy(*keys, "_range").agg(
            (running_count - F.max("_id")).alias("_offset")
        )
    )
    with_offsets = offsets.join(partitioned_df, [*keys, "_range"], stored=True)
    return with_offsets.select(
        *df.columns, (col("_id") + col("_offset")).alias(output_col)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key. ``value`` must not be null."""
    return _running_aggregate(
        df,
        keys,
        order_by,
        value,
        output_col,
        F.sum,
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative minimum of ``value`` per key, ignoring nulls."""
    return _running_aggregate(df, keys, order_by, value, output_col, F.min, least)


def asof_join_forward(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each probe row to its key's first event at or after ``time_col``, added as the struct ``output_col``.

    Timestamp ties are broken by the remaining event columns. Both sides are unioned into one ordered
    sequence, so a probe row never matches more than one event.
    """
    payload_columns = [
        column for column in events.columns if column != time_col and column not in keys
    ]
    event_structs = events.select(
        *keys, time_col, struct(time_col, *payload_columns).alias("_event")
    )
    merged = probes.unionByName(event_structs, allowMissingColumns=True)
    # The hash lets probe rows with the same timestamp spread across several range partitions.
    order_by = [
        desc(time_col),
        col("_event").asc_nulls_last(),
        xxhash64(*probes.columns),
    ]
    return (
        running_min(merged, keys, order_by, col("_event"), output_col)
        .filter(col("_event").isNull())
        .drop("_event")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's non-null count as ``values``, plus a linearly interpolated percentile per ``quantiles`` entry.

    Spark's ``percentile`` holds a key's distinct values in the memory of one task. Here they are ranked
    in parallel, and only the two values around each target position reach the final aggregation.
    """
    counts = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    ranked = Lookup(totals).join(
        running_sum(counts, keys, [value_col], col("_n"), "_through"), keys
    )

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("_through") > index, col(value_col)))

    def interpolate_percentile(quantile: float) -> Column:
        position = (col("_total") - 1) * quantile
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    percentiles = [
        interpolate_percentile(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("_total").alias("values"), *percentiles)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_columns = [
        column for column in df.columns if column not in keys and column not in order_by
    ]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row"), *extra_aggs
    )
    return aggregated_df.select("*", "_row.*").drop("_row")


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
    agg_func: Callable[[Column], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Run a parallel prefix scan: scan each range partition, then combine it with the carry from earlier ones.

    The partitions are materialized because their boundaries come from sampling and must not change between the
    two reads. Only keys that span a boundary have a carry, so the broadcast has fewer rows than there are
    partitions. Keys must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(agg_func(value).alias("_whole"))
        .select(
            *keys,
            "_range",
            agg_func(col("_whole")).over(preceding_window).alias("_carry")
        )
        .filter(col("_carry").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn("_own", agg_func(value).over(running_window))
        .join(broadcast(carry_df), [*keys, "_range"], "left")
        .select(*df.columns, combine_func(col("_own"), col("_carry")).alias(output_col))
    )
