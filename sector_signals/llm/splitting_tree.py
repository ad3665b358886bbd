"""Allocate exact block quotas to shards as a uniform random shuffle would, without enumerating the blocks.

The root of the tree holds every source's quota and all shards. Each node fills the capacity of the left half of its
shards with a multivariate hypergeometric sample from its sources and assigns the remaining blocks to the right half.

To bound row size, sources are grouped into bundles and each node is stored as one row per bundle. Recursively
splitting a node's sample between two halves of the bundles, down to a single bundle, preserves the distribution.
Each row recomputes the few seeded draws on the path to its bundle, so a node's rows agree without exchanging data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from sector_signals.llm.columns import let
from sector_signals.llm.documents import get_shuffle_partitions

_LEVELS_PER_SHUFFLE = 6


def split_quotas(
    quotas: DataFrame, num_shards: int, seed: int, bundle_sources: int = 256
) -> DataFrame:
    """Distribute the ``blocks`` of each zero-based ``source_index`` across shards whose sizes differ by at most one.

    Each output row assigns ``count`` draws of a source, starting at offset ``first``, to a ``shard``. A source's
    ranges are disjoint and cover its quota exactly. Each row of the tree holds at most ``bundle_sources`` sources.
    """
    depth = (
        (quotas.agg(F.max("source_index")).first()[0] or 0) // bundle_sources
    ).bit_length()
    nodes = _build_bundles(quotas.filter(col("blocks") > 0), bundle_sources, depth)
    nodes = nodes.withColumns(
        {"shard": lit(0).cast("bigint"), "shards": lit(num_shards).cast("bigint")}
    )

    def split_node(left_totals: Column) -> Column:
        return let(
            _sample_left_counts(element_at(left_totals, -1), seed),
            lambda counts: _build_child_nodes(left_totals, counts),
        )

    children = inline_outer(let(_sample_left_totals(seed), split_node))
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_SHUFFLE == 0:
            num_partitions = min(
                2 ** (level + depth), get_shuffle_partitions(quotas.sparkSession)
            )
            nodes = nodes.repartition(num_partitions, "shard", "bundle")
        nodes = nodes.select("bundle", children).filter(size("entries") > 0)
    return nodes.select("shard", inline("entries"))


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` among ``total`` items are selected in ``draws`` draws without replacement.

    Iterates over the outcomes within ten standard deviations of the mean, deriving each weight from the previous one,
    and selects one outcome by weighted reservoir sampling.
    """
    p = successes / total
    mean = draws * p
    margin = 10 * sqrt(draws * p * (1 - p) * (1 - draws / total)) + 10
    lower_bound = greatest(lit(0), draws - (total - successes), floor(mean - margin))
    upper_bound = least(draws, successes, ceil(mean + margin))

    def make_state(weight: Column, weight_sum: Column, selected: Column) -> Column:
        return struct(
            weight.alias("weight"), weight_sum.alias("passed"), selected.alias("kept")
        )

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        weight = acc["weight"]
        weight_sum = acc["passed"] + acc["weight"]
        uniform = shiftrightunsigned(xxhash64(seed, outcome), 11) / 2.0**53
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        return make_state(
            weight * ratio,
            weight_sum,
            when(uniform * weight_sum < weight, outcome).otherwise(acc["kept"]),
        )

    return aggregate(
        sequence(lower_bound, upper_bound),
        make_state(lit(1.0), lit(0.0), lower_bound),
        update_reservoir,
    )["kept"]


def _make_entry(source_index: Column, offset: Column, count: Column) -> Column:
    return struct(
        source_index.alias("source_index"), offset.alias("first"), count.alias("count")
    )


def _build_bundles(quotas: DataFrame, bundle_sources: int, depth: int) -> DataFrame:
    """Return each ``bundle`` with its ``entries`` and ``totals``, the block counts from the root group down to it."""
    quotas = quotas.withColumn("bundle", floor(col("source_index") / bundle_sources))
    quota_entry = _make_entry(col("source_index"), lit(0).cast("bigint"), col("blocks"))
    entries = quotas.groupBy("bundle").agg(
        sort_array(collect_list(quota_entry)).alias("entries")
    )
    # Bundle groups use binary heap numbering: the root is 1, and the children of n are 2n and 2n + 1.
    groups = array(
        *[shiftright(col("bundle") + 2**depth, height) for height in range(depth + 1)]
    )
    members = (
        quotas.groupBy("bundle")
        .agg(F.sum("blocks").alias("blocks"))
        .withColumn("group", explode(groups))
    )
    with_totals = members.join(
        members.groupBy("group").agg(F.sum("blocks").alias("total")), "group"
    )
    totals = with_totals.groupBy("bundle").agg(
        sort_array(collect_list("total"), asc=False).alias("totals")
    )
    return entries.join(totals, "bundle")


def _left_shard_count() -> Column:
    return shiftright("shards", 1)


def _sample_left_totals(seed: int) -> Column:
    """Sample the number of blocks assigned to the left child for each of a row's ``totals``.

    Both halves of a bundle group compute the lower half's draw, so their results are consistent.
    """
    totals = col("totals")

    def sample_level(acc: Column, group_total: Column) -> Column:
        level = size(acc)
        group_index = call_function(
            "shiftright", col("bundle"), size(totals) - 1 - level
        )
        parent_total = totals[level - 1]
        draws = acc[level - 1]
        is_lower = group_index % 2 == 0
        group_seed = xxhash64(
            lit(seed), "shard", "shards", level, shiftright(group_index, 1)
        )
        sample = hypergeometric(
            parent_total,
            when(is_lower, group_total).otherwise(parent_total - group_total),
            draws,
            group_seed,
        )
        return array_append(
            acc,
            let(sample, lambda count: when(is_lower, count).otherwise(draws - count)),
        )

    left_capacity = call_function("div", totals[0] * _left_shard_count(), col("shards"))
    return aggregate(
        F.slice(totals, 2, size(totals)), array(left_capacity), sample_level
    )


def _sample_left_counts(left_capacity: Column, seed: int) -> Column:
    """Split a bundle's ``left_capacity`` across its entries using sequential conditional draws."""

    def make_state(total: Column, draws: Column, counts: Column) -> Column:
        return struct(
            total.alias("total"), draws.alias("wanted"), counts.alias("counts")
        )

    def sample_entry(acc: Column, entry: Column) -> Column:
        total = acc["total"]
        draws = acc["wanted"]
        successes = entry["count"]
        sample = hypergeometric(
            total,
            successes,
            draws,
            xxhash64(lit(seed), "shard", "shards", entry["source_index"]),
        )
        return let(
            sample,
            lambda count: make_state(
                total - successes, draws - count, array_append(acc["counts"], count)
            ),
        )

    initial_state = make_state(
        element_at("totals", -1), left_capacity, array().cast("array<bigint>")
    )
    return aggregate("entries", initial_state, sample_entry)["counts"]


def _build_child_nodes(left_totals: Column, left_counts: Column) -> Column:
    def make_child(
        shard: Column, num_shards: Column, totals: Column, entries: Column
    ) -> Column:
        non_empty = F.filter(entries, lambda entry: entry["count"] > 0)
        return struct(
            shard.alias("shard"),
            num_shards.alias("shards"),
            totals.alias("totals"),
            non_empty.alias("entries"),
        )

    def make_right_entry(entry: Column, left_count: Column) -> Column:
        return _make_entry(
            entry["source_index"],
            entry["first"] + left_count,
            entry["count"] - left_count,
        )

    left = zip_with(
        "entries",
        left_counts,
        lambda entry, count: _make_entry(entry["source_index"], entry["first"], count),
    )
    right = zip_with("entries", left_counts, make_right_entry)
    right_totals = zip_with(
        "totals", left_totals, lambda total, left_total: total - left_total
    )
    shard = col("shard")
    left_shards = _left_shard_count()
    return array(
        make_child(shard, left_shards, left_totals, left),
        make_child(
            shard + left_shards, col("shards") - left_shards, right_totals, right
        ),
    )
