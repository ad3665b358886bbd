"""Co-occurrence counts over distinct (``group``, ``member``) rows.

A self-join on ``group`` would let one very large group dominate the cost. Both functions therefore exclude
each member's largest group from pair generation and account for it exactly with a membership lookup. The
remaining groups use a salted join, which distributes a large group's pairs across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from sector_signals.scaling.joins import Lookup, salted_join
from sector_signals.sources.scratch import materialize
from sector_signals.tuning import get_tuning_value


def find_recurring_pairs(memberships: DataFrame) -> DataFrame:
    """Find member pairs ``a`` < ``b`` sharing at least two groups. ``memberships`` must include each group's ``date``.

    Returns the ``shared`` group count, those groups' ``last_date``, and ``groups_a``, ``groups_b`` and ``groups_all``.
    Groups with identical members are deduplicated before pairing and never excluded, since all their pairs
    recur. Every other result pair co-occurs at least once outside both members' largest groups, so the only
    co-occurrence the self-join can miss is in the smaller of those two groups.
    """
    members = Lookup(_deduplicate_groups(materialize(memberships)))
    largest_group = F.max(when(col("copies") == 1, struct("width", "group")))
    member_stats = Lookup(
        members.table.groupBy("member")
        .agg(F.sum("copies").alias("groups"), largest_group.alias("widest"))
        .filter(col("groups") >= 2)
    )
    pair_input = materialize(
        _exclude_largest_group(members, member_stats).select(
            "group", "member", "copies", "date"
        )
    )
    pair_counts = (
        _salted_join_on_group(
            pair_input.withColumnRenamed("member", "a"),
            pair_input.select("group", col("member").alias("b")),
        )
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("met"), F.max("date").alias("last_met"))
    )
    a_group_is_smaller = col("widest_a") < col("widest_b")
    lookup_keys = {
        "group": least("widest_a", "widest_b")["group"],
        "member": when(a_group_is_smaller, col("b")).when(
            ~a_group_is_smaller, col("a")
        ),
    }
    pairs = member_stats.join_ends(
        pair_counts, "member", ["groups", "widest"]
    ).withColumns(lookup_keys)
    return (
        members.join(pairs, ["group", "member"], "left")
        .withColumn("shared", col("met") + coalesce("copies", lit(0)))
        .filter(col("shared") >= 2)
        .withColumn(
            "groups_all",
            members.table.select("group", "copies")
            .distinct()
            .select(F.sum("copies"))
            .scalar(),
        )
        .withColumn("last_date", greatest("last_met", "date"))
        .select("a", "b", "shared", "last_date", "groups_a", "groups_b", "groups_all")
    )


def count_distinct_partners(memberships: DataFrame) -> DataFrame:
    """Count the distinct ``partners`` of each ``member``. ``memberships`` must include each group's size as ``width``.

    Members with identical group sets have equal partner counts, so only one representative per set is paired.
    The ``twins`` column holds the number of members it represents.
    """
    memberships = materialize(memberships)
    digests = _set_digest_aggs("group")
    member_digests = materialize(
        memberships.groupBy("member").agg(
            *[digest.alias(name) for name, digest in digests.items()]
        )
    )
    representatives = Lookup(
        member_digests.groupBy(*digests).agg(
            F.min("member").alias("member"), count("*").alias("twins")
        )
    )
    members = Lookup(
        representatives.join(memberships, ["member"], stored=True).select(
            "group", "member", "width", "twins"
        )
    )
    member_stats = Lookup(
        members.table.groupBy("member").agg(
            F.max(struct("width", "group")).alias("widest")
        )
    )
    pair_input = materialize(
        _exclude_largest_group(members, member_stats).select(
            "group", "member", "widest"
        )
    )
    candidate_partners = (
        _salted_join_on_group(
            pair_input,
            members.table.select("group", col("member").alias("partner"), "twins"),
        )
        .select("member", "partner", "twins", "widest.group")
        .distinct()
    )
    other_partners = members.join(
        candidate_partners,
        ["group", "partner"],
        "left_anti",
        renamed={"member": "partner"},
    )
    largest_group_counts = member_stats.table.select(
        "member", (col("widest.width") - 1).alias("n")
    )
    counts = (
        largest_group_counts.union(other_partners.select("member", "twins"))
        .groupBy("member")
        .agg(F.sum("n").alias("partners"))
    )
    counts_by_digest = Lookup(
        counts.join(representatives.table, "member").select(*digests, "partners")
    )
    return counts_by_digest.join(member_digests, list(digests), stored=True).select(
        "member", "partners"
    )


def _set_digest_aggs(column: str) -> dict[str, Column]:
    """Return two 64-bit aggregates that form a 128-bit digest of already distinct values without collecting them."""
    return {f"digest{seed}": bit_xor(xxhash64(lit(seed), column)) for seed in range(2)}


def _deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Deduplicate groups with identical members, recording the number of ``copies`` and their latest ``date``."""
    digests = _set_digest_aggs("member")
    distinct_groups = (
        memberships.groupBy("group", "date")
        .agg(
            count("*").alias("width"),
            *[digest.alias(name) for name, digest in digests.items()],
        )
        .groupBy("width", *digests)
        .agg(
            F.min("group").alias("group"),
            count("*").alias("copies"),
            F.max("date").alias("date"),
        )
        .drop(*digests)
    )
    return Lookup(distinct_groups).join(
        memberships.select("group", "member"), ["group"], stored=True
    )


def _exclude_largest_group(members: Lookup, member_stats: Lookup) -> DataFrame:
    with_stats = member_stats.join(members.table, ["member"], stored=True)
    return with_stats.filter(~col("group").eqNullSafe(col("widest.group")))


def _salted_join_on_group(left: DataFrame, right: DataFrame) -> DataFrame:
    return salted_join(
        left,
        right,
        ["group"],
        "inner",
        get_tuning_value(left.sparkSession, "membersPerTile"),
    )
