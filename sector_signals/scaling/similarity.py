"""Exact set-similarity self-join within a time window.

The input is a materialized table of items with a unique ``id``, a timestamp ``at`` and at least two distinct ``words``.
With words sorted by ascending frequency, two similar items must have overlapping prefixes (prefix filtering: Xiao
et al., 2008; Wang, Li and Feng, 2012). Candidate pairs must share a prefix signature and, if it is frequent, fall in
the same or adjacent time slots. A 64-bit sketch of each set prunes most false positives early (bitmap filtering:
Sandes, Teodoro and Melo, 2017), and the rest are verified against the full sets. There are no false negatives.
"""

from datetime import timedelta
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from sector_signals.functions.dates import to_micros, count_intervals_since
from sector_signals.scaling.bounded import collect_bounded
from sector_signals.scaling.graphs import connected_components
from sector_signals.scaling.joins import Lookup, salted_join
from sector_signals.scaling.ordering import first_per_key
from sector_signals.sources.scratch import frees_scratch, materialize
from sector_signals.tuning import get_tuning_value

# Sets up to this size use pairs of common words as signatures, which is far more selective. Larger sets use one word.
LARGEST_PAIR_SIGNED_SET = 60
# Maximum number of words ranked by frequency. Unranked words sort before them, by hash.
RANKED_WORDS = 1 << 18

# A word is rare, and a signature on its own, if its item count is at most the tile size divided by this value.
_RARE_WORDS_PER_TILE = 5
# Approximate sample size per tile for hot-key detection. Sampling affects only partitioning, never the result.
_COUNTED_PER_TILE = 32


class SimilaritySearch:
    """Finds items with Jaccard similarity of at least ``threshold`` and timestamps at most ``max_gap`` apart."""

    def __init__(self, items: DataFrame, threshold: Fraction, max_gap: timedelta):
        self._threshold = threshold
        self._within = max_gap
        self._tile = get_tuning_value(items.sparkSession, "membersPerTile")
        self._items = Lookup(
            _encode_tokens_by_frequency(items, self._tile // _RARE_WORDS_PER_TILE)
        )
        self._weight = max(self._tile // _COUNTED_PER_TILE, 1)
        sample_df = self._items.table.filter(pmod(xxhash64("id"), self._weight) == 0)
        signatures = sample_df.select(explode(self._sought()).alias("signature"))
        self._frequent = self._crowds(signatures, "signature", self._weight)
        self._counted = self._probes(sample_df)

    def pairs(self) -> DataFrame:
        """Return all similar pairs as IDs ``a`` < ``b`` with their ``similarity``."""
        return self._verify(
            self._meet(
                self._probes(self._items.table), self._listings(self._items.table)
            )
        )

    @frees_scratch
    def clusters(self) -> DataFrame:
        """Return each ``node`` that has a similar item, with its connected ``component`` in the similarity graph.

        A large group of near-duplicates yields quadratically many pairs, but clustering needs only a few. While a
        bucket has too many unclustered items and progress is being made, they are compared with a single leader.
        The full search then skips pairs within a known cluster, since they cannot change the result.
        """
        if (
            self._frequent.is_empty
            or (
                hot_buckets := self._crowds(self._counted, "bucket", self._weight)
            ).is_empty
        ):
            return connected_components(self.pairs())
        sides = self._probes(self._items.table), self._listings(self._items.table)
        probes, postings = (
            materialize(hot_buckets.join(side, ["bucket"], "left_semi", stored=True))
            for side in sides
        )
        unclustered = probes
        edges = None
        components = None
        num_clustered = 0
        while (
            leader_edges := self._links_to_leaders(unclustered, probes.union(postings))
        ) is not None:
            edges = leader_edges if edges is None else edges.union(leader_edges)
            components = Lookup(
                connected_components(edges).withColumnRenamed("node", "id")
            )
            prev_num_clustered = num_clustered
            num_clustered = components.table.count()
            if 2 * (num_clustered - prev_num_clustered) < self._tile:
                break
            unclustered = materialize(
                components.join(unclustered, ["id"], "left_anti", stored=True)
            )
        if components is None:
            return connected_components(self.pairs())
        return connected_components(
            edges.union(self._verify(self._meet_across(components, hot_buckets)))
        )

    def _crowds(self, rows: DataFrame, key: str, weight: int = 1) -> Lookup:
        """Return the hot keys, whose item count exceeds the tile size. Each row represents ``weight`` items."""
        return Lookup(
            rows.groupBy(key).count().filter(col("count") * weight > self._tile)
        )

    def _links_to_leaders(
        self, probes: DataFrame, members: DataFrame
    ) -> DataFrame | None:
        """Return similar member-leader pairs for the hot buckets of ``probes``, or ``None`` if no leader qualifies."""
        hot_buckets = self._crowds(probes, "bucket")
        if hot_buckets.is_empty:
            return None
        # Picking by hash gives a representative leader that varies across the buckets of a near-duplicate group.
        hot_probes = hot_buckets.join(probes, ["bucket"], "left_semi", stored=True)
        hashed = hot_probes.withColumn("draw", xxhash64("bucket", "id"))
        min_hashes = Lookup(hashed.groupBy("bucket").agg(F.min("draw").alias("draw")))
        leaders = first_per_key(
            min_hashes.join(hashed, ["bucket", "draw"], stored=True), ["bucket"], ["id"]
        ).drop("draw")
        candidates = Lookup(_with_other_prefix(leaders)).join(
            members, ["bucket"], stored=True
        )
        candidates = candidates.filter(
            self._may_match() & (col("id") != col("other_id"))
        )
        leader_pairs = materialize(candidates.select("id", "other_id").distinct())
        # Skip leaders with few candidates: their buckets only share a phrase and are not near-duplicates.
        valid_leaders = Lookup(
            leader_pairs.groupBy("other_id")
            .count()
            .filter(2 * col("count") >= self._tile)
        )
        if valid_leaders.is_empty:
            return None
        return materialize(
            self._verify(
                valid_leaders.join(leader_pairs, ["other_id"], "left_semi", stored=True)
            )
        )

    def _meet_across(self, components: Lookup, hot_buckets: Lookup) -> DataFrame:
        """Return candidate pairs whose items are not already in the same cluster in ``components``.

        ``hot_buckets`` are split by cluster before the join. Their unclustered items form one extra group per bucket.
        """
        labeled_df = components.join(self._items.table, ["id"], "left", stored=True)
        labeled_df = (
            materialize(labeled_df)
            .withColumn("party", struct("component"))
            .drop("component")
        )
        sides = self._probes(labeled_df).withColumnRenamed(
            "party", "own"
        ), self._listings(labeled_df)
        is_cross_cluster = col("own.component").isNull() | (col("own") != col("party"))
        cold_candidates = self._meet(
            *(
                hot_buckets.join(side, ["bucket"], "left_anti", stored=True)
                for side in sides
            )
        )

        probes, postings = (
            hot_buckets.join(side, ["bucket"], "left_semi", stored=True)
            for side in sides
        )
        postings = materialize(postings)
        bucket_groups = Lookup(postings.select("bucket", "party").distinct())
        group_probes = materialize(
            bucket_groups.join(probes, ["bucket"]).filter(is_cross_cluster)
        )
        hot_candidates = salted_join(
            group_probes,
            _with_other_prefix(postings),
            ["bucket", "party"],
            "inner",
            self._tile,
        )
        return hot_candidates.filter(self._may_match_smaller()).unionByName(
            cold_candidates.filter(is_cross_cluster)
        )

    def _listed(self) -> Column:
        """Return the signatures an item is indexed under, so that larger items can find it."""
        size = col("size")
        min_overlap = _ceil_multiply(size, 2 * self._threshold / (1 + self._threshold))
        return when(
            size <= LARGEST_PAIR_SIGNED_SET, _prefix_token_pairs(min_overlap)
        ).otherwise(_prefix_tokens(min_overlap))

    def _sought(self) -> Column:
        """Return the signatures an item uses to probe the index for smaller items."""
        size = col("size")
        empty_array = array().cast("array<bigint>")
        min_overlap = _ceil_multiply(size, self._threshold)
        return concat(
            when(
                min_overlap <= LARGEST_PAIR_SIGNED_SET, _prefix_token_pairs(min_overlap)
            ).otherwise(empty_array),
            when(size <= LARGEST_PAIR_SIGNED_SET, empty_array).otherwise(
                _prefix_tokens(min_overlap)
            ),
        )

    def _listings(self, items: DataFrame) -> DataFrame:
        return self._buckets(items, self._listed(), [-1, 0, 1])

    def _probes(self, items: DataFrame) -> DataFrame:
        return self._buckets(items, self._sought(), [0])

    def _buckets(
        self, items: DataFrame, signatures: Column, slot_offsets: list[int]
    ) -> DataFrame:
        """Explode items to one row per ``bucket``, dropping their tokens. Only frequent signatures are split by time."""
        payload_columns = [
            column for column in items.columns if column not in ("tokens", "rare")
        ]
        exploded_df = items.select(
            explode(signatures).alias("signature"), *payload_columns
        )
        slots = array(
            *[
                count_intervals_since("at", self._within) + offset
                for offset in slot_offsets
            ]
        )
        return (
            self._frequent.join(exploded_df, ["signature"], "left", stored=True)
            .withColumn(
                "slot",
                explode(when(col("count").isNotNull(), slots).otherwise(array(lit(0)))),
            )
            .select(xxhash64("signature", "slot").alias("bucket"), *payload_columns)
        )

    def _meet(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        candidates = salted_join(
            probes,
            _with_other_prefix(postings),
            ["bucket"],
            "inner",
            self._tile,
            self._counted,
            self._weight,
        )
        return candidates.filter(self._may_match_smaller())

    def _may_match_smaller(self) -> Column:
        size = col("size")
        other_size = col("other_size")
        is_larger = (size > other_size) | (
            (size == other_size) & (col("id") > col("other_id"))
        )
        return (
            self._may_match()
            & is_larger
            & (other_size >= _ceil_multiply(size, self._threshold))
        )

    def _may_match(self) -> Column:
        """Check whether a pair passes the time and bitmap filters. Each unshared word flips one sketch bit."""
        max_diff_ratio = (1 - self._threshold) / (1 + self._threshold)
        hamming_distance = bit_count(col("sketch").bitwiseXOR(col("other_sketch")))
        passes_bitmap = (
            hamming_distance * max_diff_ratio.denominator
            <= (col("size") + col("other_size")) * max_diff_ratio.numerator
        )
        return passes_bitmap & (
            F.abs(unix_micros("at") - unix_micros("other_at"))
            <= to_micros(self._within)
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        pairs = candidates.select(
            least("id", "other_id").alias("a"), greatest("id", "other_id").alias("b")
        )
        pairs = self._items.join_ends(pairs.distinct(), "id", ["tokens"])
        overlap = F.size(array_intersect("tokens_a", "tokens_b"))
        union_size = F.size("tokens_a") + F.size("tokens_b") - overlap
        is_similar = (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        return pairs.filter(is_similar).select(
            "a", "b", (overlap / union_size).alias("similarity")
        )


def _encode_tokens_by_frequency(items: DataFrame, max_rare_count: int) -> DataFrame:
    """Encode ``words`` as integer ``tokens`` in a global sort order, and add the set's ``size`` and ``sketch``.

    Words in more than ``max_rare_count`` items map to their frequency rank; all others map to a negative hash. Every
    task holds the bounded rank vocabulary, so items are not shuffled. ``rare`` counts the leading tokens that are
    known to be rare, and is zero when the vocabulary is full.
    """
    counts = (
        items.select(explode("words").alias("word"))
        .groupBy(xxhash64("word").alias("hash"))
        .count()
    )
    top_words = (
        counts.filter(col("count") > max_rare_count)
        .orderBy(desc("count"), "hash")
        .limit(RANKED_WORDS)
    )
    word_rows = collect_bounded(
        top_words.orderBy("count", "hash"), "common words", RANKED_WORDS
    )
    vocabulary = pa.array([row["hash"] for row in word_rows], pa.int64())

    # Spark map lookups are linear scans; Arrow looks up a whole batch in a hash table.
    @arrow_udf("array<bigint>")
    def encode_hashes(hashes: pa.Array) -> pa.Array:
        ranks = pc.index_in(hashes.values, vocabulary).cast(pa.int64())
        return pa.ListArray.from_arrays(
            hashes.offsets,
            pc.coalesce(ranks, pc.bit_wise_or(hashes.values, -(1 << 63))),
        )

    def flip_bit(sketch: Column, token: Column) -> Column:
        return sketch.bitwiseXOR(
            call_function(
                "shiftleft", lit(1).cast("bigint"), pmod(token, 64).cast("int")
            )
        )

    tokens = sort_array(encode_hashes(transform("words", lambda word: xxhash64(word))))
    num_rare = (
        F.size(F.filter("tokens", lambda token: token < 0))
        if len(vocabulary) < RANKED_WORDS
        else lit(0)
    )
    sketch = aggregate("tokens", lit(0).cast("bigint"), flip_bit)
    encoded_df = items.select("id", "at", tokens.alias("tokens"))
    return encoded_df.withColumns(
        {"size": F.size("tokens"), "sketch": sketch, "rare": num_rare}
    )


def _prefix_tokens(shared: Column) -> Column:
    """Return the prefix tokens for a minimum overlap of ``shared``."""
    return F.slice("tokens", 1, col("size") - shared + 1)


def _prefix_token_pairs(shared: Column) -> Column:
    """Return hashed prefix token pairs for a minimum overlap of ``shared``. A rare token replaces the pairs it starts."""
    prefix_length = col("size") - shared + 2
    num_rare = col("rare")
    common_tokens = F.slice(
        "tokens", num_rare + 1, greatest(prefix_length - num_rare, lit(0))
    )

    def hash_pairs(token: Column, index: Column) -> Column:
        return transform(
            F.slice("tokens", num_rare + 1, index),
            lambda prev_token: xxhash64(prev_token, token),
        )

    return concat(
        F.slice("tokens", 1, least(num_rare, prefix_length - 1)),
        flatten(transform(common_tokens, hash_pairs)),
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {column: f"other_{column}" for column in ("id", "at", "size", "sketch")}
    )


def _ceil_multiply(size: Column, factor: Fraction) -> Column:
    return ceil(size * factor.numerator / factor.denominator).cast("int")
