"""Headline deduplication, story syndication across outlets, and near-duplicate clustering."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    unix_micros,
)

from sector_signals.functions.dates import to_micros, count_intervals_since
from sector_signals.functions.lists import evaluate_once
from sector_signals.functions.text import (
    normalize_domain,
    title_dedup_key,
    tokenize_words,
)
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import exact_percentiles
from sector_signals.scaling.sessions import sessionize, throttle_events
from sector_signals.scaling.similarity import SimilaritySearch
from sector_signals.sources.scratch import materialize

DEDUP_WINDOW = timedelta(hours=48)
NEAR_DUPLICATE_WINDOW = timedelta(hours=72)
NEAR_DUPLICATE_SIMILARITY = Fraction(4, 5)
MIN_WORDS = 5


def rolling_dedup(
    sector_headlines: DataFrame, window: timedelta = DEDUP_WINDOW
) -> DataFrame:
    """Deduplicate each sector's headlines, dropping repeats until ``window`` has passed since the last one retained."""
    dedup_keys = ["sector_id", "title_key"]
    occurrences = sector_headlines.select(
        "sector_id", title_dedup_key("title").alias("title_key"), "seen_ts", "seq"
    ).distinct()
    deduped = throttle_events(occurrences.withColumn("n", lit(1)), dedup_keys, window)
    return deduped.select("sector_id", "seq", "title_key", "seen_ts", "absorbed")


def story_outlets(headlines: DataFrame, max_gap: timedelta = DEDUP_WINDOW) -> DataFrame:
    """Return one row per story and outlet. A story is a session of duplicate headlines with no gap over ``max_gap``.

    ``first`` is the story's earliest row. ``joined``, ``ended`` and ``copies`` are aggregated per outlet.
    """
    dedup_key = evaluate_once(title_dedup_key("title"))
    outlet_buckets = materialize(
        headlines.select(
            "seq",
            "seen_ts",
            normalize_domain("domain").alias("outlet"),
            dedup_key.alias("title_key"),
        )
        .filter(col("title_key") != "")
        .distinct()
        .groupBy(
            "title_key",
            count_intervals_since("seen_ts", max_gap).alias("slot"),
            "outlet",
        )
        .agg(
            F.min(struct("seen_ts", "seq", "outlet")).alias("earliest"),
            F.max("seen_ts").alias("ended"),
            count("*").alias("copies"),
        )
    )
    time_buckets = outlet_buckets.groupBy("title_key", "slot").agg(
        F.min("earliest").alias("first"), F.max("ended").alias("ended")
    )
    time_buckets = time_buckets.withColumn("started", col("first.seen_ts"))
    stories = sessionize(
        time_buckets, ["title_key"], max_gap + timedelta.resolution
    ).select(
        "title_key",
        "slot",
        F.min("first").over(Window.partitionBy("title_key", "session")).alias("first"),
    )
    return (
        outlet_buckets.join(stories, ["title_key", "slot"])
        .groupBy("title_key", "first", "outlet")
        .agg(
            F.min("earliest.seen_ts").alias("joined"),
            F.max("ended").alias("ended"),
            F.sum("copies").alias("copies"),
        )
    )


def story_syndication(outlet_stories: DataFrame) -> DataFrame:
    """Aggregate ``story_outlets`` to one row per story with its first outlet, time span, and copy and outlet counts."""
    return outlet_stories.groupBy(
        col("first.seq").alias("first_seq"),
        "title_key",
        col("first.seen_ts").alias("started"),
    ).agg(
        F.max("ended").alias("ended"),
        F.max("first.outlet").alias("first_outlet"),
        F.sum("copies").alias("copies"),
        count_if(col("outlet") != "").alias("outlets"),
    )


def source_lead_lag(outlet_stories: DataFrame, min_stories: int = 2) -> DataFrame:
    """Compute how often one outlet follows another and the median lag, for pairs with at least ``min_stories``."""
    outlet_lags = materialize(
        outlet_stories.filter(col("outlet") != "").select(
            col("first.outlet").alias("leader"),
            col("outlet").alias("follower"),
            (
                (unix_micros("joined") - unix_micros("first.seen_ts"))
                / to_micros(timedelta(minutes=1))
            ).alias("lag"),
        )
    )
    follower_lags = outlet_lags.filter(
        (col("leader") != "") & (col("leader") != col("follower"))
    )
    median_lags = exact_percentiles(
        follower_lags, ["leader", "follower"], "lag", {"median_lag_minutes": 0.5}
    )
    story_counts = outlet_lags.groupBy("follower").agg(count("*").alias("all_stories"))
    return (
        median_lags.filter(col("values") >= min_stories)
        .join(story_counts, "follower")
        .select(
            "leader",
            "follower",
            col("values").alias("stories"),
            "median_lag_minutes",
            (col("values") / col("all_stories")).alias("follower_share"),
        )
    )


def find_near_duplicates(headlines: DataFrame) -> DataFrame:
    """Return all pairs of near-duplicate headlines. Each distinct word set is represented by its earliest row."""
    return (
        _build_similarity_search(_dedup_word_sets(_build_word_sets(headlines)))
        .pairs()
        .toDF("seq_a", "seq_b", "similarity")
    )


def story_clusters(headlines: DataFrame) -> DataFrame:
    """Return each headline's story ID and story size, where a story is a connected component of near-duplicates."""
    word_sets = materialize(_build_word_sets(headlines).distinct())
    variants = _dedup_word_sets(word_sets)
    clusters = _build_similarity_search(variants).clusters()
    clustered_variants = materialize(
        variants.select(_variant_key(), "id", "lowest_seq", "rows")
        .join(clusters.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "variant",
            "lowest_seq",
            "rows",
            coalesce("component", "id").alias("component"),
        )
    )
    stories = clustered_variants.groupBy("component").agg(
        F.min("lowest_seq").alias("story_id"),
        F.sum("rows").alias("headlines"),
        count("*").alias("variants"),
    )
    story_columns = ["story_id", "headlines", "variants"]
    story_by_variant = (
        Lookup(stories)
        .join(clustered_variants, ["component"], stored=True)
        .select("variant", *story_columns)
    )
    headline_variants = word_sets.select("seq", _variant_key())
    return (
        Lookup(story_by_variant)
        .join(headline_variants, ["variant"], stored=True)
        .select("seq", *story_columns)
    )


def _variant_key() -> Column:
    """Hash a word set to a 128-bit join key to avoid shuffling the full text."""
    return unhex(substring(sha2("words", 256), 1, 32)).alias("variant")


def _build_word_sets(headlines: DataFrame) -> DataFrame:
    word_set = evaluate_once(sort_array(array_distinct(tokenize_words("title"))))
    tokenized = headlines.select("seq", "seen_ts", word_set.alias("words"))
    return tokenized.filter(size("words") >= MIN_WORDS).withColumn(
        "words", array_join("words", " ")
    )


def _dedup_word_sets(word_sets: DataFrame) -> DataFrame:
    """Return one row per distinct word set, with the ``id`` and timestamp ``at`` of its earliest headline."""
    earliest = F.min(struct("seen_ts", "seq"))
    return materialize(
        word_sets.groupBy("words").agg(
            earliest["seq"].alias("id"),
            earliest["seen_ts"].alias("at"),
            F.min("seq").alias("lowest_seq"),
            count("*").alias("rows"),
        )
    )


def _build_similarity_search(variants: DataFrame) -> SimilaritySearch:
    items = variants.select("id", "at", split("words", " ").alias("words"))
    return SimilaritySearch(items, NEAR_DUPLICATE_SIMILARITY, NEAR_DUPLICATE_WINDOW)
