"""Transform raw headlines into clean, dated, deduplicated articles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    lpad,
    md5,
    regexp_like,
    regexp_substr,
    substring,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.dates import parse_timestamp, to_utc_date
from sector_signals.functions.text import (
    null_to_empty,
    strip,
    strip_start,
    title_dedup_key,
)
from sector_signals.operators.matching import match_sectors
from sector_signals.operators.pages import HIT_ORDER
from sector_signals.operators.repair import with_repairs
from sector_signals.scaling.ordering import first_per_key
from sector_signals.settings import Sector

ARTICLE_KEY = ("sector_id", "fingerprint")
ARTICLE_FIELDS = ("date", "date_imputed", "title", "source", "url")
FEED_ORDER = ("seen_ts", "seq")
# Partition value for rows with malformed or implausible timestamps.
MALFORMED_TIMESTAMP_BUCKET = "other"


def in_horizon(clock: Clock) -> Column:
    """Check whether ``seen_ts`` is between the horizon start (inclusive) and the run time (exclusive)."""
    return (col("seen_ts") >= lit(clock.horizon_start)) & (
        col("seen_ts") < lit(clock.now)
    )


def filter_to_horizon(headlines: DataFrame, clock: Clock) -> DataFrame:
    """Keep the headlines that satisfy ``in_horizon``."""
    return headlines.filter(in_horizon(clock))


def clean_articles(headlines: DataFrame) -> DataFrame:
    """Trim titles, drop rows without a title or timestamp, and replace a null source or URL with ''."""
    return (
        headlines.filter((strip_start("title") != "") & (col("seendate") != ""))
        .withColumns(
            {
                "title": strip("title"),
                "domain": null_to_empty("domain"),
                "url": null_to_empty("url"),
            }
        )
        .withColumnRenamed("domain", "source")
    )


def assign_article_dates(articles: DataFrame, clock: Clock) -> DataFrame:
    """Derive ``date`` from the timestamp. If it is invalid, use the run date and set ``date_imputed``."""
    columns = {
        "date": coalesce(to_utc_date("_stamp"), lit(clock.today)),
        "date_imputed": col("_stamp").isNull(),
    }
    return (
        articles.withColumn("_stamp", parse_timestamp("seendate"))
        .withColumns(columns)
        .drop("_stamp")
    )


def fingerprint_articles(
    articles: DataFrame, clock: Clock, title_col: str = "title"
) -> DataFrame:
    """Add a ``fingerprint`` shared by duplicate headlines whose timestamps fall in the same two-day bucket.

    Each month's buckets are {1}, {2, 3}, ... {30, 31}. Duplicates also share ``stamp_month`` and ``stamp_days``,
    so either can be the partition column of a table that later duplicates are merged into.
    """
    columns = {
        "fingerprint": md5(
            concat(title_dedup_key(title_col), lit("|"), _two_day_bucket("_day"))
        ),
        "stamp_month": substring(timestamp_bucket_name("_day"), 1, 6),
        "stamp_days": timestamp_bucket_name("_day"),
    }
    date_digits = coalesce(timestamp_date_digits(), lit(f"{clock.today:%Y%m%d}"))
    return articles.withColumn("_day", date_digits).withColumns(columns).drop("_day")


def timestamp_date_digits() -> Column:
    """Return the eight leading digits of ``seendate``, or null if absent. They need not form a valid date."""
    return regexp_substr("seendate", lit(r"\A[0-9]{8}"))


def timestamp_bucket_name(date_digits: Column | str) -> Column:
    """Return the two-day bucket name for a string that starts with eight digits."""
    is_plausible = regexp_like(date_digits, lit(r"\A20[0-9]{2}(?:0[1-9]|1[0-2])"))
    return when(is_plausible, _two_day_bucket(date_digits)).otherwise(
        MALFORMED_TIMESTAMP_BUCKET
    )


def filter_from_date_bucket(headlines: DataFrame, day: date) -> DataFrame:
    """Drop headlines whose timestamps fall in a two-day bucket before the one containing ``day``.

    They can neither create nor replace an article dated on or after ``day``, and can be dropped before title matching.
    """
    bucket_start = f"{day:%Y%m}{day.day // 2 * 2:02d}"
    return headlines.filter(
        (col("seendate") >= bucket_start) | timestamp_date_digits().isNull()
    )


def prepare_articles(headlines: DataFrame, clock: Clock) -> DataFrame:
    """Clean, date and fingerprint headlines. Also supports streaming DataFrames."""
    return fingerprint_articles(
        assign_article_dates(clean_articles(headlines), clock), clock
    )


def dedup_articles(
    articles: DataFrame, order_by: Sequence[str], fields: Sequence[str], *aggs: Column
) -> DataFrame:
    """Keep the first row by ``order_by`` per sector and fingerprint. Only keys and ``fields`` are shuffled."""
    # Put the fingerprint first so the aggregation's sort can resolve comparisons on the key prefix.
    return first_per_key(
        articles.select(*ARTICLE_KEY, *order_by, *fields),
        ARTICLE_KEY[::-1],
        order_by,
        *aggs,
    )


def articles_from_hits(
    hits: DataFrame, clock: Clock, fields: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Build deduplicated articles from the search hits within the horizon. Hits already have a sector."""
    return dedup_articles(
        prepare_articles(filter_to_horizon(hits, clock), clock), HIT_ORDER, fields
    )


def articles_from_repaired_hits(hits: DataFrame, clock: Clock) -> DataFrame:
    """Like ``articles_from_hits``, but also deduplicate titles that lost accented letters against intact ones.

    ``title`` is left unchanged because labels are assigned to it. The repaired title is added as ``repaired``.
    """
    repaired = with_repairs(clean_articles(filter_to_horizon(hits, clock)))
    prepared = fingerprint_articles(
        assign_article_dates(repaired, clock), clock, "repaired"
    )
    return dedup_articles(prepared, HIT_ORDER, (*ARTICLE_FIELDS, "repaired"))


def prepare_feed_articles(
    headlines: DataFrame, sectors: Sequence[Sector], clock: Clock
) -> DataFrame:
    """Prepare the headlines within the horizon, returning one row per matching sector and delivery."""
    return prepare_articles(
        match_sectors(filter_to_horizon(headlines, clock), sectors), clock
    )


def articles_from_feed(
    headlines: DataFrame,
    sectors: Sequence[Sector],
    clock: Clock,
    fields: Sequence[str] = ARTICLE_FIELDS,
) -> DataFrame:
    """Build deduplicated articles within the horizon from the raw headline feed."""
    return dedup_articles(
        prepare_feed_articles(headlines, sectors, clock), FEED_ORDER, fields
    )


def articles_with_copy_counts(
    headlines: DataFrame, sectors: Sequence[Sector], clock: Clock
) -> DataFrame:
    """Like ``articles_from_feed``, with a count of merged ``copies``. Excluding redeliveries adds a second shuffle."""
    copies = (
        prepare_feed_articles(headlines, sectors, clock)
        .select(*ARTICLE_KEY, *FEED_ORDER, *ARTICLE_FIELDS)
        .distinct()
    )
    return dedup_articles(
        copies, FEED_ORDER, ARTICLE_FIELDS, count("*").alias("copies")
    )


def _two_day_bucket(date_digits: Column | str) -> Column:
    bucket_index = floor(substring(date_digits, 7, 2).try_cast("int") / 2)
    return concat(
        substring(date_digits, 1, 6), lpad(bucket_index.cast("string"), 2, "0")
    )
