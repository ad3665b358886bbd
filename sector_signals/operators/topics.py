"""Topic extraction: identify a sector's sub-segments from headline phrases that distinguish it from other sectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.text import normalize_names
from sector_signals.operators.momentum import window_sums, with_momentum
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import with_row_number
from sector_signals.sources.scratch import materialize
from sector_signals.vocabulary import DEAL_TYPES

# A distinctive word must be this many times as frequent in the sector as in all other sectors combined.
MIN_DISTINCTIVE_RATIO = 3.0
# Terms that span fewer companies or days indicate a single story rather than a segment.
MIN_COMPANIES = 3
MIN_DAYS = 10
# Non-distinctive words that are allowed inside a phrase, as in "plano de saúde".
CONNECTORS = ("de",)

_WORD_PATTERN = r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"
_OUTLET_SUFFIX_PATTERN = r" [-|] \S+\z"
_PHRASE_PATTERN = r"(?<![^ ])[^ |+]++(?: (?:\+[^ ]++ )?[^ |+]++)*+"


def rank_thesis_topics(relevant_articles: DataFrame, clock: Clock) -> DataFrame:
    """Extract each sector's ``topic`` phrases and rank them by the number of distinct companies mentioned with them.

    The output also includes article and deal counts, momentum and the latest headline for each topic.
    Every company mentioned in an article is counted. Company name tokens are excluded from topics.
    """
    headlines = materialize(_mask_company_names(relevant_articles))
    article_keys = ["sector_id", "fingerprint"]
    article_words = headlines.withColumn(
        "word", explode(array_union(array_compact("words"), "name_words"))
    ).select(
        *article_keys,
        "names",
        "date",
        "word",
        array_contains("name_words", col("word")).alias("in_name"),
    )
    distinctive_words = Lookup(_find_distinctive_words(article_words, headlines)).join(
        article_words, ["sector_id", "word"], "left_semi", stored=True
    )

    topics = (
        headlines.join(
            distinctive_words.groupBy(*article_keys).agg(
                collect_list("word").alias("typical")
            ),
            article_keys,
        )
        .withColumn("phrase", explode(_extract_phrases()))
        .transform(_explode_companies)
        .groupBy("sector_id", translate("phrase", "+", "").alias("topic"))
        .agg(
            count_distinct("company").alias("companies"),
            count_if("counted").alias("articles"),
            count_if(col("counted") & col("tipo").isin(*DEAL_TYPES)).alias("deals"),
            *window_sums(clock, col("counted").cast("int")),
            F.max(struct("date", "title"))["title"].alias("latest_headline"),
        )
        .filter((col("companies") >= MIN_COMPANIES) & col("topic").rlike(r"\p{L}"))
    )
    sort_order = [desc("companies"), desc("articles"), "topic"]
    ranked = with_row_number(
        _drop_redundant_topics(materialize(topics)), ["sector_id"], sort_order, "rank"
    )
    metric_columns = ("companies", "articles", "deals", "count30", "momentum", "trend")
    return with_momentum(ranked).select(
        "sector_id", "rank", "topic", *metric_columns, "latest_headline"
    )


def _mask_company_names(articles: DataFrame) -> DataFrame:
    """Add normalised company ``names`` and tokenize each title into ``words``, with company name tokens set to null."""
    title_words = _tokenize(regexp_replace("title", _OUTLET_SUFFIX_PATTERN, ""))
    masked_words = transform(
        title_words, lambda word: when(~array_contains("name_words", word), word)
    )
    return (
        articles.withColumn("name_words", _tokenize(array_join("empresas", " ")))
        .withColumns({"names": normalize_names("empresas"), "words": masked_words})
        .select(
            "sector_id",
            "fingerprint",
            "date",
            "tipo",
            "title",
            "names",
            "name_words",
            "words",
        )
    )


def _explode_companies(rows: DataFrame) -> DataFrame:
    """Explode ``names`` into ``company`` rows. ``counted`` flags one per input row to prevent double counting."""
    exploded = rows.select("*", posexplode_outer("names").alias("place", "company"))
    return exploded.withColumn("counted", coalesce("place", lit(0)) == 0)


def _extract_phrases() -> Column:
    """Extract runs of distinctive (``typical``) words after prefixing connectors with '+' and masking others as '|'."""

    def encode_word(word: Column) -> Column:
        marker = when(word.isin(*CONNECTORS), concat(lit("+"), word)).otherwise("|")
        return when(array_contains("typical", word), word).otherwise(marker)

    return array_distinct(
        regexp_extract_all(
            array_join(transform("words", encode_word), " "), lit(_PHRASE_PATTERN), 0
        )
    )


def _drop_redundant_topics(topics: DataFrame) -> DataFrame:
    """Drop topics that are a single word or an accent variant of another topic with over twice as many articles."""
    unaccented = translate("topic", "áàâãçéêíóôõúü", "aaaaceeiooouu")
    match_keys = explode(array_append(split(unaccented, " "), unaccented))
    max_counts = (
        topics.withColumn("plain", match_keys)
        .groupBy("sector_id", "plain")
        .agg(F.max("articles").alias("loudest"))
    )
    joined = topics.withColumn("plain", unaccented).join(
        max_counts, ["sector_id", "plain"]
    )
    return joined.filter(2 * col("articles") >= col("loudest"))


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words, preserving internal hyphens and periods, as in "e-commerce" and "4.0"."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _find_distinctive_words(
    article_words: DataFrame, headlines: DataFrame
) -> DataFrame:
    """Find words overrepresented in a sector that recur across companies and days, mostly outside company names."""
    sector_sizes = Lookup(headlines.groupBy("sector_id").agg(count("*").alias("size")))
    other_sectors_size = sector_sizes.table.select(F.sum("size")).scalar() - col("size")
    word_counts = (
        _explode_companies(article_words)
        .groupBy("sector_id", "word")
        .agg(
            count_if(col("counted") & ~col("in_name")).alias("n"),
            count_if(col("counted") & col("in_name")).alias("in_names"),
            count_distinct("company").alias("companies"),
            datediff(F.max("date"), F.min("date")).alias("days"),
        )
        .withColumn("elsewhere", F.sum("n").over(Window.partitionBy("word")) - col("n"))
        .filter(col("n") > col("in_names"))
    )
    # Add two standard deviations to the ratio threshold so that rare words do not qualify by chance.
    expected_count = (
        MIN_DISTINCTIVE_RATIO
        * col("size")
        * col("elsewhere")
        / greatest(other_sectors_size, lit(1))
    )
    min_count = expected_count + 2 * sqrt(expected_count)
    is_distinctive = (
        (col("n") >= min_count)
        & (col("companies") >= MIN_COMPANIES)
        & (col("days") >= MIN_DAYS)
    )
    return (
        sector_sizes.join(word_counts, ["sector_id"])
        .filter(is_distinctive)
        .select("sector_id", "word")
    )
