"""Metrics for tuning a sector's search query: noisy outlets, noisy terms and suggested new terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    length,
    ln,
    size,
    try_divide,
)

from sector_signals.functions.literals import typed_literal, single_row_df
from sector_signals.functions.text import normalize_domain, tokenize_words
from sector_signals.operators.matching import with_matched_terms
from sector_signals.scaling.ordering import top_n_per_key
from sector_signals.settings import Sector
from sector_signals.sources.scratch import materialize

MAX_SUGGESTIONS = 20
MIN_SUGGESTION_LENGTH = 4
MIN_ARTICLES = 3


def source_scorecard(hits: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute each outlet's hit count, share retained after deduplication and share the model labelled irrelevant."""
    hit_counts = hits.groupBy(normalize_domain("domain").alias("outlet")).agg(
        count("*").alias("hits")
    )
    article_counts = labelled.groupBy(normalize_domain("source").alias("outlet")).agg(
        count("*").alias("articles"),
        count_if(~col("defaulted")).alias("judged"),
        count_if(~col("relevante")).alias("irrelevant"),
    )
    shares = {
        "kept_share": col("articles") / col("hits"),
        "noise_share": try_divide("irrelevant", "judged"),
    }
    return (
        hit_counts.join(article_counts, "outlet", "left").fillna(0).withColumns(shares)
    )


def term_noise(labelled: DataFrame, sectors: Sequence[Sector]) -> DataFrame:
    """Count each search term's articles: total, irrelevant, and relevant but matched by no other term."""
    term_counts = (
        with_matched_terms(labelled, sectors)
        .withColumn("term", explode_outer("matched_terms"))
        .groupBy("sector_id", "term")
        .agg(
            count("*").alias("articles"),
            count_if(~col("relevante")).alias("irrelevant"),
            count_if(col("relevante") & (size("matched_terms") == 1)).alias(
                "sole_relevant"
            ),
        )
    )
    all_term_counts = (
        _configured_terms(labelled, sectors)
        .join(term_counts, ["sector_id", "term"], "left")
        .fillna(0)
    )
    return all_term_counts.withColumn(
        "noise_share", try_divide("irrelevant", "articles")
    )


def term_suggestions(
    relevant: DataFrame, sectors: Sequence[Sector], limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return the most over-represented words in each sector's headlines, excluding those in its search terms."""
    # Append an empty-string sentinel to every title, so its counts give the article totals.
    token = explode(array_append(array_distinct(tokenize_words("title")), ""))
    word_counts = materialize(
        relevant.select("sector_id", token.alias("word"))
        .groupBy("sector_id", "word")
        .agg(count("*").alias("articles"))
        .withColumn("anywhere", F.sum("articles").over(Window.partitionBy("word")))
    )
    totals = word_counts.filter(
        (col("word") == "") & col("sector_id").isin([s.sector_id for s in sectors])
    ).select(
        "sector_id",
        col("articles").alias("sector_size"),
        col("anywhere").alias("all_size"),
    )
    configured_words = _configured_terms(relevant, sectors).select(
        "sector_id", explode(tokenize_words("term")).alias("word")
    )
    lift = (col("articles") / col("sector_size")) / (col("anywhere") / col("all_size"))
    candidates = (
        word_counts.filter(
            (length("word") >= MIN_SUGGESTION_LENGTH)
            & (col("articles") >= MIN_ARTICLES)
        )
        .join(broadcast(configured_words), ["sector_id", "word"], "left_anti")
        .join(broadcast(totals), "sector_id")
        .withColumns({"lift": lift, "score": col("articles") * ln(lift)})
        .filter(col("lift") > 1)
    )
    suggestions = top_n_per_key(
        candidates, ["sector_id"], [desc("score"), "word"], limit
    )
    return suggestions.select("sector_id", "rank", "word", "articles", "lift", "score")


def _configured_terms(df: DataFrame, sectors: Sequence[Sector]) -> DataFrame:
    terms = [
        {"sector_id": sector.sector_id, "term": term}
        for sector in sectors
        for term in sector.terms
    ]
    return single_row_df(df.sparkSession).select(
        inline(typed_literal(terms, "array<struct<sector_id:string,term:string>>"))
    )
