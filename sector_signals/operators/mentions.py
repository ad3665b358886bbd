"""Match registered companies in headlines against an arbitrarily large dictionary of names used in the press."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    exists,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from sector_signals.functions.text import tokenize_words
from sector_signals.scaling.joins import Lookup

# Maximum number of rows in the broadcast Bloom filter of first words, regardless of dictionary size.
BLOOM_FILTER_SLOTS = 1 << 21


def find_company_names(headlines: DataFrame, company_names: DataFrame) -> DataFrame:
    """Return one row per distinct headline that mentions a company, replacing ``title`` with ``names``.

    ``names`` is an array of structs of ``name`` and ``cnpj_basico``, which is null if several companies share
    the name. Names match on consecutive tokens; matches contained in a longer match are dropped.
    """
    name_lookup = Lookup(
        _listings(company_names)
        .groupBy("name")
        .agg(
            when(
                F.min("cnpj_basico") == F.max("cnpj_basico"), F.min("cnpj_basico")
            ).alias("cnpj_basico")
        )
    )
    passthrough_cols = [column for column in headlines.columns if column != "title"]
    occurrences = name_lookup.join(
        _extract_candidate_phrases(headlines, name_lookup.table, passthrough_cols),
        ["name"],
    )
    occurrence = struct("start", "end", struct("name", "cnpj_basico").alias("entry"))
    matches = occurrences.groupBy(*passthrough_cols).agg(
        collect_set(occurrence).alias("found")
    )
    if name_lookup.is_empty:
        # Short-circuit: Spark would only detect the empty result after shuffling the other side of a downstream join.
        matches = matches.filter(lit(False))
    outermost = F.filter(
        "found", lambda inner: ~exists("found", lambda outer: _encloses(outer, inner))
    )
    return matches.select(
        *passthrough_cols, array_distinct(outermost["entry"]).alias("names")
    )


def unambiguous_mentions(headlines: DataFrame, company_names: DataFrame) -> DataFrame:
    """Return one row per distinct headline and unambiguously matched ``cnpj_basico``."""
    matches = find_company_names(headlines, company_names)
    company_ids = array_distinct(array_compact("names.cnpj_basico"))
    return matches.withColumn("cnpj_basico", explode(company_ids)).drop("names")


def all_mentions(headlines: DataFrame, company_names: DataFrame) -> DataFrame:
    """Return one row per distinct headline, matched name and company. ``ambiguous`` flags shared names."""
    matches = find_company_names(headlines, company_names).select("*", inline("names"))
    mentions = matches.withColumn("ambiguous", col("cnpj_basico").isNull()).drop(
        "names", "cnpj_basico"
    )
    return Lookup(_listings(company_names).distinct()).join(mentions, ["name"])


def _listings(company_names: DataFrame) -> DataFrame:
    normalized = company_names.select(
        "cnpj_basico", array_join(tokenize_words("name"), " ").alias("name")
    )
    return normalized.filter(col("name") != "")


def _extract_candidate_phrases(
    headlines: DataFrame, dictionary: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Extract the n-grams that could match a name, based on their first word and length.

    First words are stored in a fixed-size Bloom filter, which eliminates most title tokens. It has no
    false negatives, and the subsequent join drops the false positives.
    """
    first_word = substring_index("name", " ", 1)
    word_count = size(split("name", " "))
    bloom_filter = dictionary.groupBy(_bloom_slot(first_word).alias("slot")).agg(
        bit_or(_bloom_bit_mask(first_word)).alias("bits"),
        F.min(word_count).alias("shortest"),
        F.max(word_count).alias("longest"),
    )
    remaining_words = size("words") - col("start")
    return (
        headlines.select(*passthrough_cols, tokenize_words("title").alias("words"))
        # An inner explode would make Spark tokenize every title a second time to filter out empty arrays.
        .select("*", posexplode_outer("words").alias("start", "word"))
        .join(broadcast(bloom_filter), _bloom_slot(col("word")) == col("slot"))
        .filter(
            (col("bits").bitwiseAND(_bloom_bit_mask(col("word"))) != 0)
            & (col("shortest") <= remaining_words)
        )
        .withColumn(
            "length", explode(sequence("shortest", least("longest", remaining_words)))
        )
        .select(
            *passthrough_cols,
            "start",
            (col("start") + col("length")).alias("end"),
            array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
                "name"
            ),
        )
    )


def _bloom_slot(word: Column) -> Column:
    return pmod(xxhash64(word), lit(BLOOM_FILTER_SLOTS))


def _bloom_bit_mask(word: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(word), lit(64))
    )


def _encloses(outer: Column, inner: Column) -> Column:
    is_longer = outer["end"] - outer["start"] > inner["end"] - inner["start"]
    return (
        is_longer & (outer["start"] <= inner["start"]) & (outer["end"] >= inner["end"])
    )
