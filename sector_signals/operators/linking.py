"""Link model-extracted company names to registry keys, using fuzzy matching to tolerate typos."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    sequence,
    substring,
    when,
    xxhash64,
)

from sector_signals.functions.text import tokenize_words
from sector_signals.scaling.joins import Lookup
from sector_signals.sources.scratch import materialize

# Minimum length for fuzzy matching. Shorter names are too often one edit away from an unrelated company.
SHORTEST_CORRECTED_NAME = 6


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase a company name and strip accents, punctuation and any trailing legal suffix."""

    # Spark has no built-in Unicode normalisation, so use Arrow's vectorised implementation.
    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = regexp_replace(normalize_nfd(lower(name)), r"\p{M}+", "")
    return regexp_replace(
        array_join(tokenize_words(unaccented), " "), r" (?:s a|ltda)\z", ""
    )


def link_company_names(labels: DataFrame, company_names: DataFrame) -> DataFrame:
    """Match each normalised name in ``empresas`` to registry companies exactly, falling back to edit distance 1."""
    mention_counts = (
        labels.select(explode("empresas").alias("name"))
        .groupBy("name")
        .agg(count("*").alias("mentions"))
    )
    normalized = materialize(
        mention_counts.unionByName(company_names, allowMissingColumns=True).withColumn(
            "name", normalize_company_name("name")
        )
    ).filter(col("name") != "")
    registry_entries = normalized.filter(col("cnpj_basico").isNotNull()).select(
        col("name").alias("listed"), "cnpj_basico"
    )
    names = materialize(
        normalized.groupBy("name").agg(
            F.sum("mentions").alias("mentions"),
            (count("cnpj_basico") > 0).alias("is_listed"),
        )
    )
    mentioned_names = names.filter(col("mentions").isNotNull())

    exact_matches = mentioned_names.filter("is_listed").select(
        "name", col("name").alias("listed")
    )
    unmatched = mentioned_names.filter(
        ~col("is_listed") & (F.length("name") >= SHORTEST_CORRECTED_NAME)
    )
    fuzzy_matches = _join_one_edit_apart(
        unmatched.select("name"),
        names.filter("is_listed").select(col("name").alias("listed")),
    )
    candidates = (
        Lookup(exact_matches.union(fuzzy_matches))
        .join(registry_entries, ["listed"], stored=True)
        .groupBy("name")
        .agg(
            count_distinct("cnpj_basico").alias("candidates"),
            F.min("cnpj_basico").alias("cnpj_basico"),
        )
    )
    return mentioned_names.join(candidates, "name", "left").select(
        "name",
        "mentions",
        when(col("is_listed"), 0).when(col("candidates") > 0, 1).alias("distance"),
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("cnpj_basico")).alias("cnpj_basico"),
    )


def _join_one_edit_apart(names: DataFrame, registry_names: DataFrame) -> DataFrame:
    """Find all pairs at edit distance 1 with an equi-join on the prefix and suffix around the edit.

    Strings that share a blocking key differ only at that position, so each key has at most one match per
    character of the alphabet.
    """

    def explode_blocking_keys(df: DataFrame, column: str) -> DataFrame:
        position = col("place")
        skipped = col("skipped")
        length = F.length(column)
        key = xxhash64(
            substring(column, 1, position),
            substring(column, position + skipped + 1, length),
        )
        return (
            df.withColumn("skipped", explode(array(lit(0), lit(1))))
            .withColumn("place", explode(sequence(lit(0), length - skipped)))
            .select(column, key.alias("key"))
        )

    # Force a sort-merge join: Spark's size estimate uses the compressed names, not the exploded keys, so it would broadcast.
    candidate_pairs = explode_blocking_keys(names, "name").join(
        explode_blocking_keys(registry_names, "listed").hint("merge"), "key"
    )
    return (
        candidate_pairs.filter(levenshtein("name", "listed", 1) == 1)
        .select("name", "listed")
        .distinct()
    )
