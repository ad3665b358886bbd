"""Predict an establishment's sector from its trade name, to find businesses registered under generic codes.

The model is naive Bayes, so training only requires counts. Companies are split into folds, and a single aggregation
computes the out-of-fold counts for every fold, so a company's own labels never leak into its predictions.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    get,
    lit,
    ln,
    pmod,
    sequence,
    transform,
    when,
)

from sector_signals.functions.literals import string_array_literal
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.functions.text import tokenize_words
from sector_signals.operators import registry
from sector_signals.scaling.joins import Lookup
from sector_signals.sources.scratch import materialize

NO_SECTOR = "none"
NUM_FOLDS = 5
# Additive smoothing pseudo-count that limits the influence of rare words.
SMOOTHING = 2.0
# Sectors share a uniform prior regardless of size. NO_SECTOR has higher odds, so uninformative names default to it.
NO_SECTOR_ODDS = 2.0


def classify_trade_names(
    establishments_df: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Return the ``coded_sector`` and ``predicted`` sector of each named establishment in a normalised snapshot."""
    classes = [NO_SECTOR, *prefixes.sector_ids]
    names_df = materialize(
        registry.dedup_establishments(
            establishments_df.filter(col("nome_fantasia").rlike(r"\p{L}")),
            "cnpj_basico",
            coalesce(
                get(prefixes.sectors(prefixes.stem("activity")), 0), lit(NO_SECTOR)
            ).alias("coded_sector"),
            pmod(F.hash("cnpj_basico"), lit(NUM_FOLDS)).alias("fold"),
            # Append an empty sentinel token to every name, so its counts give the class sizes.
            array_append(array_distinct(tokenize_words("nome_fantasia")), "").alias(
                "words"
            ),
        )
    )
    words_df = names_df.withColumn("word", explode("words")).drop("words")
    class_scores = [F.sum(col("evidence")[index]) for index in range(len(classes))]
    default_scores = array(lit(0.0))
    scores_df = (
        Lookup(_compute_out_of_fold_log_odds(names_df, classes))
        .join(words_df, ["fold", "word"], "left", stored=True)
        .groupBy("establishment_id", "coded_sector")
        .agg(
            when(count("evidence") > 0, array(*class_scores))
            .otherwise(default_scores)
            .alias("scores")
        )
        .withColumn("best", array_max("scores"))
    )
    predicted = element_at(
        string_array_literal(classes), array_position("scores", col("best")).cast("int")
    )
    softmax_denominator = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - col("best"))
    )
    return scores_df.select(
        "establishment_id",
        "coded_sector",
        predicted.alias("predicted"),
        (1 / softmax_denominator).alias("confidence"),
        ((col("coded_sector") == NO_SECTOR) & (predicted != NO_SECTOR)).alias("hidden"),
    )


def _compute_out_of_fold_log_odds(names_df: DataFrame, classes: list[str]) -> DataFrame:
    """Compute class log odds per fold and word from the other folds. A name repeated across a chain counts once."""
    class_counts = array(*[count_if(col("coded_sector") == label) for label in classes])
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    counts_df = materialize(
        names_df.drop("establishment_id")
        .distinct()
        .withColumn("word", explode("words"))
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "word")
        .agg(class_counts.alias("counts"), count("*").alias("total"))
    )
    class_sizes_df = (
        counts_df.filter(col("word") == "")
        .select("fold", "counts", "total")
        .toDF("fold", "sizes", "all")
    )

    def compute_log_odds(class_size: Column, index: Column) -> Column:
        expected = class_size / col("all") * col("total")
        log_prior = (
            when(index == 0, log(NO_SECTOR_ODDS))
            .when(class_size == 0, float("-inf"))
            .otherwise(0.0)
        )
        log_likelihood_ratio = ln(
            (get("counts", index) + SMOOTHING) / (expected + SMOOTHING)
        )
        return when(col("word") == "", log_prior).otherwise(log_likelihood_ratio)

    # The class sizes are safe to broadcast: there is only one row per fold.
    joined_df = counts_df.join(broadcast(class_sizes_df), "fold")
    return joined_df.select(
        "fold", "word", transform("sizes", compute_log_odds).alias("evidence")
    )
