"""Named entity recognition for company names in headlines, using context and word shape to handle unseen names."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    upper,
    when,
)

from sector_signals.functions.lists import collect_ordered_list
from sector_signals.functions.text import normalize_names, null_to_empty, strip
from sector_signals.learning.classifier import Classifier, train_and_reload
from sector_signals.learning.headlines import split_train_holdout

INSIDE, OUTSIDE = "name", "other"

# A word or a single symbol, including leading whitespace so that concatenating tokens reconstructs the text.
_TOKEN_PATTERN = r"(?U)\s*+(?:[\p{L}\p{N}\p{M}]++|\S)"

# Each feature combines the words or word shapes at the given offsets from the current token.
_FEATURE_TEMPLATES = (
    *[[("words", offset)] for offset in (-1, 0, 1)],
    [("shapes", -1), ("shapes", 0), ("shapes", 1)],
    *[[("shapes", 0), ("words", side)] for side in (-1, 1)],
    *[[("shapes", 0), ("shapes", side), ("words", 2 * side)] for side in (-1, 1)],
    *[[("shapes", 0), ("words", side), ("words", 2 * side)] for side in (-1, 1)],
    *[
        [("shapes", 0), ("shapes", side), ("shapes", 2 * side), ("words", 3 * side)]
        for side in (-1, 1)
    ],
)


def fit_predict_company_names(
    labels_df: DataFrame, holdout_start: date, folder: str
) -> DataFrame:
    """Train the tagger and return the holdout titles with their model-labelled ``actual`` and ``predicted`` names."""
    train_df, holdout_df = split_train_holdout(
        labels_df, normalize_names("empresas"), holdout_start
    )
    names = transform("actual", lambda name: _normalize_tokens(_tokenize(name)))
    features_df = _build_token_features(train_df.withColumn("names", names))
    label = when(exists("names", _name_covers_token), INSIDE).otherwise(OUTSIDE)
    return tag_names(
        holdout_df,
        train_and_reload(
            features_df.withColumn("label", label), folder, fallback=OUTSIDE
        ),
    )


def tag_names(titles_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``predicted`` names to distinct titles by joining consecutive tokens classified as part of a name."""
    keyed_df = titles_df.withColumn("key", unhex(sha2("title", 256)))
    run_id = col("place") - row_number().over(
        Window.partitionBy("key").orderBy("place")
    )
    names_df = (
        classifier.score(
            _build_token_features(keyed_df).select("key", "place", "piece", "tokens")
        )
        .filter(col("predicted") == INSIDE)
        .withColumn("run", run_id)
        .groupBy("key", "run")
        .agg(array_join(collect_ordered_list("place", "piece"), "").alias("name"))
        .groupBy("key")
        .agg(normalize_names(collect_list("name")).alias("predicted"))
    )
    return (
        keyed_df.join(names_df, "key", "left")
        .withColumn("predicted", coalesce("predicted", array()))
        .drop("key")
    )


def _build_token_features(titles_df: DataFrame) -> DataFrame:
    """Return one row per title token, with its position in ``place`` and its features in ``tokens``."""

    def build_feature(index: int, template: list[tuple[str, int]]) -> Column:
        values = [
            null_to_empty(get(column, col("place") + offset))
            for column, offset in template
        ]
        return concat_ws(" ", lit(str(index)), *values)

    return (
        titles_df.withColumn("pieces", _tokenize(col("title")))
        .withColumns(
            {
                "words": _normalize_tokens(col("pieces")),
                "shapes": transform("pieces", _token_shape),
            }
        )
        .select("*", posexplode("pieces").alias("place", "piece"))
        .withColumn(
            "tokens",
            array(
                *[
                    build_feature(i, template)
                    for i, template in enumerate(_FEATURE_TEMPLATES)
                ]
            ),
        )
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _normalize_tokens(pieces: Column) -> Column:
    return transform(pieces, lambda piece: lower(strip(piece)))


def _token_shape(piece: Column) -> Column:
    no_uppercase = piece == lower(piece)
    no_lowercase = piece == upper(piece)
    return (
        when(no_uppercase & no_lowercase, "-")
        .when(no_uppercase, "x")
        .when(no_lowercase, "X")
        .otherwise("Xx")
    )


def _name_covers_token(name: Column) -> Column:
    """Check whether any occurrence of the tokenized name in the title includes the current row's token."""
    last_start = col("place") + 1
    starts = sequence(greatest(last_start - size(name) + 1, lit(1)), last_start)
    return exists(starts, lambda start: F.slice("words", start, size(name)) == name)
