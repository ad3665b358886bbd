"""Headline classifiers, each trained on titles before a cutoff date and evaluated only on the remaining titles."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    concat_ws,
    explode,
    size,
    sort_array,
    zip_with,
)

from sector_signals.functions.dates import to_utc_date
from sector_signals.functions.text import null_to_empty, tokenize_words
from sector_signals.learning.classifier import Classifier, train_and_reload
from sector_signals.learning.quality import (
    report_classification_metrics,
    report_roc_auc,
)
from sector_signals.operators.label_quality import filter_model_labelled
from sector_signals.operators.labels import CALL_ORDER, filter_relevant
from sector_signals.scaling.ordering import first_per_key
from sector_signals.sources.scratch import materialize
from sector_signals.sources.stored_table import overwrite_table
from sector_signals.vocabulary import DEFAULT_EVENT_TYPE


def split_train_holdout(
    labels: DataFrame, target: Column, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split distinct titles into train and holdout sets by first call date, with that call's ``target`` as ``actual``."""
    valid_labels = filter_model_labelled(labels).filter(col("title").isNotNull())
    targets = valid_labels.select("title", *CALL_ORDER, target.alias("actual"))
    examples = materialize(first_per_key(targets, ["title"], CALL_ORDER))
    is_train = to_utc_date("called_at") < holdout_start
    return examples.filter(is_train).select("title", "actual"), examples.filter(
        ~is_train
    ).select("title", "actual")


def fit_predict_relevance(
    labels: DataFrame, holdout_start: date, folder: str
) -> DataFrame:
    """Train a relevance classifier and return holdout titles with their business news probability as ``score``."""
    train_df, holdout_df = split_train_holdout(labels, col("relevante"), holdout_start)
    classifier = train_and_reload(
        _labelled(train_df, col("actual").cast("string")), folder, fallback="true"
    )
    score = classifier.chance_of("true")
    scored = score_titles(holdout_df, classifier)
    columns = (
        "title",
        "actual",
        score.alias("score"),
        (score >= 0.5).alias("predicted"),
    )
    predictions = overwrite_table(
        scored.select(*columns), f"{folder}/predictions"
    ).read()
    report_roc_auc(predictions, "score", folder)
    return predictions


def fit_predict_event_types(
    labels: DataFrame, holdout_start: date, folder: str
) -> DataFrame:
    """Train an event type classifier and return the relevant holdout titles with their ``predicted`` type."""
    train_df, holdout_df = split_train_holdout(
        filter_relevant(labels), col("tipo"), holdout_start
    )
    classifier = train_and_reload(
        _labelled(train_df, col("actual")), folder, fallback=DEFAULT_EVENT_TYPE
    )
    scored = score_titles(holdout_df, classifier)
    predictions = overwrite_table(
        scored.select("title", "actual", "predicted", "confidence"),
        f"{folder}/predictions",
    ).read()
    report_classification_metrics(predictions, folder)
    return predictions


def fit_predict_sectors(
    articles: DataFrame, holdout_start: date, folder: str
) -> DataFrame:
    """Train a sector classifier and return the holdout titles with one ``predicted`` sector each.

    ``actual`` lists all sectors whose search returned the title.
    """
    examples = materialize(
        articles.groupBy("title").agg(
            sort_array(collect_set("sector_id")).alias("actual"),
            (F.min("date") < holdout_start).alias("early"),
        )
    )
    classifier = train_and_reload(
        _labelled(examples.filter("early"), explode("actual")), folder, fallback=None
    )
    scored = score_titles(examples.filter(~col("early")), classifier)
    return scored.select("title", "actual", "predicted", "confidence")


def score_titles(headlines: DataFrame, classifier: Classifier) -> DataFrame:
    """Score the ``title`` column of a batch or streaming DataFrame with a headline model from ``Classifier.load``."""
    return classifier.score(_with_tokens(headlines)).drop("tokens")


def _with_tokens(titles: DataFrame) -> DataFrame:
    """Add each title's unigrams and bigrams as ``tokens``."""
    next_tokens = F.slice("tokens", 2, size("tokens"))
    bigrams = zip_with(
        "tokens", next_tokens, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    return titles.withColumn(
        "tokens", tokenize_words(null_to_empty("title"))
    ).withColumn("tokens", array_union("tokens", bigrams))


def _labelled(titles: DataFrame, label: Column) -> DataFrame:
    return _with_tokens(titles).withColumn("label", label)
