"""Evaluation metrics on holdout data, saved alongside the model they describe."""

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor

from sector_signals.scaling.bounded import collect_bounded
from sector_signals.sources.files import HadoopFiles

QUALITY_FILE = "quality.json"
# Number of bins for scores between 0 and 1. Scores in the same bin count as ties.
NUM_SCORE_BINS = 10_000

log = logging.getLogger(__name__)


def report_roc_auc(df: DataFrame, score_col: str, folder: str) -> dict:
    """Save and return the ROC AUC of ``score_col`` against the boolean ``actual`` column."""
    score_bin = floor(col(score_col) * NUM_SCORE_BINS)
    histogram_df = df.groupBy(score_bin).agg(
        count_if("actual"), count_if(~col("actual"))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(
        collect_bounded(histogram_df, "score steps")
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = _safe_ratio(concordant_pairs, positives * negatives)
    return _store(
        df,
        folder,
        {"rows": positives + negatives, "positives": positives, "area_under_roc": auc},
    )


def report_classification_metrics(df: DataFrame, folder: str) -> dict:
    """Save and return the accuracy of ``predicted`` against ``actual``, with precision and recall per class."""
    confusion = collect_bounded(
        df.groupBy("actual", "predicted").count(), "pairs of classes"
    )
    correct = {actual: n for actual, predicted, n in confusion if actual == predicted}
    per_class = {
        label: {
            "precision": _safe_ratio(
                correct.get(label, 0),
                sum(n for _, predicted, n in confusion if predicted == label),
            ),
            "recall": _safe_ratio(
                correct.get(label, 0),
                sum(n for actual, _, n in confusion if actual == label),
            ),
        }
        for label in sorted({label for row in confusion for label in row[:2]})
    }
    total = sum(n for _, _, n in confusion)
    return _store(
        df,
        folder,
        {
            "rows": total,
            "accuracy": _safe_ratio(sum(correct.values()), total),
            "classes": per_class,
        },
    )


def report_aggregate_metrics(df: DataFrame, folder: str, /, **metrics: Column) -> dict:
    """Save and return the given aggregates over all rows, keyed by metric name."""
    return _store(
        df,
        folder,
        df.agg(*[metric.alias(name) for name, metric in metrics.items()])
        .first()
        .asDict(),
    )


def _safe_ratio(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def _store(df: DataFrame, folder: str, report: dict) -> dict:
    HadoopFiles(df.sparkSession).replace(
        f"{folder}/{QUALITY_FILE}", json.dumps(report, ensure_ascii=False, indent=2)
    )
    log.info("Quality of %s: %s", folder, report)
    return report
