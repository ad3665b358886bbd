"""Quality metrics for model-generated labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from sector_signals.clock import Clock
from sector_signals.functions.literals import build_sector_spine
from sector_signals.functions.text import null_to_empty
from sector_signals.operators.labels import CALL_ORDER, label_class
from sector_signals.operators.momentum import is_base, is_recent, with_momentum
from sector_signals.operators.rules import first_matching_rule
from sector_signals.settings import EventRule
from sector_signals.vocabulary import DEFAULT_EVENT_TYPE


def filter_model_labelled(labelled: DataFrame) -> DataFrame:
    """Keep rows labelled by the model, dropping those that were defaulted because the answer was missing."""
    return labelled.filter(~col("defaulted"))


def label_failure_audit(
    labelled: DataFrame, sector_ids: Sequence[str], clock: Clock
) -> DataFrame:
    """Compare each sector's published momentum with a ``strict_`` variant that excludes defaulted labels."""
    was_sent = col("batch_id").isNotNull()
    is_defaulted = col("defaulted")
    is_relevant = col("relevante")
    counts = labelled.groupBy("sector_id").agg(
        count("*").alias("articles"),
        count_if(~was_sent).alias("unsent"),
        count_if(was_sent & is_defaulted).alias("failed"),
        count_if(is_relevant & is_recent(clock)).alias("count30"),
        count_if(is_relevant & is_base(clock)).alias("prior90"),
        count_if(is_relevant & ~is_defaulted & is_recent(clock)).alias(
            "strict_count30"
        ),
        count_if(is_relevant & ~is_defaulted & is_base(clock)).alias("strict_prior90"),
    )
    sector_counts = (
        build_sector_spine(labelled.sparkSession, sector_ids)
        .join(counts, "sector_id", "left")
        .fillna(0)
    )
    metric_columns = [
        prefix + name
        for prefix in ("", "strict_")
        for name in ("count30", "momentum", "trend")
    ]
    return with_momentum(with_momentum(sector_counts), "strict_").select(
        "sector_id", "articles", "unsent", "failed", *metric_columns
    )


def label_stability(model_labels: DataFrame) -> DataFrame:
    """Return the majority label, its vote share and the latest label for each headline labelled more than once."""
    return (
        model_labels.filter(col("title").isNotNull())
        .groupBy("sector_id", "title", label_class().alias("vote"))
        .agg(count("*").alias("n"), F.max(struct(*CALL_ORDER)).alias("last_cast"))
        .groupBy("sector_id", "title")
        .agg(
            F.sum("n").alias("votes"),
            count("*").cast("int").alias("answers"),
            F.min(struct(-col("n"), "vote"))["vote"].alias("majority"),
            (F.max("n") / F.sum("n")).alias("agreement"),
            max_by("vote", "last_cast").alias("latest"),
        )
        .filter(col("votes") > 1)
    )


def rule_model_agreement(
    model_labels: DataFrame, rules: Sequence[EventRule]
) -> DataFrame:
    """Compute the distribution of model labels by first matching rule. The term is '' when no rule matches."""
    rule = col("rule")
    rule_class = when(rule.isNull(), DEFAULT_EVENT_TYPE).otherwise(
        label_class(rule["relevante"], rule["tipo"])
    )
    return (
        model_labels.select(
            first_matching_rule("title", rules).alias("rule"),
            label_class().alias("model_class"),
        )
        .groupBy(
            null_to_empty(rule["term"]).alias("term"),
            rule_class.alias("rule_class"),
            "model_class",
        )
        .agg(count("*").alias("n"))
        .withColumn("share", col("n") / F.sum("n").over(Window.partitionBy("term")))
    )
