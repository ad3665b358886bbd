"""Predict the risk that an active establishment closes in the coming months, using normalised registry tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    datediff,
    lit,
    substring,
    when,
)

from sector_signals.learning.classifier import train_and_reload
from sector_signals.learning.quality import report_roc_auc
from sector_signals.operators import registry
from sector_signals.scaling.joins import Lookup
from sector_signals.sources.stored_table import overwrite_table
from sector_signals.vocabulary import STATUS_CLOSED

RISK_HORIZON = timedelta(days=90)
# Closures are rare, so this model needs stronger regularisation than the headline models.
REGULARIZATION_PENALTY = 20.0


def fit_predict_closure_risk(
    establishments: DataFrame, companies: DataFrame, as_of_date: date, folder: str
) -> DataFrame:
    """Predict ``risk`` for establishments active at the cutoff, the latest snapshot on or before ``as_of_date``.

    The model is trained on a snapshot from about three months earlier, labelled by closure status at the cutoff.
    Only ``actual``, which flags closures in the latest snapshot overall, uses data from after the cutoff.
    """
    snapshot_dates = registry.snapshot_dates(establishments)
    cutoff_date = max(
        (day for day in snapshot_dates if day <= as_of_date), default=None
    )
    earlier_dates = [day for day in snapshot_dates if cutoff_date and day < cutoff_date]
    train_date = min(
        earlier_dates,
        key=lambda day: abs(cutoff_date - day - RISK_HORIZON),
        default=None,
    )
    companies_at_cutoff = registry.latest_snapshot(
        companies.filter(col("data") <= lit(cutoff_date))
    )
    company_lookup = Lookup(registry.dedup_companies(companies_at_cutoff))

    def build_cohort(feature_date: date | None, outcome_date: date | None) -> DataFrame:
        active = establishments.filter(
            (col("data") == lit(feature_date)) & registry.is_active()
        )
        closed = establishments.filter(
            (col("data") == lit(outcome_date)) & (col("status") == STATUS_CLOSED)
        )
        cohort = registry.dedup_establishments(
            active, "cnpj_basico", "data", "activity", "opened", "status_since"
        )
        outcomes = cohort.join(
            registry.dedup_establishments(closed, lit(True).alias("actual")),
            "establishment_id",
            "left",
        )
        return _with_feature_tokens(
            company_lookup.join(outcomes.fillna(False), ["cnpj_basico"], "left")
        )

    train_df = build_cohort(train_date, cutoff_date).withColumn(
        "label", col("actual").cast("string")
    )
    classifier = train_and_reload(
        train_df, folder, fallback="false", penalty=REGULARIZATION_PENALTY
    )
    scored = classifier.score(
        build_cohort(cutoff_date, max(snapshot_dates, default=None))
    )
    columns = (
        "establishment_id",
        "cnpj_basico",
        "actual",
        classifier.chance_of("true").alias("risk"),
    )
    predictions = overwrite_table(
        scored.select(*columns), f"{folder}/predictions"
    ).read()
    report_roc_auc(predictions, "risk", folder)
    return predictions


def _with_feature_tokens(df: DataFrame) -> DataFrame:
    """Add feature ``tokens``. Numeric features emit one token per threshold reached, so nearby values share tokens."""
    age_years = datediff("data", "opened") / 365
    features = [
        concat_ws(" ", lit("size"), "size"),
        concat_ws(" ", lit("division"), substring("activity", 1, 2)),
        when(col("status_since") > col("opened"), "reactivated"),
        when(age_years.isNull(), "age unknown"),
        *[
            when(age_years >= min_age, f"age from {min_age}")
            for min_age in (1, 2, 4, 8, 16)
        ],
        when(col("capital").isNull(), "capital unknown"),
        *[
            when(col("capital") >= 10**exponent, f"capital from 1e{exponent}")
            for exponent in range(4, 8)
        ],
    ]
    return df.withColumn("tokens", array_compact(array(*features)))
