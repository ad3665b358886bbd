"""Tests for ML models on held-out data. Headlines and model replies built here are synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import spark_partition_id

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.learning.classifier import Classifier
from sector_signals.learning.closure_risk import fit_predict_closure_risk
from sector_signals.learning.forecast import forecast_volume
from sector_signals.learning.headlines import score_titles
from sector_signals.plans import inputs, models
from sector_signals.session import temporary_setting
from sector_signals.sources.tables import Tables
from tests.awkward_tables import ARTICLE_PAGES, COMPANIES, ESTABLISHMENTS, LABEL_REPLIES
from tests.builders import (
    make_establishment,
    make_company,
    days_ago,
    make_hit,
    make_label,
    make_page,
    make_reply,
    write_tables,
)
from tests.support import frame, collect_sorted_rows

EARLY_CUTOFF = "2026-06-14T23:59"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a model query on a data directory or named tables and returns a pandas DataFrame."""

    def run_query(query, data_dir: Path | None = None, **tables: list) -> pd.DataFrame:
        return (
            query(spark, str(data_dir or write_tables(tmp_path / "data", **tables)))
            .toArrow()
            .to_pandas()
        )

    return run_query


def area_under_roc(scores: pd.Series, actual: pd.Series) -> float:
    return (scores.rank()[actual].mean() - (actual.sum() + 1) / 2) / (~actual).sum()


def replies(
    labels_by_title: dict[str, dict], called_at: str, first_id: int
) -> list[dict]:
    return [
        make_reply(first_id + n, [title], [label], called_at)
        for n, (title, label) in enumerate(labels_by_title.items())
    ]


def test_relevance_classifier_auc_and_quality_report_on_sample(
    spark, sample_data, tmp_path
):
    predictions = (
        models.relevance_classifier(spark, str(sample_data / "sf0.01"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    auc = area_under_roc(predictions.score, predictions.actual)
    assert auc >= 0.8 and (predictions.predicted == (predictions.score >= 0.5)).all()
    report = json.loads((tmp_path / "models/relevance/quality.json").read_text())
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_event_type_classifier_accuracy_report_and_saved_model_on_sample(
    spark, sample_data, tmp_path
):
    predictions = (
        models.event_type_classifier(spark, str(sample_data / "sf0.01"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    is_correct = predictions.actual == predictions.predicted
    assert is_correct.mean() >= 0.75 and predictions.confidence.between(0, 1).all()
    report = json.loads(
        (tmp_path / "models/event_type/quality.json").read_text("utf-8")
    )
    expected = {
        "precision": is_correct[predictions.predicted == "IPO"].mean(),
        "recall": is_correct[predictions.actual == "IPO"].mean(),
    }
    assert report["classes"]["IPO"] == pytest.approx(expected)

    loaded_model = Classifier.load(spark, f"{tmp_path}/models/event_type")
    unseen_df = frame(
        spark, [(None,), ("Firma Nova pede recuperação judicial",)], "title string"
    )
    (_, null_title_label), (_, bankruptcy_label) = collect_sorted_rows(
        score_titles(unseen_df, loaded_model), "title", "predicted"
    )
    assert null_title_label in loaded_model.labels and bankruptcy_label == "Distress"


def test_labels_after_cutoff_do_not_leak_into_training(run):
    def make_labels(
        company_ids: range, acquisition_type: str, listing_type: str
    ) -> dict:
        type_by_verb = {"compra": acquisition_type, "estreia": listing_type}
        return {
            f"Firma {n} {verb}": make_label(tipo)
            for n in company_ids
            for verb, tipo in type_by_verb.items()
        }

    train_labels = make_labels(range(10), "M&A", "IPO")
    test_labels = make_labels(range(60), "IPO", "M&A")
    reply_log = (
        replies(train_labels, EARLY_CUTOFF, 100)
        + replies(test_labels, "2026-06-15T00:00", 200)
        + LABEL_REPLIES
    )
    predicted = (
        run(models.event_type_classifier, label_replies=reply_log)
        .set_index("title")
        .predicted
    )
    assert set(train_labels).isdisjoint(predicted.index)
    assert set(predicted.filter(regex="compra$")) == {"M&A"} and set(
        predicted.filter(like="estreia")
    ) == {"IPO"}


def test_tagger_precision_and_recall_on_sample(run, sample_data):
    predictions = run(models.company_name_tagger, sample_data / "sf0.01")
    true_positives = sum(
        len(set(actual) & set(predicted))
        for actual, predicted in zip(predictions.actual, predictions.predicted)
    )
    assert (
        true_positives >= 0.6 * predictions.predicted.map(len).sum()
        and true_positives >= 0.6 * predictions.actual.map(len).sum()
    )
    assert all(
        name in title.lower()
        for title, names in zip(predictions.title, predictions.predicted)
        for name in names
    )


def test_tagger_detects_unseen_company_names(run):
    train_labels = {
        f"Lucro da Nome{n} Outro{n} sobe em Vila{n}": make_label(
            empresas=[f"Nome{n} Outro{n}"]
        )
        for n in range(20)
    }
    test_labels = {
        "Lucro da Água  Nova sobe em Santos": make_label(),
        "": make_label(),
        "!!!": make_label(),
    }
    predictions = run(
        models.company_name_tagger,
        label_replies=replies(train_labels, EARLY_CUTOFF, 0)
        + replies(test_labels, "2026-07-01", 50),
    )
    assert sorted(map(list, predictions.predicted)) == [[], [], ["água  nova"]]


def test_sector_classifier_accuracy_on_sample(run, sample_data):
    predictions = run(models.sector_classifier, sample_data / "sf0.01")
    assert sum(
        predicted in actual
        for actual, predicted in zip(predictions.actual, predictions.predicted)
    ) >= 0.7 * len(predictions)


@pytest.mark.parametrize("buyer", ["Aaa", "Zzz"])
def test_detects_roll_up_topic_regardless_of_buyer_name(run, buyer):
    titles = [f"{buyer}: Firma{n}, laboratórios" for n in range(16)]
    pages = [
        make_page(
            1, [make_hit(title, days_ago(5 + 9 * n)) for n, title in enumerate(titles)]
        )
    ]
    reply_log = [
        make_reply(
            1, titles, [make_label("M&A", [buyer, f"Firma{n}"]) for n in range(16)]
        )
    ]
    topics = run(models.thesis_topics, article_pages=pages, label_replies=reply_log)
    assert topics[["topic", "companies", "articles", "deals"]].values.tolist() == [
        ["laboratórios", 17, 16, 16]
    ]


def test_sectors_and_topics_are_inferred_from_distinctive_terms(run, tmp_path):
    subjects = {"saude": "banco de sangue", "agro": "e-commerce rural"}
    pages, reply_log = list(ARTICLE_PAGES), []
    for record_id, (sector, subject) in enumerate(subjects.items(), start=100):
        titles = [
            f"Firma{n} aposta em {subject} agora - Jornal{sector}" for n in range(16)
        ]
        hits = [make_hit(title, days_ago(5 + 9 * n)) for n, title in enumerate(titles)]
        pages.append(make_page(record_id, hits, sector_id=sector))
        reply_log.append(
            make_reply(
                record_id,
                titles,
                [make_label("M&A", [f"Firma{n}"]) for n in range(16)],
                sector_id=sector,
            )
        )

    topics = run(
        models.thesis_topics, article_pages=pages, label_replies=reply_log
    ).set_index("sector_id")
    assert topics.topic.to_dict() == subjects
    assert (
        topics[["companies", "articles", "deals", "count30"]].values.tolist()
        == [[16, 16, 16, 3]] * 2
    )
    predicted = (
        run(models.sector_classifier, tmp_path / "data").set_index("title").predicted
    )
    assert [list(predicted.filter(like=subject)) for subject in subjects.values()] == [
        ["saude"] * 4,
        ["agro"] * 4,
    ]


def test_closure_risk_auc_on_sample(run, sample_data):
    predictions = run(models.closure_risk_model, sample_data / "sf0.1")
    assert predictions.establishment_id.is_unique and predictions.actual.sum() >= 200
    assert area_under_roc(predictions.risk, predictions.actual) >= 0.6


def test_closure_risk_auc_with_earlier_cutoff(spark, sample_data, tmp_path):
    tables = Tables(spark, str(sample_data / "sf0.1"))
    establishments_df = inputs.load_establishments(tables).where(
        "data <= date'2026-04-30'"
    )
    risks_df = fit_predict_closure_risk(
        establishments_df,
        inputs.load_companies(tables),
        date(2026, 3, 31),
        str(tmp_path),
    )
    predictions = risks_df.toArrow().to_pandas()
    assert area_under_roc(predictions.risk, predictions.actual) >= 0.6


def test_closure_risk_does_not_train_on_data_after_cutoff(run):
    def make_history(
        establishment_id: int, company_id: str, statuses: str
    ) -> list[dict]:
        days = ("2026-02-14", "2026-04-11", "2026-07-11")
        return [
            make_establishment(establishment_id, company_id, day, status=status)
            for day, status in zip(days, statuses)
        ]

    scenarios = [
        ("small", "288"),
        ("small", "222"),
        ("large", "228"),
        ("large", "228"),
    ] * 30
    establishments = [
        row
        for i, scenario in enumerate(scenarios, start=100)
        for row in make_history(i, *scenario)
    ]
    companies = [
        make_company("small", "1", snapshot="2026-03-14"),
        make_company("large", "5", snapshot="2026-03-14"),
    ]
    predictions = run(
        models.closure_risk_model,
        establishments=establishments + ESTABLISHMENTS,
        companies=companies + COMPANIES,
    )
    means = predictions.groupby("cnpj_basico")[["risk", "actual"]].mean()
    assert means.risk["small"] > means.risk["large"] and means.actual[
        ["small", "large"]
    ].tolist() == [0, 1]
    assert predictions.risk.between(0, 1).all()


def test_trade_name_classifier_balanced_accuracy_on_sample(run, sample_data):
    predictions = run(models.trade_name_classifier, sample_data / "sf0.01")
    assert (predictions.coded_sector == predictions.predicted).groupby(
        predictions.coded_sector
    ).mean().mean() >= 0.5
    assert (
        predictions.establishment_id.is_unique
        and predictions.confidence.between(0, 1).all()
    )


def test_trade_name_labels_do_not_leak_within_a_company(run):
    establishments = [
        make_establishment(n, f"c{n}", nome_fantasia=f"Clínica {n}")
        for n in range(100, 130)
    ]
    establishments += [
        make_establishment(n, f"b{n}", code="4711301", nome_fantasia=f"Bazar {n}")
        for n in range(200, 230)
    ]
    establishments += [
        make_establishment(n, "chain", nome_fantasia="Zumbra") for n in range(300, 400)
    ]
    establishments += [
        make_establishment(999, "hidden", code=None, nome_fantasia="CLÍNICA do bairro")
    ] * 2
    predictions = run(
        models.trade_name_classifier, establishments=establishments + ESTABLISHMENTS
    ).set_index("establishment_id")
    assert predictions.predicted[[100, 200, 300, 999]].tolist() == [
        "saude",
        "none",
        "none",
        "saude",
    ]
    assert predictions.index[predictions.hidden].tolist() == [999]


def test_forecast_beats_flat_baseline_on_sample(run, sample_data):
    predictions = run(models.news_volume_forecast, sample_data / "sf0.1")
    assert (predictions.forecast - predictions.actual).abs().sum() < (
        predictions.baseline - predictions.actual
    ).abs().sum()


def test_forecast_beats_flat_baseline_in_earlier_backtest_windows(spark, sample_data):
    for weeks in (2, 4, 6):
        clock = Clock(DEFAULT_CLOCK.now - timedelta(weeks=weeks))
        predictions = (
            models.news_volume_forecast(spark, str(sample_data / "sf0.1"), clock)
            .toArrow()
            .to_pandas()
        )
        assert (predictions.forecast - predictions.actual).abs().sum() < (
            predictions.baseline - predictions.actual
        ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_bursts_and_future_data(spark):
    monday = date(2026, 7, 6)
    weekly_pattern = [10, 10, 10, 10, 10, 4, 0]
    daily_counts = [
        ("steady", monday + timedelta(day), weekly_pattern[day % 7])
        for day in range(-140, 0)
        if weekly_pattern[day % 7]
    ]
    daily_counts += [
        ("burst", monday - timedelta(3), 6),
        ("burst", monday - timedelta(weeks=14), 1),
        ("future", monday, 500),
    ]
    counts_df = frame(spark, daily_counts, "sector_id string, date date, n bigint")
    forecasts = collect_sorted_rows(
        forecast_volume(counts_df, ["steady", "burst", "future"], monday, 7),
        "sector_id",
        "date",
        "forecast",
    )
    assert [row[2] for row in forecasts] == pytest.approx(
        [0] * 14 + weekly_pattern, rel=0.05
    )


def test_training_limits_partition_size_without_changing_model(spark, monkeypatch):
    original_fit = LogisticRegression.fit
    partition_sizes = []

    def spy_on_fit(estimator, df):
        partition_sizes.append(
            [
                size
                for (size,) in collect_sorted_rows(
                    df.groupBy(spark_partition_id()).count(), "count"
                )
            ]
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_on_fit)
    train_df = spark.range(0, 300, 1, 1).selectExpr(
        "string(id % 4 = 0) AS label", "array(string(id % 6)) AS tokens"
    )
    single_partition_model = Classifier.train(train_df, None).model
    with temporary_setting(spark, "spark.sectorSignals.examplesPerTask", "20"):
        repartitioned_model = Classifier.train(train_df, None).model
    assert partition_sizes == [[300], [20] * 15]
    assert repartitioned_model.coefficients.toArray() == pytest.approx(
        single_partition_model.coefficients.toArray(), abs=1e-6
    )
