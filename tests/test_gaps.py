"""Tests for momentum estimation across data gaps and confidence interval coverage, using simulated news."""

from datetime import timedelta

import numpy as np
import pytest

from sector_signals.clock import DEFAULT_CLOCK
from sector_signals.operators.gaps import momentum_with_gaps
from sector_signals.plans import search
from tests.builders import days_ago, make_hit, make_page, write_tables
from tests.support import frame, collect_sorted_rows

METRIC_COLUMNS = ("lost_days", "naive", "low", "estimate", "high")


def estimate_with_gaps(
    spark, counts: list[tuple], gaps: list[tuple], subjects: list[str], **options
) -> dict[str, tuple]:
    """Return momentum metrics per subject, excluding ``counts`` timestamped within that subject's ``gaps``."""
    gaps_by_subject = {
        subject: [gap[1:] for gap in gaps if gap[0] == subject] for subject in subjects
    }
    observed = [
        row
        for row in counts
        if not any(start <= row[1] < end for start, end in gaps_by_subject[row[0]])
    ]
    result_df = momentum_with_gaps(
        frame(
            spark,
            [(*row, row[1].date()) for row in observed],
            "subject string, seen_ts timestamp, n bigint, date date",
        ),
        frame(spark, gaps, "subject string, start timestamp, end timestamp"),
        frame(spark, zip(subjects), "subject string"),
        DEFAULT_CLOCK,
        **options,
    )
    return {
        subject: tuple(metrics)
        for subject, *metrics in collect_sorted_rows(
            result_df, "subject", *METRIC_COLUMNS
        )
    }


def test_momentum_estimate_corrects_for_gaps_in_constant_volume(spark):
    gaps = [
        ("recent", days_ago(12), days_ago(6)),
        ("base", days_ago(70), days_ago(40)),
        *(
            ("overlapping", days_ago(start), days_ago(end))
            for start, end in [(12, 8), (11, 10), (9, 6), (9, 6)]
        ),
        ("elsewhere", days_ago(400), days_ago(150)),
        ("elsewhere", days_ago(0), days_ago(-9)),
        ("elsewhere", days_ago(5), days_ago(20)),
        *(("nights", days_ago(day + 0.5), days_ago(day)) for day in range(1, 11)),
        ("everything", days_ago(200), days_ago(0)),
    ]
    subjects = ["nothing", *sorted({gap[0] for gap in gaps})]
    noon_counts = [
        (subject, days_ago(day - 0.25), 100)
        for subject in subjects
        for day in range(1, 180)
    ]
    metrics = estimate_with_gaps(spark, noon_counts, gaps, [*subjects, "silent"])

    assert metrics["nothing"] == metrics["elsewhere"] == (0, 0, 0, 0, 0)
    assert (metrics["silent"], metrics["everything"]) == (
        (0, -1, -1, -1, -1),
        (120, -1, -1, -1, -1),
    )
    assert metrics["recent"] == metrics["overlapping"] == (6, -0.2, -0.02, 0, 0.02)
    assert metrics["nights"] == (5, 0, 0, 0, 0)
    lost_days, naive, low, estimate, high = metrics["base"]
    assert (lost_days, naive, estimate) == (30, 0.5, 0) and low < 0 < high


def test_imputation_does_not_cross_start_or_end_of_news_activity(spark):
    ages = {
        "began": range(1, 31),
        "began early": range(1, 61),
        "ended": range(36, 180),
        "unclear": range(1, 31),
    }
    gaps = {
        "began": (41, 34),
        "began early": (58, 51),
        "ended": (32, 25),
        "unclear": (36, 29),
    }
    counts = [
        (subject, days_ago(day - 0.25), 100)
        for subject, days in ages.items()
        for day in days
    ]
    metrics = estimate_with_gaps(
        spark,
        counts,
        [(subject, *map(days_ago, gap)) for subject, gap in gaps.items()],
        list(ages),
    )

    assert metrics["began"] == (7, 2999, 2999, 2999, 2999)
    assert metrics["ended"] == (7, -1, -1, -1, -1)
    _, naive, low, estimate, high = metrics["began early"]
    assert (
        naive == 2.91
        and 1.8 < low <= 2 <= high < 2.2
        and estimate == pytest.approx(2, abs=0.02)
    )
    # There are eight possible start dates, and a 90% confidence interval may exclude one of them.
    _, _, low, _, high = metrics["unclear"]
    candidates = [
        100 * min(age, 30) / max(round(100 * (age - 30) / 3), 1) - 1
        for age in range(29, 37)
    ]
    assert (
        sum(low <= momentum <= high for momentum in candidates) >= 7
        and low > 10
        and high < 3100
    )


@pytest.mark.parametrize(("story_size", "confidence"), [(1, 0.9), (6, 0.9), (6, 0.6)])
def test_interval_coverage_matches_confidence_with_trend_seasonality_and_bursts(
    spark, story_size, confidence
):
    rng = np.random.default_rng(story_size)
    counts = []
    gaps = []
    true_momentum = {}
    ages = np.arange(1, 180)
    seasonality = np.array(
        [0.4 if days_ago(int(age)).weekday() > 4 else 1.2 for age in ages]
    )
    for subject in map(str, range(300)):
        rate = 20 * seasonality * np.exp(rng.normal(0, 0.005) * (60 - ages))
        daily_counts = rng.poisson(
            story_size * rng.poisson(rate / story_size) if story_size > 1 else rate
        )
        counts += [
            (subject, days_ago(age - 0.25), n)
            for age, n in zip(ages.tolist(), daily_counts.tolist())
        ]
        start = days_ago(int(rng.integers(7, 100)))
        gaps += [
            (subject, start, start + timedelta(days=7)),
            (subject, start - timedelta(20), start - timedelta(17)),
        ]
        true_momentum[subject] = round(
            daily_counts[:30].sum() / round(daily_counts[30:120].sum() / 3) - 1, 2
        )

    metrics = estimate_with_gaps(
        spark, counts, gaps, list(true_momentum), confidence=confidence
    )
    truth, (_, naive, low, estimate, high) = (
        np.array(list(true_momentum.values())),
        np.array([metrics[s] for s in true_momentum]).T,
    )
    # Metrics are rounded to two decimals, so a true value on a bound may have been on either side before rounding.
    inclusive_coverage = np.mean((low <= truth) & (truth <= high))
    strict_coverage = np.mean((low < truth) & (truth < high))
    assert (inclusive_coverage + strict_coverage) / 2 == pytest.approx(
        confidence, abs=0.06
    )
    assert np.abs(estimate - truth).mean() < np.abs(naive - truth).mean() / 3


def test_detects_gaps_from_failed_truncated_and_early_searches(spark, tmp_path):
    capped_hits = [
        make_hit(f"Saúde {i}", days_ago(28 - i / 100)) for i in range(1, 251)
    ]
    pages = [
        make_page(page_id, [], slice_start=days_ago(age))
        for page_id, age in enumerate(range(182, 28, -7))
    ]
    pages += [
        make_page(30, capped_hits, slice_start=days_ago(28)),
        make_page(31, None, slice_start=days_ago(21), status=500),
        make_page(32, "Too many requests", slice_start=days_ago(14)),
        make_page(33, [], slice_start=days_ago(14)),
        make_page(34, [], "2026-07-18T06:00", slice_start=days_ago(7)),
    ]
    data_dir = str(write_tables(tmp_path, article_pages=pages))
    assert collect_sorted_rows(
        search.search_gaps(spark, data_dir).filter("sector_id IN ('agro', 'saude')")
    ) == [
        ("agro", days_ago(180), days_ago(0)),
        ("saude", days_ago(25.5), days_ago(14)),
        ("saude", days_ago(2), days_ago(0)),
    ]
    health_row = (
        search.momentum_intervals(spark, data_dir).filter("sector_id = 'saude'").first()
    )
    assert (health_row["observed30"], health_row["lost_days"]) == (
        250,
        13.25,
    ) and health_row["estimate"] > health_row["naive"]
