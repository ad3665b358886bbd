"""Test that approximate queries stay within their documented error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from sector_signals.plans import (
    archive,
    archive_sql,
    feed,
    feed_sql,
    registry,
    registry_sql,
)
from tests.awkward_tables import COMPANIES, GKG
from tests.builders import make_company, make_gkg_record, write_tables
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "long tail"])
def data(request, spark, sample_data, tmp_path_factory) -> Path:
    """Return the path to the sample tables, or to tables whose cardinality exceeds the sketches' capacity."""
    if request.param == "sample":
        return sample_data / "sf0.01"

    def make_org_names(n: int) -> str:
        return ";".join(
            [f"hub {n % 15}", f"minor {n % 29}", *[f"tail {n} {k}" for k in range(10)]]
        )

    gkg = [
        make_gkg_record(
            f"d{n}",
            f"2026-0{1 + n % 2}-09",
            make_org_names(n),
            f"t{n % 3}",
            v2_persons=f"p{n % 900}",
        )
        for n in range(5000)
    ]
    companies = [
        make_company(str(n), "135"[n % 3], str(n * n % 99991)) for n in range(30000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tail"), gkg=gkg + GKG, companies=companies + COMPANIES
    )


def test_theme_reach_is_within_error_bound(spark, data):
    approx, (_, exact) = collect_sorted_rows(
        archive.theme_reach_approx(spark, str(data))
    ), run_sql(archive_sql.THEME_REACH, data)
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    estimates, exact_counts = (
        np.array([row[3:] for row in rows]) for rows in (approx, exact)
    )
    assert (abs(estimates - exact_counts) <= 0.05 * exact_counts).all()


def test_dominant_organizations_are_complete_and_within_error_bound(spark, data):
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            archive.dominant_organizations_approx(spark, str(data))
        )
    }
    exact = {row[:2]: row[2:] for row in run_sql(archive_sql.MONTHLY_MENTIONS, data)[1]}
    assert {
        key for key, (mentions, total) in exact.items() if mentions >= 0.005 * total
    } <= set(approx)
    for key, (estimate, reported_total) in approx.items():
        mentions, total = exact[key]
        assert (
            reported_total == total
            and mentions >= 0.004 * total
            and abs(estimate - mentions) <= 0.001 * total
        )


def test_capital_quantiles_are_within_rank_error_bound(spark, data):
    approx = collect_sorted_rows(registry.capital_quantiles_approx(spark, str(data)))
    exact = {row[:2]: row[2] for row in run_sql(registry_sql.CAPITALS_BY_SIZE, data)[1]}
    assert [row[:3] for row in approx] == [
        (*key, len(values)) for key, values in exact.items()
    ]
    for snapshot, size, n, *quantiles in approx:
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(exact[snapshot, size], value)
            high_rank = bisect_right(exact[snapshot, size], value)
            assert (
                low_rank < high_rank
                and low_rank / n <= probability + 0.002
                and high_rank / n >= probability - 0.002
            )


def test_influence_matches_exact_pagerank_within_tolerance(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    names, degrees, scores = zip(
        *collect_sorted_rows(archive.organization_influence(spark, str(data_dir)))
    )
    weights = np.zeros((len(names), len(names)))
    for a, b, weight, *_ in run_sql(archive_sql.ORGANIZATION_PAIRS, data_dir)[1]:
        weights[names.index(a), names.index(b)] = weights[
            names.index(b), names.index(a)
        ] = weight
    coefficients = np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0)
    assert scores == pytest.approx(
        np.linalg.solve(coefficients, np.full(len(names), 0.15 / len(names))), rel=1e-3
    )
    assert list(degrees) == (weights > 0).sum(axis=0).tolist()


@pytest.mark.parametrize(
    ("quality", "paths"), [(1.0, "spark"), (1.0, "large_data_paths"), (0.9, "spark")]
)
def test_comparable_deals_match_exact_top_k_within_tolerance(
    spark, sample_data, request, quality, paths
):
    request.getfixturevalue(paths)
    data_dir = sample_data / "sf0.01"
    candidates = defaultdict(dict)
    actual = defaultdict(list)
    for sector, seq, match_seq, similarity in run_sql(
        feed_sql.DEAL_SIMILARITIES, data_dir
    )[1]:
        candidates[sector, seq][match_seq] = similarity
    result_df = feed.comparable_deals(spark, str(data_dir), quality=quality)
    for sector, seq, _, match_seq, similarity in collect_sorted_rows(
        result_df, "sector_id", "seq", "rank", "match_seq", "similarity"
    ):
        assert similarity == pytest.approx(candidates[sector, seq][match_seq])
        actual[sector, seq].append(similarity)
    assert actual.keys() == candidates.keys()
    for deal_key, similarities in candidates.items():
        top_similarities = sorted(similarities.values(), reverse=True)[:5]
        assert actual[deal_key] == pytest.approx(
            top_similarities, rel=1e-6 + 1 - quality
        )
