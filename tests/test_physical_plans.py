"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from sector_signals.operators import linking
from sector_signals.plans import archive, feed, registry, search, signals, steps
from sector_signals.scaling.joins import Lookup
from tests.builders import make_establishment
from tests.support import frame, collect_sorted_rows


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(params=["sf0.001", "sf0.1"])
def plan(request, spark, sample_data, capsys):
    return lambda query: get_physical_plan(
        query(spark, str(sample_data / request.param)), capsys
    )


@pytest.mark.parametrize(
    "query",
    [search.reply_labels, archive.archive_fallback_extract, steps.fingerprint_articles],
)
def test_row_level_transformations_do_not_shuffle(plan, query):
    assert "Exchange" not in plan(query)


@pytest.mark.parametrize(
    "query",
    [
        feed.sector_momentum,
        feed.sector_overlap,
        feed.company_mentions,
        steps.sector_structure,
        search.term_noise,
    ],
)
def test_core_queries_use_equi_joins_and_no_python_udfs(plan, query):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan(query))


def test_pushes_down_filters_prunes_columns_and_searches_titles_once(plan):
    plan_text = plan(feed.sector_momentum)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_text)
    assert (
        "GreaterThanOrEqual(seen_ts" in pushed_filters
        and "EqualTo(sourcecountry,BR)" in pushed_filters
    )
    assert "url" not in re.search(r"ReadSchema: (.*)", plan_text)[1]
    assert plan_text.count("regexp_extract_all") == 2


def test_target_screen_pushes_down_date_range_filter(plan, monkeypatch):
    monkeypatch.setattr(
        "sector_signals.operators.signals.target_screen", lambda news_df, *_: news_df
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(seen_ts.*LessThan\(seen_ts",
        plan(signals.target_screen),
    )


def test_pages_and_replies_are_parsed_once(plan):
    assert plan(search.label_failure_audit).count("parseJson") == 2


def test_top_hits_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 250, Partial", plan(feed.slice_cap))


def test_reads_only_latest_snapshot_partition(spark, tmp_path, capsys):
    df = frame(
        spark,
        [make_establishment(1), make_establishment(1, snapshot="2026-06-13")],
        "establishments",
    )
    df.write.partitionBy("data").parquet(str(tmp_path / "establishments.parquet"))
    plan_text = get_physical_plan(
        registry.activity_rollup(spark, str(tmp_path)), capsys
    )
    assert re.search(r"PartitionFilters: .*data#\d+ = Subquery", plan_text)


def test_company_name_blocking_keys_are_never_broadcast(spark, monkeypatch, capsys):
    plans = []
    monkeypatch.setattr(
        linking,
        "Lookup",
        lambda matches_df: plans.append(get_physical_plan(matches_df, capsys))
        or Lookup(matches_df),
    )
    # The company names and keys are synthetic.
    labels_df = frame(spark, [(["Alfa Sul", "Beta Norta"],)], "empresas array<string>")
    company_names_df = frame(
        spark, [("1", "Alfa Sul"), ("2", "Beta Norte")], "company_names"
    )
    linked_df = linking.link_company_names(labels_df, company_names_df)
    assert collect_sorted_rows(linked_df) == [
        ("alfa sul", 1, 0, 1, "1"),
        ("beta norta", 1, 1, 1, "2"),
    ]
    (fuzzy_join_plan,) = plans
    assert "levenshtein" in fuzzy_join_plan and "Broadcast" not in fuzzy_join_plan
