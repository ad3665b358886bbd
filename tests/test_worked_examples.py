"""Test queries on small synthetic datasets against manually calculated results."""

import json
from datetime import date, timedelta

import pytest

from sector_signals.plans import feed, registry, report, search, signals
from tests.builders import (
    make_establishment,
    make_company,
    days_ago,
    make_headline,
    make_hit,
    make_label,
    make_page,
    make_gkg_record,
    make_reply,
    version,
    write_tables,
)
from tests.support import assert_same_rows, parse_utc, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, str(write_tables(tmp_path, **tables)))


def test_slice_cap_limits_to_250_hits_and_breaks_ties_by_seq(run):
    rows = [
        make_headline(
            1000 * week + 500 - position,
            "Agro",
            days_ago(180 - 7 * week) + timedelta(minutes=min(position, 249)),
        )
        for week, count in enumerate([249, 250, 251])
        for position in range(count)
    ]
    capped_rows = collect_sorted_rows(
        run(feed.slice_cap, raw_articles=rows + rows[:9]),
        "slice",
        "rank",
        "seq",
        "dropped",
    )
    assert len(capped_rows) == 249 + 250 + 250
    assert list({row[0]: row for row in capped_rows}.values()) == [
        (0, 249, 252, 0),
        (1, 250, 1251, 0),
        (2, 250, 2250, 1),
    ]


def test_page_hits(run):
    hits = [
        make_hit(" Alta ", "2026-07-02T10:30"),
        "no object",
        {"title": 7, "seendate": "20260230T000000Z"},
    ]
    pages = [
        make_page(1, hits),
        make_page(2, hits, status=500),
        make_page(3, '{"articles": [{"title": "cut"}, '),
    ]
    assert collect_sorted_rows(run(search.page_hits, article_pages=pages)) == [
        (
            1,
            0,
            "saude",
            parse_utc("2026-07-02T10:30"),
            True,
            "20260702T103000Z",
            " Alta ",
            "a.example",
            "u",
        ),
        (1, 2, "saude", days_ago(12), False, "20260230T000000Z", None, None, None),
    ]


def test_ingest_funnel(run):
    pages = [
        make_page(1, [make_hit("Alta", "2026-01-22")] * 250, slice_start=days_ago(180)),
        make_page(2, None, slice_start=days_ago(173)),
        make_page(
            3,
            [make_hit("Alta", "2026-01-23"), make_hit("Outra", "2026-02-05")],
            slice_start=days_ago(166),
        ),
    ]
    assert collect_sorted_rows(
        run(search.ingest_funnel, article_pages=pages).filter(
            "sector_id = 'saude' AND slice < 4"
        )
    ) == [
        ("saude", 0, 1, 0, 1, 250, 1, 1, False),
        ("saude", 1, 1, 1, 0, 0, 0, 1, True),
        ("saude", 2, 1, 0, 0, 2, 1, 2, False),
        ("saude", 3, 0, 0, 0, 0, 0, 2, True),
    ]


def test_headline_batches(run):
    rows = [make_headline(seq, f" Agro  {seq} ", days_ago(seq)) for seq in range(1, 23)]
    first_batch, last_batch = collect_sorted_rows(
        run(feed.headline_batches, raw_articles=rows)
    )
    assert first_batch[:3] == ("agro", 0, list(range(22, 2, -1)))
    assert last_batch == ("agro", 1, [2, 1], "1. Agro  2\n2. Agro  1")


def test_rule_labels(run):
    titles = [
        "Alfa Agro compra Beta por R$ 1,5 bi antes do IPO",
        "Agro: receita de bolo",
        "Agro comprador",
    ]
    rows = [make_headline(seq, title, "2026-07-01") for seq, title in enumerate(titles)]
    names = [("00000001", "Alfa"), ("00000002", "ALFA agro"), ("00000003", "Beta")]
    assert collect_sorted_rows(
        run(feed.rule_labels, raw_articles=rows, company_names=names).drop(
            "sector_id", "date"
        )
    ) == [
        (0, 3, True, "IPO", ["alfa agro", "beta"], "R$ 1,5 bi"),
        (1, 1, False, "Tese", [], ""),
        (2, None, True, "Tese", [], ""),
    ]


def test_report_read(run):
    entry = {
        "id": "a",
        "nome": "A",
        "news": {"count": 3, "momentum": "high", "trend": "up"},
        "feed": [[], []],
    }
    versions = [
        version(1, [{"id": "a", "nome": "old"}, entry]),
        version(2, [entry, {"id": 5}]),
    ]
    assert collect_sorted_rows(run(report.report_read, report_versions=versions)) == [
        (1, "a", 1, "A", 3, None, "up", None, None, 2, None, "cadastro antigo")
    ]


def test_report_changes(run):
    versions = [
        version(1, [{"id": "a", "n": 1, "list": [1, 2]}, {"id": "b"}]),
        version(2, "{"),
        version(3, [{"id": "b"}, {"list": [1, 2], "n": 1.0, "id": "a"}]),
        version(4, [{"id": "a", "n": 1, "list": [2, 1], "extra": None}]),
    ]
    assert collect_sorted_rows(
        run(report.report_changes, report_versions=versions)
    ) == [
        (1, "a", None, "added", []),
        (1, "b", None, "added", []),
        (4, "a", 3, "altered", ["extra", "list"]),
        (4, "b", 3, "removed", []),
    ]


def test_deal_flow(run):
    deals = [
        ("2026-05-30", ["Alfa", "Beta"], "R$ 1 mi"),
        ("2026-06-02", [" beta", "ALFA"], "R$ 3 mi"),
        ("2026-05-10", ["Gama"], "R$ 500 mil"),
        ("2026-05-12", ["Delta"], ""),
        ("2026-05-14", [" "], "R$ 9 bi"),
    ]
    titles = [f"Negócio {index}" for index in range(len(deals))]
    pages = [
        make_page(1, [make_hit(title, deal[0]) for title, deal in zip(titles, deals)])
    ]
    replies = [make_reply(1, titles, [make_label("M&A", *deal[1:]) for deal in deals])]
    assert collect_sorted_rows(
        run(search.deal_flow, article_pages=pages, label_replies=replies)
    ) == [("saude", "M&A", date(2026, 5, 1), 3, 2, 3_500_000, 1_750_000, 3_000_000)]


def test_momentum_history(run):
    rows = [make_headline(seq, f"Agro {seq}", "2026-06-18") for seq in range(5)]
    history_df = (
        run(feed.momentum_history, raw_articles=rows)
        .filter("sector_id = 'agro'")
        .drop("sector_id")
    )
    metrics_by_day = {
        day.isoformat(): metrics for day, *metrics in collect_sorted_rows(history_df)
    }
    assert metrics_by_day["2026-06-18"] == [0, 1, -1.0, "down", 28]
    assert metrics_by_day["2026-07-18"] == [5, 1, 4.0, "up", 30]
    assert metrics_by_day["2026-07-20"] == [0, 2, -1.0, "down", 2]


def test_survival_curves(run):
    closed_date_ranges = [
        ("2020-01-01", "2020-12-30"),
        ("2020-01-01", "2022-06-01"),
        ("2020-01-01", "2019-01-01"),
    ]
    rows = [
        make_establishment(index, status="8", opened=start, since=end)
        for index, (start, end) in enumerate(closed_date_ranges)
    ]
    rows += [
        make_establishment(7, opened="2026-01-01"),
        make_establishment(8, opened="2021-01-01"),
        make_establishment(9, opened=None),
    ]
    curve = collect_sorted_rows(
        run(registry.survival_curves, establishments=rows).drop("sector_id")
    )
    assert_same_rows(curve, [(0, 4, 1, 0.75), (2, 2, 1, 0.375), (5, 1, 0, 0.375)])


def test_market_concentration(run):
    rows = [
        make_establishment(index, company_id)
        for index, company_id in enumerate("aaaabcde")
    ] + [make_establishment(9, "a", sigla_uf=None)] * 2
    markets = collect_sorted_rows(
        run(registry.market_concentration, establishments=rows).drop(
            "sector_id", "code"
        )
    )
    assert_same_rows(
        markets,
        [
            ("", 1, 1, 1.0, 1.0),
            ("SP", 8, 5, 20 / 64, 7 / 8),
            ("all", 9, 5, 29 / 81, 8 / 9),
        ],
    )


def test_active_base_bridge(run):
    active = {}
    out_of_sector = {"code": "9999999"}
    closed = {"status": "8"}
    inactive = {"status": None}
    transitions = [
        (active, active),
        (None, active),
        (None, active),
        (inactive | out_of_sector, active),
        (out_of_sector, active),
    ]
    transitions += [
        (active, None),
        (active, closed | out_of_sector),
        (active, inactive),
        (active, out_of_sector),
        (closed, closed),
    ]
    rows = [
        make_establishment(index, snapshot=snapshot_date, **state)
        for index, states in enumerate(transitions)
        for snapshot_date, state in zip(("2026-06-13", "2026-07-11"), states)
        if state is not None
    ]
    bridge_df = run(registry.active_base_bridge, establishments=rows).filter(
        "sector_id = 'saude'"
    )
    assert collect_sorted_rows(bridge_df) == [
        ("saude", date(2026, 7, 11), 5, 2, 1, 1, 1, 1, 1, 1, 5)
    ]


def test_source_lead_lag(run):
    publications = [
        ("Um", "a", 0),
        ("Um", "b", 15),
        ("Um", "b", 90),
        ("Dois", "a", 0),
        ("Dois", "b", 60),
        ("Dois", "c", 5),
    ]
    publications += [("Três", "b", 0), ("Três", "a", 30)]
    rows = [
        make_headline(
            seq,
            f"Agro {story}",
            parse_utc("2026-07-02") + timedelta(minutes=offset_minutes),
            domain=f"{outlet}.example",
        )
        for seq, (story, outlet, offset_minutes) in enumerate(publications)
    ]
    source_pairs_df = run(feed.source_lead_lag, raw_articles=rows)
    assert_same_rows(
        collect_sorted_rows(source_pairs_df),
        [("a.example", "b.example", 2, 37.5, 2 / 3)],
    )


def test_target_screen_counts_mentions_from_1_to_120_calendar_days_ago(run):
    timestamps = [
        "2026-07-20T00:00",
        "2026-07-19T23:59",
        "2026-06-20",
        "2026-06-19",
        "2026-03-22",
        "2026-03-21T23:59",
    ]
    rows = [
        make_headline(seq, "Alfa cresce", seen_at)
        for seq, seen_at in enumerate(timestamps)
    ]
    rows += [
        make_headline(8, "Beta cresce", "2026-04-01"),
        make_headline(9, "Beta: receita de bolo", "2026-07-01"),
    ]
    targets_df = run(
        signals.target_screen,
        raw_articles=rows,
        company_names=[("a", "Alfa"), ("b", "Beta")],
        establishments=[
            make_establishment(1, "a"),
            make_establishment(2, "b"),
            make_establishment(3, "b"),
        ],
        companies=[make_company("a", "5", "100"), make_company("a", "3", "900")],
    )
    assert collect_sorted_rows(targets_df) == [
        ("saude", "a", 1, 2, 2, "EPP", 900, 1),
        ("saude", "b", 2, 0, 1, None, None, 2),
    ]


@pytest.mark.parametrize("archived", [True, False])
def test_archive_backfills_only_empty_months_and_is_listed_as_source_when_used(
    spark, tmp_path, archived
):
    url_dates = [
        ("july", "2026-07-02"),
        *[("june", "2026-06-25"), ("june", "2026-06-26"), ("may", "2026-05-05")]
        * archived,
    ]
    records = [make_gkg_record(url, day, themes="HEALTH,1") for url, day in url_dates]
    data_dir = write_tables(
        tmp_path / "data",
        article_pages=[make_page(1, [make_hit("Alta", "2026-07-10")])],
        gkg=records,
    )
    health_df = report.news_archive_job(spark, str(data_dir), str(tmp_path)).filter(
        "sector_id = 'saude'"
    )
    actual = collect_sorted_rows(
        health_df,
        "count30",
        "serie",
        "eventos",
        "feed_titles",
        "archive_articles",
        "archive_months",
    )
    expected_with_backfill = (
        2,
        [0, 0, 0, 1, 1, 1],
        ["Tese:3"],
        ["Alta"],
        2,
        ["2026-05", "2026-06"],
    )
    assert actual == [
        (
            expected_with_backfill
            if archived
            else (1, [0, 0, 0, 0, 0, 1], ["Tese:1"], ["Alta"], 0, [])
        )
    ]
    assert (
        "archive"
        in json.loads((tmp_path / "report.json").read_bytes())["meta"]["fonteNoticias"]
    ) == archived


def test_merger_overlap(run):
    titles = [
        "Alfa compra Beta",
        "Beta confirma compra pela Alfa",
        "Alfa e Gama fazem IPO",
        "Alfa compra Delta",
    ]
    overlap_df = run(
        signals.merger_overlap,
        raw_articles=[
            make_headline(seq, title, days_ago(9 - seq))
            for seq, title in enumerate(titles)
        ]
        * 2,
        company_names=[("a", "Alfa"), ("b", "Beta"), ("c", "Gama"), ("d", "Delta")],
        establishments=[
            *(
                make_establishment(index, company_id)
                for index, company_id in enumerate("aabc")
            ),
            *(
                make_establishment(index, company_id, sigla_uf="RJ")
                for index, company_id in enumerate("accc", start=4)
            ),
            make_establishment(8, "d", code="0111301"),
        ],
    )
    assert collect_sorted_rows(overlap_df) == [
        (
            "a",
            "b",
            "saude",
            "86.10",
            "SP",
            2,
            days_ago(9),
            2,
            1,
            3 / 4,
            2 * 2 / 4 * 1 / 4,
        ),
        (
            "a",
            "b",
            "saude",
            "86.10",
            "all",
            2,
            days_ago(9),
            3,
            1,
            4 / 8,
            2 * 3 / 8 * 1 / 8,
        ),
    ]


def test_activity_code_suggestions(run):
    titles = [
        "Alfa compra hospital",
        "Saúde: Beta capta",
        "Gama dá receita de bolo no hospital",
    ]
    company_codes = [
        ("a", "8610101"),
        ("a", "8610101"),
        ("a", "4771701"),
        ("b", "4771701"),
        ("c", "4771701"),
        ("d", "111301"),
    ]
    suggestions_df = run(
        signals.activity_code_suggestions,
        raw_articles=[
            make_headline(seq, title, days_ago(3)) for seq, title in enumerate(titles)
        ],
        company_names=[("a", "Alfa"), ("b", "Beta"), ("c", "Gama")],
        establishments=[
            make_establishment(index, company_id, code=code)
            for index, (company_id, code) in enumerate(company_codes)
        ],
    )
    expected = [
        ("saude", "4771701", 2, 3, 1.0, 4 / 3, False),
        ("saude", "8610101", 1, 1, 0.5, 2.0, True),
    ]
    assert_same_rows(
        collect_sorted_rows(suggestions_df.filter("sector_id = 'saude'")), expected
    )
