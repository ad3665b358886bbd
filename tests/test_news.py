"""Tests for the news pipeline against hand-computed results. Model replies are synthetic."""

import json
from datetime import date, timedelta

import pytest

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.jobs.labelling import LABEL_STORE_SCHEMA, classify_headlines
from sector_signals.jobs.news_ingest import (
    NewsOptions,
    load_new_pages,
    store_history,
    store_labelled_articles,
)
from sector_signals.jobs.news_store import NewsStore
from sector_signals.labellers import make_chat_labeller
from sector_signals.operators import (
    articles,
    counts,
    labels,
    linking,
    mentions,
    momentum,
    news_blocks,
)
from sector_signals.operators.pages import HIT_ORDER
from sector_signals.plans import feed, report, search
from sector_signals.sources.stored_table import StoredTable
from sector_signals.sources.tables import Tables
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.builders import (
    SECTORS,
    days_ago,
    make_headline,
    make_hit,
    make_label,
    make_page,
    make_gkg_record,
    make_reply,
    write_tables,
)
from tests.support import Stopped, parse_utc, frame, collect_sorted_rows, stopping_at

LABELLED_SCHEMA = (
    "sector_id string, seq bigint, date date, source string, title string, "
    "relevante boolean, tipo string, empresas array<string>, valor string"
)
DAILY_SCHEMA = "sector_id string, date date, n bigint"


def test_news_blocks_for_active_new_declining_and_empty_sectors(spark):
    daily_counts = {
        "busy": {"01-25": 24, "03-10": 16, "06-10": 18, "07-05": 5, "07-06": 3},
        "new": {"06-23": 1, "07-17": 1},
        "faded": {"02-12": 1},
    }
    sector_days = [
        (sector, day)
        for sector, days in daily_counts.items()
        for day, n in days.items()
        for _ in range(n)
    ]
    rows = [
        (
            sector,
            seq,
            date.fromisoformat(f"2026-{day}"),
            "",
            "t",
            True,
            "IPO" if seq < 6 else "Tese",
            [],
            "",
        )
        for seq, (sector, day) in enumerate(sector_days)
    ]
    blocks_df = news_blocks.sector_news(
        frame(spark, rows, LABELLED_SCHEMA),
        [*daily_counts, "silent"],
        DEFAULT_CLOCK,
        ["seq"],
    )
    columns = (
        "news.count",
        "news.avg90",
        "news.momentum",
        "news.trend",
        "news.serie.n",
        "news.eventos",
        "feed.seq",
    )
    assert collect_sorted_rows(blocks_df, "sector_id", *columns) == [
        (
            "busy",
            8,
            6,
            0.33,
            "up",
            [0, 16, 0, 0, 18, 8],
            [("IPO", 6), ("Tese", 60)],
            [63, 64, 65, 58, 59, 60, 61, 62],
        ),
        ("faded", 0, 1, -1.0, "down", [1, 0, 0, 0, 0, 0], [("Tese", 1)], [68]),
        ("new", 2, 1, 1.0, "up", [0, 0, 0, 0, 1, 1], [("Tese", 2)], [67, 66]),
        ("silent", 0, 1, -1.0, "down", [0] * 6, [], []),
    ]


def test_window_counts_exclude_run_date_and_day_121(spark):
    daily_counts = [
        ("s", DEFAULT_CLOCK.days_ago(age), 10**i)
        for i, age in enumerate((0, 1, 30, 31, 120, 121))
    ]
    assert collect_sorted_rows(
        momentum.window_counts(
            frame(spark, daily_counts, DAILY_SCHEMA), ["s"], DEFAULT_CLOCK
        )
    ) == [("s", 110, 11000)]


def test_trend_uses_rounded_momentum(spark):
    counts_df = frame(
        spark,
        [(1, 120), (9, 24), (11, 30), (90, 300), (111, 300)],
        "count30 bigint, prior90 bigint",
    )
    assert collect_sorted_rows(momentum.with_momentum(counts_df)) == [
        (1, 40, -0.97, "down"),
        (9, 8, 0.12, "up"),
        (11, 10, 0.1, "flat"),
        (90, 100, -0.1, "flat"),
        (111, 100, 0.11, "up"),
    ]


def test_burst_requires_more_than_three_standard_deviations(spark):
    day = date(2026, 7, 1)
    history = [
        (sector, day - timedelta(lag), 1 + 2 * (lag % 2))
        for sector in "ab"
        for lag in range(1, 29)
    ]
    daily_df = frame(
        spark, [*history, ("a", day, 5), ("b", day, 6), ("c", day, 5)], DAILY_SCHEMA
    )
    assert collect_sorted_rows(
        momentum.detect_news_bursts(daily_df, DEFAULT_CLOCK)
    ) == [("b", day, 6, 2.0, 1.0), ("c", day, 5, 0.0, 0.0)]


def test_monthly_series_does_not_skip_february(spark):
    empty_df = frame(spark, [], "sector_id string, month date, n bigint")
    series_df = counts.monthly_series(
        empty_df, ["s"], Clock(parse_utc("2026-03-15")).last_months(6)
    )
    assert [mes for _, mes in collect_sorted_rows(series_df, "month", "mes")] == [
        "out",
        "nov",
        "dez",
        "jan",
        "fev",
        "mar",
    ]


def test_deduplicates_articles_within_two_day_calendar_buckets(spark):
    days = ["03-01", "03-02", "03-03", "03-04", "03-30", "03-31", "04-01"]
    title_variants = ("HOSPITAL alta", "Hospital: alta!")
    rows = [
        make_headline(seq, title_variants[seq % 2], f"2026-{day}")
        for seq, day in enumerate(days)
    ]
    deduplicated_df = articles.articles_with_copy_counts(
        frame(spark, rows * 2, "raw_articles"), SECTORS[:1], DEFAULT_CLOCK
    )
    assert collect_sorted_rows(deduplicated_df, "seq", "copies") == [
        (0, 1),
        (1, 2),
        (3, 1),
        (4, 2),
        (6, 1),
    ]


def test_missing_or_malformed_labels_fall_back_to_defaults(spark):
    valid_json = json.dumps([make_label("IPO")] * 3)
    parseable_payloads = [
        valid_json,
        f"```json\n{valid_json}```",
        [make_label("IPO")] * 2,
        [make_label("IPO")] * 5,
    ]
    payloads = [*parseable_payloads, valid_json[:-9], f"```{valid_json}```", "{}"]
    replies_df = frame(
        spark,
        [make_reply(n, list("abc"), payload) for n, payload in enumerate(payloads)],
        "label_replies",
    )
    actual = collect_sorted_rows(
        labels.read_replies(replies_df), "batch_id", "pos", "tipo", "defaulted"
    )
    expected_label_counts = [3, 3, 2, 3, 0, 0, 0]
    assert actual == [
        (batch_id, pos, "IPO" if pos < count else "Tese", pos >= count)
        for batch_id, count in enumerate(expected_label_counts)
        for pos in range(3)
    ]


def test_relevance_is_false_only_for_falsy_values(spark):
    values = [False, None, 0, 0.0, "", [], {}, "false", 2, [0]]
    payload = [{"relevante": value} for value in values] + [{}]
    labels_df = labels.read_replies(
        frame(spark, [make_reply(1, ["t"] * len(payload), payload)], "label_replies")
    )
    assert [
        relevant for _, relevant in collect_sorted_rows(labels_df, "pos", "relevante")
    ] == [False] * 7 + [True] * 4


def test_mentions_exclude_names_nested_in_longer_matches(spark, either_path):
    names = [
        ("1", "Alfa"),
        ("2", "alfa-BETA"),
        ("3", "Beta Gama"),
        ("4", "Gama"),
        ("5", "gama"),
    ]
    titles = [(1, "Alfa Beta Gama"), (2, "Alfa Beta e Alfa"), (3, "Alfafa")] + [
        (4, "A GAMA.")
    ] * 30
    headlines_df = frame(spark, titles, "seq bigint, title string")
    mentions_df = mentions.all_mentions(
        headlines_df, frame(spark, names, "company_names")
    )
    assert collect_sorted_rows(mentions_df, "seq", "cnpj_basico", "ambiguous") == [
        (1, "2", False),
        (1, "3", False),
        (2, "1", False),
        (2, "2", False),
        (4, "4", True),
        (4, "5", True),
    ]


def test_links_names_within_edit_distance_one(spark):
    reference_names = [
        ("1", "Águas Claras S.A."),
        ("2", "Straße Sul"),
        ("3", "Norte A"),
        ("4", "Norte B"),
        ("5", "Alfa"),
    ]
    extracted_names = [
        "AGUAS claras Ltda",
        "guas claras",
        "aguas clarass",
        "Strase Sul",
        "Norte C",
        "Alfo",
        "aguas lcaras",
    ]
    replies_df = frame(
        spark,
        [make_reply(1, ["t"], [make_label(empresas=extracted_names)])],
        "label_replies",
    )
    linked_df = linking.link_company_names(
        labels.read_replies(replies_df), frame(spark, reference_names, "company_names")
    )
    assert collect_sorted_rows(
        linked_df, "name", "distance", "candidates", "cnpj_basico"
    ) == [
        ("aguas claras", 0, 1, "1"),
        ("aguas clarass", 1, 1, "1"),
        ("aguas lcaras", None, 0, None),
        ("alfo", None, 0, None),
        ("guas claras", 1, 1, "1"),
        ("norte c", 1, 2, None),
        ("strase sul", 1, 1, "2"),
    ]


@pytest.mark.parametrize(
    "query",
    [search.page_articles, search.labelled_articles, search.news_incremental_upsert],
)
def test_query_is_idempotent(spark, tmp_path, query):
    data_dir = str(write_tables(tmp_path / "data", **EDGE_CASE_TABLES))
    output_dir = str(tmp_path / "out")
    assert (
        collect_sorted_rows(query(spark, data_dir, output_dir))
        == collect_sorted_rows(query(spark, data_dir, output_dir))
        != []
    )


def test_archive_rows_backfill_empty_months_and_are_excluded_from_feed(spark, tmp_path):
    url_dates = [("a", "2026-03-02"), ("a", "2026-04-02"), ("b", "2026-07-02")]
    gkg = [make_gkg_record(url, day, themes="health") for url, day in url_dates]
    data_dir = write_tables(
        tmp_path / "data",
        article_pages=[make_page(1, [make_hit("Hospital", days_ago(3))])],
        gkg=gkg,
    )
    for _ in range(2):
        history_df = store_history(
            Tables(spark, str(data_dir)), str(tmp_path / "out"), DEFAULT_CLOCK
        )
    assert collect_sorted_rows(history_df, "origin", "title", "tipo") == [
        ("archive", None, "Tese"),
        ("search", "Hospital", "Tese"),
    ]
    news_df = news_blocks.sector_news(history_df, ["saude"], DEFAULT_CLOCK, HIT_ORDER)
    assert collect_sorted_rows(news_df, "news.serie.n", "feed.title") == [
        ([0, 1, 0, 0, 0, 1], ["Hospital"])
    ]


def test_interrupted_load_can_be_rerun_and_ingests_late_arriving_page(spark, tmp_path):
    first_page = make_page(
        1,
        [make_hit("Alta!", "2026-07-02T10:00"), make_hit("Outra", "2026-05-02")],
        "2026-07-10",
    )
    late_page = make_page(
        2,
        [make_hit("ALTA", "2026-07-02T09:00"), make_hit("outra", "2026-05-03")],
        "2026-07-03",
    )

    def load_pages(run_id: int, *pages: dict):
        return load_new_pages(
            frame(spark, pages, "article_pages"), str(tmp_path), DEFAULT_CLOCK, run_id
        )

    load_pages(1, first_page)
    with stopping_at("loaded_pages"), pytest.raises(Stopped):
        load_pages(2, first_page, late_page)
    # Change the first page's content so the test fails if it is parsed again.
    stored_df = load_pages(2, make_page(1, [make_hit("Nova", "2026-07-02")]), late_page)
    assert collect_sorted_rows(stored_df, "title", "inserted_run", "written_run") == [
        ("ALTA", 1, 2),
        ("Outra", 1, 1),
    ]
    assert StoredTable(
        spark, f"{tmp_path}/loaded_pages", "page_id bigint"
    ).progress == {"completed_runs": [1, 2]}


def test_labelling_reuses_stored_labels_and_isolates_failed_batches(spark, tmp_path):
    def classify(count: int, tipo: str, fail_on: str = "never", **options):
        def complete(instructions: str, prompt: str) -> str:
            lines = prompt.splitlines()
            if len(lines) > 20 or not lines[0].startswith("1. ") or fail_on in prompt:
                raise ConnectionError("refused")
            return json.dumps(
                [{"tipo": tipo, "valor": line.split()[1]} for line in lines]
            )

        rows = [("s", f"f{seq}", -seq, f"t{seq}") for seq in range(count)]
        articles_df = frame(
            spark,
            rows,
            "sector_id string, fingerprint string, seq bigint, title string",
        )
        labelled_df = classify_headlines(
            articles_df, ["seq"], make_chat_labeller(complete), str(tmp_path), **options
        )
        assert labelled_df.filter("NOT defaulted AND valor != title").isEmpty()
        return collect_sorted_rows(labelled_df.groupBy("tipo", "defaulted").count())

    with stopping_at("labels", after=1), pytest.raises(Stopped):
        classify(45, "IPO", batches_per_commit=1)
    assert classify(45, "M&A", fail_on="t0") == [
        ("IPO", False, 20),
        ("M&A", False, 20),
        ("Tese", True, 5),
    ]
    assert classify(47, "Distress")[::3] == [("Distress", False, 2), ("Tese", True, 5)]
    partition_before_retry = StoredTable(
        spark, f"{tmp_path}/labels", LABEL_STORE_SCHEMA
    ).partitions["answered"]
    counts_after_retry = classify(47, "Distress", retry_failed=True)
    assert counts_after_retry == [
        ("Distress", False, 7),
        ("IPO", False, 20),
        ("M&A", False, 20),
    ]
    assert (
        StoredTable(spark, f"{tmp_path}/labels", LABEL_STORE_SCHEMA).partitions[
            "answered"
        ][:-1]
        == partition_before_retry
    )


def test_relabels_article_when_title_changes_for_same_fingerprint(spark, tmp_path):
    for title in ("Distress", "IPO"):
        articles_df = frame(
            spark,
            [("s", "f", 1, title)],
            "sector_id string, fingerprint string, seq bigint, title string",
        )
        labelled_df = classify_headlines(
            articles_df,
            ["seq"],
            lambda titles: json.dumps([{"tipo": titles[0]}]),
            str(tmp_path),
        )
        assert collect_sorted_rows(labelled_df, "tipo") == [(title,)]


def test_incremental_run_parses_only_new_pages_and_matches_full_run(spark, tmp_path):
    def run_job(
        data_dir: str, output_dir: str, clock: Clock, **tables: list
    ) -> list[tuple]:
        inputs = Tables(spark, str(write_tables(tmp_path / data_dir, **tables)))
        return collect_sorted_rows(
            store_labelled_articles(inputs, str(tmp_path / output_dir), clock),
            "title",
            "date",
            "tipo",
        )

    hits = [
        make_hit("Alta", "2026-01-22"),
        make_hit("ALTA", "2026-01-23T12:00"),
        make_hit("Velha", "2025-06-01"),
    ]
    hits.append(make_hit("Sem", "2026-07-01", seendate="?"))
    assert (
        len(run_job("first", "out", DEFAULT_CLOCK, article_pages=[make_page(1, hits)]))
        == 2
    )
    later_tables = {"label_replies": [make_reply(1, ["ALTA"], [make_label("IPO")])]}
    new_page = make_page(2, [make_hit("Nova", "2026-07-21")])
    later_clock = Clock(days_ago(-2))
    full_run_rows = run_job(
        "full",
        "fresh",
        later_clock,
        article_pages=[make_page(1, hits), new_page],
        **later_tables,
    )
    assert [row[::2] for row in full_run_rows] == [
        ("ALTA", "IPO"),
        ("Nova", "Tese"),
        ("Sem", "Tese"),
    ]
    # Empty the first page so the test fails if it is parsed again.
    assert (
        run_job(
            "second",
            "out",
            later_clock,
            article_pages=[make_page(1, []), new_page],
            **later_tables,
        )
        == full_run_rows
    )
    assert not [
        path
        for path in NewsStore(spark, str(tmp_path / "out"))
        .hits(later_clock)
        .inputFiles()
        if "=2025" in path
    ]


def test_daily_runs_use_only_data_available_at_run_time(spark, tmp_path):
    pages = [
        make_page(1, [make_hit("Alta", "2026-06-25")], "2026-06-29"),
        make_page(2, None, "2026-07-21T06:00"),
    ]
    reply_log = [make_reply(1, ["Alta"], [make_label(relevante=False)], "2026-07-01")]
    data_dir = write_tables(tmp_path, article_pages=pages, label_replies=reply_log)
    health_df = report.news_daily_job(spark, str(data_dir)).filter(
        "sector_id = 'saude'"
    )
    assert collect_sorted_rows(
        health_df,
        "run_date",
        "new_pages",
        "new_replies",
        "articles",
        "count30",
        "serie",
    ) == [
        (date(2026, 6, 30), 1, 0, 1, 1, [0, 0, 0, 0, 0, 1]),
        (date(2026, 7, 21), 0, 1, 1, 0, [0] * 6),
        (date(2026, 7, 22), 1, 0, 1, 0, [0] * 6),
    ]


def test_retried_labels_recover_after_outage_and_persist_across_runs(spark, tmp_path):
    hits = [make_hit(title, "2026-07-01") for title in ("Certa", "Falhou", "Nunca")]
    reply_log = [
        make_reply(1, ["Certa"], [make_label("M&A")]),
        make_reply(2, ["Falhou"], None),
    ]
    tables = Tables(
        spark,
        str(
            write_tables(
                tmp_path / "data",
                article_pages=[make_page(1, hits)],
                label_replies=reply_log,
            )
        ),
    )

    def run_and_get_types(labeller) -> list[str]:
        labelled_df = store_labelled_articles(
            tables, str(tmp_path), DEFAULT_CLOCK, NewsOptions(retry_with=labeller)
        )
        return [tipo for _, tipo in collect_sorted_rows(labelled_df, "title", "tipo")]

    assert run_and_get_types(lambda titles: 1 / 0) == ["M&A", "Tese", "Tese"]
    assert run_and_get_types(lambda titles: json.dumps([{"tipo": "IPO"}])) == [
        "M&A",
        "IPO",
        "Tese",
    ]
    assert (
        run_and_get_types(lambda titles: json.dumps([{"tipo": "Distress"}] * 3))
        == run_and_get_types(None)
        == ["M&A", "IPO", "Distress"]
    )


def test_momentum_timestamp_filter_preserves_deduplication_at_window_start(
    spark, tmp_path
):
    rows = [
        make_headline(seq, f"Agro {seq % 6}", f"2026-03-{22 + seq // 6}T10:00")
        for seq in range(12)
    ]
    rows += [
        make_headline(20 + seq, f"Sementes {seq}", "2026-03-23T10:00")
        for seq in range(6)
    ]
    rows += [
        make_headline(30, "Agro hoje", days_ago(170), seendate="!"),
        make_headline(31, "Agro hoje", "2026-07-20T10:00"),
    ]
    data_dir = str(write_tables(tmp_path, raw_articles=rows))
    agro_df = feed.sector_momentum(spark, data_dir, Clock(days_ago(-1))).filter(
        "sector_id = 'agro'"
    )
    assert collect_sorted_rows(agro_df, "count30", "avg90") == [(0, 2)]
