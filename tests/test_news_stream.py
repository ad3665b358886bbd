"""Incremental news stream runs match a full recompute after any change and reprocess only the affected data."""

import json
import random
import re
from dataclasses import asdict, replace
from itertools import count
from pathlib import Path

import pytest

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.operators.articles import prepare_articles
from sector_signals.operators.news_blocks import news_metric_columns
from sector_signals.plans import feed_sql, streams_sql
from sector_signals.plans.sql_parts import rewrite_for_clock
from sector_signals.settings import EventRule
from sector_signals.sources.stored_table import StoredTable
from sector_signals.sources.tables import Tables
from sector_signals.streaming import article_changes
from sector_signals.streaming.headline_log import article_partition, day_partition
from sector_signals.streaming.news import NewsTables
from sector_signals.streaming.report import ingest_headlines, stream_report
from tests.builders import EVENT_RULES, SECTORS, days_ago, make_headline, write_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    frame,
    write_input_file,
    collect_sorted_rows,
    stopping_at,
)

HEALTH, AGRO = SECTORS[:2]
COMPANY_NAMES = [("00000001", "Alfa"), ("00000002", "Beta Sul")]


class NewsStreamHarness:
    """Run the news stream with shared input and output directories and a separate configuration per run."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.out = str(folder / "out")
        self._runs = count()

    def deliver(self, *rows: dict) -> None:
        write_input_file(self.folder, "raw_articles", rows)

    def configured(
        self, sectors=SECTORS, rules=EVENT_RULES, names=COMPANY_NAMES
    ) -> Path:
        data_dir = self.folder / f"run-{next(self._runs)}"
        write_input_file(data_dir, "sectors", map(asdict, sectors))
        write_input_file(data_dir, "event_rules", map(asdict, rules))
        write_input_file(data_dir, "company_names", names)
        (data_dir / "raw_articles.parquet").symlink_to(
            self.folder / "raw_articles.parquet"
        )
        return data_dir

    def run(self, clock: Clock = DEFAULT_CLOCK, **config) -> NewsTables:
        """Run the stream and assert that its output matches the reference SQL over all input so far."""
        data_dir = self.configured(**config)
        inputs = Tables(
            self.spark,
            str(data_dir),
            {"raw_articles": str(self.folder / "raw_articles.parquet")},
        )
        news_df = ingest_headlines(inputs, self.out, clock)
        outputs = NewsTables(self.spark, self.out)
        labels_sql = rewrite_for_clock(
            f"SELECT * EXCLUDE (rule_order) FROM ({feed_sql.RULE_LABELS})", clock
        )
        counts_sql = f"SELECT sector_id, date, tipo, relevante, count(*) AS n FROM ({labels_sql}) GROUP BY ALL"
        articles_df = outputs.articles.read().select(
            "sector_id", "seq", "date", "relevante", "tipo", "empresas", "valor"
        )
        assert_matches_sql(articles_df, labels_sql, data_dir)
        assert_matches_sql(outputs.counts.read(), counts_sql, data_dir)
        metrics_df = news_df.select("sector_id", "stored", *news_metric_columns())
        assert_matches_sql(
            metrics_df,
            rewrite_for_clock(streams_sql.STREAM_NEWS_REFRESH, clock),
            data_dir,
        )
        return outputs


@pytest.fixture
def desk(spark, tmp_path) -> NewsStreamHarness:
    return NewsStreamHarness(spark, tmp_path)


@pytest.fixture
def opened(monkeypatch) -> dict[str, set[str]]:
    """Record the headline log and article partitions that are read by name, which is how the stream reads them."""
    original_read = StoredTable.read
    partitions_read = {"headline_log": set(), "current_articles": set()}

    def read_spy(table: StoredTable, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        table_name = table.folder.rpartition("/")[2]
        if args and table_name in partitions_read:
            partitions_read[table_name].update(
                re.search("part=([^/]+)", path)[1] for path in df.inputFiles()
            )
        return df

    monkeypatch.setattr(StoredTable, "read", read_spy)
    return partitions_read


def make_noisy_feed(seed: int, first_seq: int) -> list[dict]:
    """Generate duplicate headlines near both ends of the lookback window, many with malformed or wrong timestamps."""
    rng, rows = random.Random(seed), []
    titles = [
        "Alfa compra hospital",
        "AGRO: Beta Sul capta R$ 2 mi",
        "Saúde animal: receita de bolo",
        "5G faz IPO",
    ]
    ages = [*range(-4, 5), 29, 30, *range(176, 184)]
    for seq in range(first_seq, first_seq + 150):
        seen_ts, other_ts = (
            days_ago(rng.choice(ages) + rng.randrange(4) / 4) for _ in range(2)
        )
        timestamps = [
            *[f"{seen_ts:%Y%m%dT%H%M%SZ}"] * 5,
            f"{other_ts:%Y%m%dT%H%M%SZ}",
            f"{other_ts:%Y%m%d}T99",
            "ontem",
            "19991399",
        ]
        rows.append(
            make_headline(
                seq, rng.choice(titles), seen_ts, seendate=rng.choice([*timestamps, ""])
            )
        )
    return rows


def test_incremental_runs_match_full_recompute_as_clock_and_config_change(desk):
    desk.deliver(*make_noisy_feed(1, 0))
    desk.run(Clock(days_ago(2.4)), sectors=[HEALTH], rules=EVENT_RULES[1:], names=[])
    desk.run(Clock(days_ago(2)), sectors=[HEALTH], rules=EVENT_RULES[1:])
    desk.deliver(*make_noisy_feed(2, 150), *make_noisy_feed(1, 0)[:30])
    desk.run(rules=EVENT_RULES[1:])
    desk.run(Clock(days_ago(-2.5)), rules=EVENT_RULES[1:])
    desk.run(Clock(days_ago(1)), rules=EVENT_RULES[1:])
    desk.run(
        Clock(days_ago(-1)),
        sectors=[replace(HEALTH, terms=("hospital", "5G")), AGRO],
        names=COMPANY_NAMES[1:],
    )


def test_imputed_date_follows_clock_and_stays_outside_window(desk):
    desk.deliver(
        *(
            make_headline(seq, "Agro", days_ago(9), seendate=invalid_date)
            for seq, invalid_date in enumerate(["ontem", "20260711"])
        )
    )
    desk.run()
    later_clock = Clock(days_ago(-7))
    assert collect_sorted_rows(desk.run(later_clock).counts.read(), "date", "n") == [
        (later_clock.today, 2)
    ]


def test_expired_article_is_replaced_by_next_duplicate_in_any_partition(desk):
    seendate = f"{days_ago(100):%Y%m%dT%H%M%SZ}"
    desk.deliver(
        make_headline(1, "Agro", days_ago(179), seendate=seendate),
        make_headline(2, "AGRO!", days_ago(100)),
    )
    assert collect_sorted_rows(desk.run().articles.read(), "seq") == [(1,)]
    assert collect_sorted_rows(
        desk.run(Clock(days_ago(-7))).articles.read(), "seq"
    ) == [(2,)]


def test_late_arriving_duplicate_retracts_superseded_article(desk):
    title_prefix = "Agro " + "muito " * 12
    first_batch = [
        make_headline(5, title_prefix + "compra", "2026-07-11T10:00"),
        make_headline(6, "Agro capta", "2026-07-11T10:00"),
    ]
    desk.deliver(*first_batch)
    desk.run()
    desk.deliver(
        make_headline(7, title_prefix + "IPO", "2026-07-10T10:00"),
        make_headline(4, "Agro capta", "2026-07-11T10:00"),
    )
    desk.run()
    desk.deliver(*first_batch)
    changelog = collect_sorted_rows(
        desk.run().relevant_changes(),
        "delivery",
        "date",
        "tipo",
        "added",
        "retracted",
        "articles",
    )
    assert [(delivery, day.day, *rest) for delivery, day, *rest in changelog] == [
        (1, 11, "Captação", 1, 0, 1),
        (1, 11, "M&A", 1, 0, 1),
        (2, 10, "IPO", 1, 0, 1),
        (2, 11, "Captação", 1, 1, 1),
        (2, 11, "M&A", 0, 1, 0),
    ]


def test_rerun_with_different_config_recovers_from_failure_at_any_table(desk):
    for step, table in enumerate(
        ["article_changes", "current_articles", "count_changes", "article_counts"]
    ):
        desk.deliver(
            make_headline(9 - step, "Agro compra", days_ago(5)),
            make_headline(20 + step, f"Saúde {step}", days_ago(1)),
        )
        with stopping_at(table), pytest.raises(Stopped):
            desk.run()
        outputs = desk.run(
            Clock(days_ago(-step)), rules=[EventRule(1, "compra", "IPO", True)]
        )
    totals_df = (
        outputs.count_changes.read()
        .groupBy("sector_id")
        .agg({"added": "sum", "retracted": "sum"})
    )
    assert collect_sorted_rows(
        totals_df.selectExpr("sector_id", "`sum(added)` - `sum(retracted)`")
    ) == [("agro", 1), ("saude", 4)]


def test_incremental_run_reads_and_labels_only_affected_data(desk, opened, monkeypatch):
    original_classify = article_changes.classify_by_rules
    labelled_seqs = []

    def classify_spy(articles_df, *args):
        labelled_seqs.extend(seq for (seq,) in collect_sorted_rows(articles_df, "seq"))
        return original_classify(articles_df, *args)

    def run_with_tracking(
        clock: Clock = DEFAULT_CLOCK, **config
    ) -> tuple[set, set, list]:
        for tracker in (labelled_seqs, *opened.values()):
            tracker.clear()
        desk.run(clock, **config)
        return opened["headline_log"], opened["current_articles"], labelled_seqs

    monkeypatch.setattr(article_changes, "classify_by_rules", classify_spy)
    old_headlines = [
        make_headline(month, "Agro", f"2026-0{month}-22") for month in (1, 3, 4)
    ] + [make_headline(5, "Saúde", "2026-05-02")]
    desk.deliver(
        *old_headlines,
        *(make_headline(seq, f"Agro {seq}", "2026-07-10") for seq in range(10, 18)),
    )
    desk.run(sectors=[AGRO])
    feed_partition = "20260705"
    assert run_with_tracking(
        sectors=[replace(AGRO, cor="#000000")], rules=EVENT_RULES[::-1]
    ) == (set(), {feed_partition}, [])
    desk.deliver(
        make_headline(30, "Agro", "2026-03-23"),
        make_headline(31, "Sementes", "2026-03-23"),
    )
    assert run_with_tracking(sectors=[AGRO]) == (
        {"20260311"},
        {"20260311", feed_partition},
        [31],
    )
    assert run_with_tracking()[1:] == ({"20260501", feed_partition}, [5])
    assert run_with_tracking(Clock(days_ago(-7))) == (
        {"20260111"},
        {"20260111", "20260501", feed_partition},
        [],
    )
    assert run_with_tracking(Clock(days_ago(-7)), rules=[], names=[])[::2] == (
        set(),
        [],
    )


def test_replay_materializes_articles_once_and_labels_in_single_pass(
    desk, monkeypatch, capsys
):
    original_materialize = article_changes.materialize
    original_changes = article_changes.ArticleRevision.changes
    materialized_dfs = []

    def explain_changes(revision):
        df = original_changes(revision)
        df.explain("formatted")
        return df

    monkeypatch.setattr(
        article_changes,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(article_changes.ArticleRevision, "changes", explain_changes)
    desk.deliver(make_headline(1, "Agro compra", days_ago(5)))
    desk.run(names=[])
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan
    (deduplicated_df,) = materialized_dfs
    assert not {"title", "url"} & set(deduplicated_df.select("before.*").columns)


def test_article_partition_matches_headline_partition(spark):
    articles_df = prepare_articles(
        frame(spark, make_noisy_feed(4, 0), "raw_articles"), DEFAULT_CLOCK
    )
    partitions = collect_sorted_rows(
        articles_df.select(
            article_partition().alias("article"), day_partition().alias("headline")
        )
    )
    assert len(set(partitions)) > 5 and all(
        article_part == headline_part for article_part, headline_part in partitions
    )


def test_published_report_reflects_new_sector_and_advanced_clock(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_articles=make_noisy_feed(3, 0))
    later_clock = Clock(days_ago(-3))
    write_input_file(tmp_path, "sectors", [asdict(AGRO)])
    agro_inputs = Tables(
        spark, str(data_dir), {"sectors": f"{tmp_path}/sectors.parquet"}
    )
    full_inputs = Tables(spark, str(data_dir))
    stream_report(agro_inputs, f"{tmp_path}/kept", DEFAULT_CLOCK, ["news"])
    incremental_run, fresh_run = (
        stream_report(full_inputs, f"{tmp_path}/{name}", later_clock, ["news"])
        for name in ("kept", "fresh")
    )
    assert json.loads(incremental_run.version.body) == json.loads(
        fresh_run.version.body
    )
