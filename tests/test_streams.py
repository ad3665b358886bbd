"""Test that incremental streaming runs match batch results despite late rows, duplicates and failures before writes."""

import shutil
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.jobs.registry_load import load_snapshots, open_registry_table
from sector_signals.plans import feed_sql, streams
from sector_signals.plans.report import stream_report_job
from sector_signals.sources.stored_table import StoredTable, read_stored
from sector_signals.sources.tables import Tables
from sector_signals.streaming.report import stream_report
from sector_signals.streaming.runner import process_available_batches
from sector_signals.streaming.structure import refresh_structure
from tests.awkward_tables import EDGE_CASE_TABLES, COMPANIES, ESTABLISHMENTS
from tests.builders import (
    PREFIX_RULES,
    make_establishment,
    make_company,
    days_ago,
    make_headline,
    write_tables,
)
from tests.support import (
    SQL_STATEMENTS,
    Stopped,
    assert_matches_sql,
    frame,
    write_input_file,
    collect_sorted_rows,
    run_sql,
    stopping_at,
)


@pytest.fixture
def inbox(spark, sample_data, tmp_path) -> Path:
    """Create an input directory with the sample configuration and company names. Tests add the remaining tables."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("sectors", "event_rules", "company_names"):
        shutil.copy(sample_data / "sf0.01" / f"{name}.parquet", input_dir)
    return input_dir


def sample(sample_data: Path, table_name: str, *sort_columns: str) -> pa.Table:
    table = pq.read_table(sample_data / "sf0.01" / f"{table_name}.parquet")
    return table.sort_by([(column, "ascending") for column in sort_columns])


def make_interleaved_batches(table: pa.Table, repeats: int = 0) -> Iterator[pa.Table]:
    """Yield two batches that each span the full time range, so that nearly all rows in the second arrive late."""
    yield table[1::2]
    yield pa.concat_tables([table[::2], table[:repeats]])


def run_with_restart(query, spark, input_dir: Path, table_name: str):
    output_dir = str(input_dir.parent / "out")
    with stopping_at(table_name), pytest.raises(
        (StreamingQueryException, Stopped)
    ) as exc_info:
        query(spark, str(input_dir), output_dir)
    assert "Stopped" in exc_info.exconly()
    return query(spark, str(input_dir), output_dir)


@pytest.mark.parametrize(
    ("query", "last_written"),
    [
        (streams.stream_news_refresh, "current_articles"),
        (streams.stream_daily_counts, "daily_counts"),
        (streams.stream_company_episodes, "company_episodes"),
    ],
)
def test_stream_matches_batch_with_out_of_order_and_duplicate_rows(
    spark, sample_data, inbox, query, last_written
):
    for batch in make_interleaved_batches(
        sample(sample_data, "raw_articles", "seq"), repeats=2000
    ):
        write_input_file(inbox, "raw_articles", batch)
        result_df = run_with_restart(query, spark, inbox, last_written)
    assert_matches_sql(result_df, SQL_STATEMENTS[query.__name__], inbox)


def test_articles_are_stored_exactly_once_including_late_arrivals(
    spark, sample_data, inbox
):
    for batch in make_interleaved_batches(
        sample(sample_data, "raw_articles", "seq"), repeats=2000
    ):
        write_input_file(inbox, "raw_articles", batch)
        stored_rows = collect_sorted_rows(
            run_with_restart(streams.stream_articles, spark, inbox, "feed_articles")
        )
    _, source_rows = run_sql(
        f"SELECT sector_id, fingerprint, seq, date, title FROM ({feed_sql.ARTICLE_COPIES})",
        inbox,
    )
    assert [row[:2] for row in stored_rows] == sorted({row[:2] for row in source_rows})
    assert set(stored_rows) <= set(source_rows)


def test_alerts_are_deduplicated_and_mute_state_survives_restarts(
    spark, sample_data, inbox
):
    sorted_articles = sample(sample_data, "raw_articles", "seen_ts", "seq")
    for batch in (
        sorted_articles[:3000],
        sorted_articles[2500:3100],
        sorted_articles[3000:],
    ):
        write_input_file(inbox, "raw_articles", batch)
        result_df = run_with_restart(
            streams.stream_deal_alerts, spark, inbox, "alert_mutes"
        )
    assert_matches_sql(result_df, SQL_STATEMENTS["stream_deal_alerts"], inbox)


def test_backlog_produces_same_alerts_with_one_file_per_batch(
    spark, sample_data, inbox
):
    for batch in make_interleaved_batches(
        sample(sample_data, "raw_articles", "seq"), repeats=2000
    ):
        write_input_file(inbox, "raw_articles", batch)
    single_file_session = spark.newSession()
    single_file_session.conf.set("spark.sectorSignals.filesPerBatch", "1")
    assert_matches_sql(
        streams.stream_deal_alerts(single_file_session, str(inbox)),
        SQL_STATEMENTS["stream_deal_alerts"],
        inbox,
    )


def test_late_signals_are_quarantined_but_redelivered_signals_are_not(spark, tmp_path):
    first_article = make_headline(1, "Alfa compra", days_ago(5))
    data_dir = write_tables(
        tmp_path / "data",
        raw_articles=[first_article],
        company_names=[("00000001", "Alfa")],
    )
    streams.stream_deal_alerts(spark, str(data_dir), str(tmp_path))
    write_input_file(
        data_dir,
        "raw_articles",
        [first_article, make_headline(2, "Alfa compra", days_ago(50))],
    )
    assert collect_sorted_rows(
        streams.stream_deal_alerts(spark, str(data_dir), str(tmp_path)), "seq"
    ) == [(1,)]
    assert collect_sorted_rows(
        read_stored(spark, f"{tmp_path}/late_signals"), "seq"
    ) == [(2,)]


def test_hits_join_labels_regardless_of_arrival_order(spark, sample_data, inbox):
    pages = sample(sample_data, "article_pages", "page_id")
    replies = sample(sample_data, "label_replies", "batch_id")
    for page_batch, reply_batch in zip(
        make_interleaved_batches(pages, repeats=20), make_interleaved_batches(replies)
    ):
        write_input_file(inbox, "article_pages", page_batch)
        write_input_file(inbox, "label_replies", reply_batch)
        result_df = run_with_restart(
            streams.stream_label_join, spark, inbox, "labelled_hits"
        )
    assert_matches_sql(result_df, SQL_STATEMENTS["stream_label_join"], inbox)


def test_watermarked_stream_persists_state_and_recovers_late_and_future_rows(
    spark, tmp_path
):
    first_batch = [
        make_headline(1, "Agro", days_ago(50)),
        make_headline(2, "Agro sem data", days_ago(50), seendate="?"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_articles=[*first_batch, make_headline(6, "Agro", days_ago(-900))],
    )
    streams.stream_fresh_articles(spark, str(data_dir), str(tmp_path))
    second_batch = [
        make_headline(3, "AGRO!", days_ago(50)),
        make_headline(4, "Agro", days_ago(56)),
        make_headline(5, "Agro", days_ago(70)),
    ]
    write_input_file(data_dir, "raw_articles", second_batch)
    assert collect_sorted_rows(
        streams.stream_fresh_articles(spark, str(data_dir), str(tmp_path)), "seq"
    ) == list(zip([1, 2, 4, 5, 6]))
    assert collect_sorted_rows(
        read_stored(spark, f"{tmp_path}/recovered_articles"), "seq"
    ) == [(5,), (6,)]


def test_news_metrics_update_when_clock_advances_without_new_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_articles=[
            make_headline(seq, "Agro", days_ago(seq)) for seq in (-2, 26, 29)
        ],
    )

    def refresh_agro_sector(clock: Clock) -> tuple:
        return collect_sorted_rows(
            streams.stream_news_refresh(spark, str(data_dir), str(tmp_path), clock)
        )[0]

    assert refresh_agro_sector(DEFAULT_CLOCK) == ("agro", 2, 2, 1, 1.0, "up", [26, 29])
    assert refresh_agro_sector(Clock(days_ago(-7))) == (
        "agro",
        3,
        1,
        1,
        0.0,
        "flat",
        [-2, 26, 29],
    )


def test_batch_replay_is_idempotent(spark, tmp_path):
    for seq in range(2):
        write_input_file(
            tmp_path, "raw_articles", [make_headline(seq, "Agro", days_ago(1))]
        )

    single_file_session = spark.newSession()
    single_file_session.conf.set("spark.sectorSignals.filesPerBatch", "1")

    def run_stream(fail_after_write: bool):
        table = StoredTable(spark, str(tmp_path / "copy"), "seq bigint")

        def append_batch(batch_df, batch_id: int) -> None:
            table.append(batch_df, batch_id=batch_id)
            if fail_after_write:
                raise Stopped

        process_available_batches(
            Tables(single_file_session, str(tmp_path)).stream("raw_articles"),
            table,
            append_batch,
        )
        return table.read()

    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream(fail_after_write=True)
    assert collect_sorted_rows(run_stream(fail_after_write=False)) == [(0,), (1,)]


def test_snapshots_are_loaded_once_regardless_of_arrival_order(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    for is_latest in (True, False):
        write_input_file(
            data_dir,
            "establishments",
            [row for row in ESTABLISHMENTS if (row["data"].month == 7) == is_latest],
        )
        write_input_file(
            data_dir,
            "companies",
            [row for row in COMPANIES if (row["data"].month == 6) != is_latest],
        )
        result_df = streams.stream_structure_refresh(spark, str(data_dir), output_dir)
    assert_matches_sql(result_df, SQL_STATEMENTS["stream_structure_refresh"], data_dir)
    assert (
        open_registry_table(spark, output_dir, "establishments").superseded_folders()
        == []
    )


def test_multipart_snapshot_waits_for_completion_marker_and_reloads_on_change(
    spark, tmp_path
):
    june_rows = [make_establishment(1, snapshot="2026-06-13", opened="2025-07-25")]
    data_dir = write_tables(
        tmp_path / "data",
        establishments=june_rows,
        companies=[make_company("00000001")],
    )

    def refresh_health_sector(clock: Clock = DEFAULT_CLOCK) -> tuple:
        structure_df = streams.stream_structure_refresh(
            spark, str(data_dir), str(tmp_path), clock
        )
        return collect_sorted_rows(
            structure_df.filter("sector_id = 'saude'"), "ativas", "aberturas12m"
        )[0]

    (data_dir / "establishments.parquet" / "_COMPLETE_2026-06-13").touch()
    write_input_file(
        data_dir, "establishments", [make_establishment(1), make_establishment(2)]
    )
    assert [refresh_health_sector(), refresh_health_sector(Clock(days_ago(-30)))] == [
        (1, 1),
        (1, 0),
    ]
    write_input_file(
        data_dir,
        "establishments",
        [make_establishment(3), make_establishment(4), make_establishment(5)],
    )
    (data_dir / "establishments.parquet" / "_COMPLETE_2026-07-11").touch()
    assert refresh_health_sector() == (5, 0)
    write_input_file(data_dir, "establishments", [make_establishment(6)])
    assert refresh_health_sector() == (6, 0)


def test_report_is_published_after_registry_and_news_streams_run_sequentially(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", **EDGE_CASE_TABLES | {"report_versions": []}
    )
    tables = Tables(spark, str(data_dir))
    runs = [
        stream_report(tables, str(tmp_path), DEFAULT_CLOCK, [job])
        for job in ("registry", "news")
    ]
    assert [run.published for run in runs] == [False, True]
    assert_matches_sql(
        stream_report_job(spark, str(data_dir), str(tmp_path)),
        SQL_STATEMENTS["stream_report_job"],
        data_dir,
    )
    assert (tmp_path / "report.json").read_text("utf-8") == runs[1].version.body


def test_structure_refresh_uses_latest_complete_snapshots(spark, tmp_path):
    def load_rows(table_name: str, rows: list[dict]) -> None:
        load_snapshots(frame(spark, rows, table_name), str(tmp_path), table_name)

    def refresh_metrics() -> list[tuple]:
        structure_df = refresh_structure(
            spark, PrefixLookup(PREFIX_RULES[:1]), str(tmp_path), DEFAULT_CLOCK
        )
        metrics = collect_sorted_rows(
            structure_df, "data", "estrutura.ativas", "estrutura.capitalMedio"
        )
        return [
            (snapshot_date.month, active_count, avg_capital)
            for snapshot_date, active_count, avg_capital in metrics
        ]

    assert refresh_metrics() == []
    load_rows(
        "establishments",
        [make_establishment(number, snapshot="2026-06-13") for number in range(3)],
    )
    assert refresh_metrics() == []
    load_rows("companies", [make_company("00000001")])
    with stopping_at("establishments"), pytest.raises(Stopped):
        load_rows("establishments", [make_establishment(1)])
    assert refresh_metrics() == [(6, 3, 100)]
    load_rows("establishments", [make_establishment(1), make_establishment(2)])
    assert refresh_metrics() == [(7, 2, 100)]
    load_rows(
        "companies", [make_company("00000001", capital="7", snapshot="2026-03-14")]
    )
    assert refresh_metrics() == [(7, 2, 100)]
