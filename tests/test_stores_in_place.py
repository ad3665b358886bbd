"""Test that bucketed labels, bucketed snapshots and the release index avoid reshuffling or rereading historical data."""

import json
import os
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from sector_signals.clock import DEFAULT_CLOCK
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.jobs import registry_load
from sector_signals.jobs.latest_labels import LatestLabelStore
from sector_signals.jobs.loaded_structure import join_loaded_companies
from sector_signals.jobs.news_ingest import NewsOptions, store_labelled_articles
from sector_signals.jobs.news_store import NewsStore
from sector_signals.jobs.report_refresh import RegistryOptions, refresh_report
from sector_signals.operators.labels import attach_latest_labels, latest_labels
from sector_signals.plans import steps
from sector_signals.session import clone_session
from sector_signals.sources import releases
from sector_signals.sources.buckets import BucketSpec
from sector_signals.sources.schemas import SCHEMAS
from sector_signals.sources.tables import Tables
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.builders import (
    PREFIX_RULES,
    make_establishment,
    make_company,
    days_ago,
    make_hit,
    make_label,
    make_page,
    make_reply,
    version,
    write_tables,
)
from tests.support import (
    Stopped,
    make_arrow_table,
    parse_utc,
    frame,
    write_input_file,
    collect_sorted_rows,
    stopping_at,
)

JUNE, JULY = date(2026, 6, 13), date(2026, 7, 11)


@pytest.fixture
def unbroadcast(spark):
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def count_exchanges_above_bucket_scans(df: DataFrame) -> list[int]:
    """Return the number of shuffle and broadcast exchanges above each bucketed scan in the physical plan."""

    def visit(node, num_exchanges: int) -> list[int]:
        if node.nodeName().startswith("Scan") and "buckets_" in node.nodeName():
            return [num_exchanges]
        children, num_exchanges = node.children(), num_exchanges + (
            "Exchange" in node.nodeName()
        )
        return [
            count
            for index in range(children.size())
            for count in visit(children.apply(index), num_exchanges)
        ]

    plan = df._jdf.queryExecution().executedPlan()
    return visit(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, 0
    )


def corrupt_data_files(folder: Path) -> None:
    """Overwrite the Parquet files in a folder with zeros, preserving their sizes and timestamps."""
    for path in (path for path in folder.rglob("*.parquet") if path.is_file()):
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_label_store_compacts_generations_without_reshuffling(
    unbroadcast, tmp_path, monkeypatch
):
    original_write = BucketSpec.write
    exchange_counts = []
    folder = str(tmp_path / "it's here")

    def write_spy(bucket_spec, df, *args):
        exchange_counts.extend(count_exchanges_above_bucket_scans(df))
        original_write(bucket_spec, df, *args)

    monkeypatch.setattr(BucketSpec, "write", write_spy)
    for batch_id, (num_titles, age_days) in enumerate(
        [(40, 5), (3, 4), (2, 9), (1, 3), (2, 4)], start=1
    ):
        replies = [
            make_reply(
                batch_id,
                [f"title {number}"],
                [make_label()],
                called_at=days_ago(age_days),
            )
            for number in range(num_titles)
        ]
        LatestLabelStore(unbroadcast, folder).add(
            frame(unbroadcast, replies, "label_replies")
        )
    assert exchange_counts and not any(exchange_counts)

    stored_df = LatestLabelStore(
        clone_session(unbroadcast, {"spark.sql.shuffle.partitions": "5"}), folder
    ).read()
    latest_batch_by_title = dict(
        collect_sorted_rows(latest_labels(stored_df), "title", "batch_id")
    )
    assert latest_batch_by_title == {
        f"title {number}": {0: 4, 1: 5, 2: 2}.get(number, 1) for number in range(40)
    }
    assert count_exchanges_above_bucket_scans(latest_labels(stored_df)) == [0, 0]
    assert not [
        table for table in unbroadcast.catalog.listTables() if not table.isTemporary
    ]


def test_news_job_joins_without_shuffling_labels_and_supports_point_in_time_reads(
    unbroadcast, tmp_path
):
    first_reply = make_reply(1, ["Saúde"], [make_label("IPO")], "2026-07-19T08:00")
    pages = [make_page(1, [make_hit("Saúde", days_ago(3))], "2026-07-19T06:00")]
    data_dir = write_tables(
        tmp_path / "data", article_pages=pages, label_replies=[first_reply]
    )
    output_dir = tmp_path / "out"
    tables = Tables(unbroadcast, str(data_dir))

    def ingest_and_get_type(**options) -> str:
        return store_labelled_articles(
            tables, str(output_dir), DEFAULT_CLOCK, NewsOptions(**options)
        ).first()["tipo"]

    assert ingest_and_get_type() == "IPO"
    write_input_file(
        data_dir,
        "label_replies",
        [make_reply(2, ["Saúde"], [make_label("M&A")], "2026-07-19T09:00")],
    )
    with stopping_at("loaded_replies"), pytest.raises(Stopped):
        ingest_and_get_type()
    assert [
        ingest_and_get_type(),
        ingest_and_get_type(),
        ingest_and_get_type(landed_before=parse_utc("2026-07-19T09:00")),
    ] == ["M&A", "M&A", "IPO"]
    assert len(list(output_dir.glob("latest_labels/manifests/*.json"))) == 3
    news_store = NewsStore(unbroadcast, str(output_dir))
    assert count_exchanges_above_bucket_scans(
        attach_latest_labels(news_store.hits(DEFAULT_CLOCK), news_store.labels(tables))
    ) == [0]


def test_loaded_snapshots_join_without_shuffle_regardless_of_prefix_rules(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **EDGE_CASE_TABLES)
    output_dir = tmp_path / "out"
    registry_load.load_landed_snapshots(Tables(spark, str(data_dir)), str(output_dir))
    snapshot_dates = registry_load.get_latest_snapshot_dates(spark, str(output_dir))
    for rules in (PREFIX_RULES[:1], PREFIX_RULES):
        joined_df = join_loaded_companies(
            spark, str(output_dir), snapshot_dates, PrefixLookup(rules)
        )
        assert count_exchanges_above_bucket_scans(joined_df) == [0, 0]
    assert (
        collect_sorted_rows(joined_df)
        == collect_sorted_rows(steps.join_companies(spark, str(data_dir)))
        != []
    )
    assert len(list(output_dir.glob("*_by_company/manifests/*.json"))) == 2


@pytest.mark.parametrize("load", [False, True])
def test_registry_job_does_not_reread_old_releases(spark, tmp_path, load):
    march = "2026-03-14"
    old_release = {
        "establishments": [make_establishment(1, snapshot=march)],
        "companies": [make_company("00000001", snapshot=march)],
    }
    data_dir = write_tables(
        tmp_path / "data",
        **old_release,
        report_versions=[version(1, [{"id": "saude"}])],
    )

    def refresh_health_sector() -> tuple:
        tables = Tables(spark, str(data_dir))
        options = RegistryOptions(load=load)
        run = refresh_report(
            tables, str(tmp_path / "out"), DEFAULT_CLOCK, ["registry"], registry=options
        )
        structure = json.loads(run.version.body)["setores"][0]["estrutura"]
        return structure["ativas"], structure["capitalMedio"]

    assert refresh_health_sector() == (1, 100)
    for name in old_release:
        corrupt_data_files(data_dir / f"{name}.parquet")
    assert not load or refresh_health_sector() == (1, 100)
    write_input_file(
        data_dir, "establishments", [make_establishment(1), make_establishment(2)]
    )
    write_input_file(data_dir, "companies", [make_company("00000001", capital="300")])
    assert refresh_health_sector() == (2, 300)


def test_snapshot_dates_of_new_files_are_read_from_parquet_footers(
    spark, tmp_path, monkeypatch, capsys
):
    original_date_range = releases.date_range

    def date_range_spy(df):
        df.selectExpr("min(data)", "max(data)").explain("formatted")
        return original_date_range(df)

    monkeypatch.setattr(releases, "date_range", date_range_spy)
    table = make_arrow_table(
        [make_establishment(1), make_establishment(2)], SCHEMAS["establishments"]
    )
    # Reorder the columns so that another date column takes the snapshot date's position in the declared schema.
    write_input_file(
        tmp_path,
        "establishments",
        table.select(table.column_names[3:] + table.column_names[:3]),
    )
    assert list(
        Tables(spark, str(tmp_path)).releases("establishments").snapshots()
    ) == [JULY]
    assert re.search(
        r"PushedAggregation: \[MIN\(data\), MAX\(data\)\]", capsys.readouterr().out
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_release_index_tracks_added_modified_and_removed_files_across_layouts(
    spark, tmp_path
):
    folder = tmp_path / "establishments.parquet"

    def write_release(name: str, *snapshot_dates: date, **options) -> None:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        table = make_arrow_table(
            [make_establishment(1, snapshot=str(day)) for day in snapshot_dates],
            SCHEMAS["establishments"],
        )
        pq.write_table(
            table.drop_columns("data") if "data=" in name else table,
            folder / name,
            **options,
        )

    def get_snapshots_by_month(location: Path = folder) -> dict:
        release_index = Tables(spark, "", {"establishments": str(location)}).releases(
            "establishments", str(tmp_path / "out")
        )
        return {
            day.month: (len(release_index.read([day]).inputFiles()), state)
            for day, state in release_index.snapshots().items()
        }

    write_release("mixed/a 50%.parquet", JUNE, JULY)
    write_release("mixed/b.parquet", JUNE)
    write_release("empty.parquet")
    write_release("no statistics.parquet", JULY, write_statistics=False)
    write_release("data=2026-08-08/c.parquet", JULY)
    write_release("_temporary/d.parquet", date(2026, 9, 12))
    initial_snapshots = get_snapshots_by_month()
    assert {
        month: num_files for month, (num_files, _) in initial_snapshots.items()
    } == {6: 2, 7: 2, 8: 1}
    write_release("mixed/b.parquet", JUNE, JUNE)
    assert {
        month
        for month, state in get_snapshots_by_month().items()
        if state != initial_snapshots[month]
    } == {6}
    (folder / "mixed" / "_SUCCESS").touch()
    assert {
        month
        for month, (_, snapshot) in get_snapshots_by_month().items()
        if snapshot.complete
    } == {6}
    assert list(get_snapshots_by_month(folder / "no*")) == [7]
    assert (
        len(
            json.loads(
                (tmp_path / "out" / "release_index" / "establishments.json").read_text()
            )
        )
        == 1
    )
