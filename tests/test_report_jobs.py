"""Tests for report publishing: idempotency, restarts, concurrent jobs and the CLI."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from sector_signals import cli
from sector_signals.clock import DEFAULT_CLOCK
from sector_signals.jobs.news_ingest import NewsOptions
from sector_signals.jobs.report_refresh import (
    NEWS,
    REGISTRY,
    NoReportError,
    RefreshResult,
    open_report_store,
    refresh_report,
)
from sector_signals.operators import report
from sector_signals.operators.report_history import find_format_violations
from sector_signals.sources.tables import Tables
from tests.awkward_tables import EDGE_CASE_TABLES, REPORT_VERSIONS
from tests.builders import version, write_tables
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("data"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def full_report(spark, data, tmp_path_factory) -> dict:
    return json.loads(
        run_refresh(
            spark, data, tmp_path_factory.mktemp("out"), NEWS, REGISTRY
        ).version.body
    )


def run_refresh(
    spark, data: Path, output_dir: Path, *jobs: str, **options
) -> RefreshResult:
    return refresh_report(
        Tables(spark, str(data)), str(output_dir), DEFAULT_CLOCK, jobs, **options
    )


def test_separate_runs_match_combined_run_and_rerun_is_idempotent(
    spark, data, tmp_path, full_report
):
    runs = [
        run_refresh(spark, data, tmp_path, *jobs)
        for jobs in ([NEWS], [REGISTRY], [NEWS, REGISTRY])
    ]
    assert [(run.version.version_id, run.published) for run in runs] == [
        (8, True),
        (9, True),
        (9, False),
    ]
    assert json.loads(runs[-1].version.body) == full_report
    versions_df = open_report_store(Tables(spark, str(data)), str(tmp_path)).versions()
    assert collect_sorted_rows(versions_df, "job", "committed_at") == [
        ("news", DEFAULT_CLOCK.now),
        ("registry", DEFAULT_CLOCK.now),
    ]


def test_concurrent_jobs_do_not_lose_updates(
    spark, data, tmp_path, full_report, monkeypatch
):
    original_merge = report.merge_structure
    concurrent_runs = []

    def merge_after_concurrent_commit(previous, structure):
        if not concurrent_runs:
            concurrent_runs.append(run_refresh(spark, data, tmp_path, NEWS))
        return original_merge(previous, structure)

    monkeypatch.setattr(report, "merge_structure", merge_after_concurrent_commit)
    assert (
        json.loads(run_refresh(spark, data, tmp_path, REGISTRY).version.body)
        == full_report
    )


def test_registry_job_updates_only_structure_and_reports_skipped_sectors(
    spark, data, tmp_path
):
    run = run_refresh(spark, data, tmp_path, REGISTRY)
    actual = json.loads(run.version.body)
    expected = json.loads(REPORT_VERSIONS[-1]["body"])
    assert actual["setores"][1].pop("estrutura") != expected["setores"][1].pop(
        "estrutura"
    )
    assert actual == expected
    assert run.skipped_sectors == ["agro", "naval"]


@pytest.mark.parametrize(
    "versions", [[], [version(1, [{"id": "saude", "teses": [1]}]), version(2, "{")]]
)
def test_only_news_job_can_run_without_readable_report(spark, tmp_path, versions):
    data = write_tables(tmp_path / "data", report_versions=versions)
    with pytest.raises(NoReportError):
        run_refresh(spark, data, tmp_path, REGISTRY)
    new_version = run_refresh(spark, data, tmp_path, NEWS).version
    first_sector = json.loads(new_version.body)["setores"][0]
    assert (
        first_sector["id"],
        first_sector["estrutura"],
        first_sector["fonteSetorial"],
        first_sector["teses"],
    ) == ("saude", {}, {}, [])
    assert collect_sorted_rows(find_format_violations(new_version.frame(spark))) == []


def test_failed_run_publishes_nothing(spark, data, tmp_path):
    tables = Tables(spark, str(data), {"companies": str(tmp_path / "absent")})
    with pytest.raises(FileNotFoundError, match="no companies table"):
        refresh_report(tables, str(tmp_path), DEFAULT_CLOCK)
    assert (
        open_report_store(tables, str(tmp_path)).latest().body
        == REPORT_VERSIONS[-1]["body"]
    )


def test_news_job_calls_labeller_and_recovers_after_outage(spark, data, tmp_path):
    def refresh_and_get_event_types(labeller) -> list[str]:
        run = run_refresh(spark, data, tmp_path, NEWS, news=NewsOptions(labeller))
        return list(json.loads(run.version.body)["setores"][0]["news"]["eventos"])

    assert refresh_and_get_event_types(lambda titles: 1 / 0) == ["Tese"]
    assert refresh_and_get_event_types(
        lambda titles: json.dumps([{"tipo": "IPO"}] * len(titles))
    ) == ["IPO"]


def test_registry_source_comes_from_last_entry_of_first_sector(spark, tmp_path):
    entries = [{"id": "x", "estrutura": {"fonte": source}} for source in ("old", "new")]
    data = write_tables(
        tmp_path / "data", report_versions=[version(1, [*entries, {"id": "saude"}])]
    )
    assert (
        json.loads(run_refresh(spark, data, tmp_path, REGISTRY).version.body)["meta"][
            "baseCNPJ"
        ]
        == "new"
    )


def test_report_matches_frontend_schema(full_report):
    assert full_report["meta"] == {
        "geradoEm": "20/07/2026",
        "janela": "últimos 30 dias",
        "baseCNPJ": "RFB/CNPJ · jul/2026",
        "fonteNoticias": "GDELT DOC API · backfill 180d",
    }
    assert [entry["id"] for entry in full_report["setores"]] == [
        "saude",
        "agro",
        "tech",
        "escolas",
    ]
    agro = full_report["setores"][1]
    assert agro["news"]["serie"] == [
        ["fev", 0],
        ["mar", 0],
        ["abr", 1],
        ["mai", 0],
        ["jun", 0],
        ["jul", 0],
    ]
    assert agro["feed"] == [["11/04", "a.example", "Cheia", "Tese", [], ""]]
    assert agro["estrutura"]["cnae"] == [
        ["01.1x", "Lavouras d'água", 2, 0, 0],
        ["86.30", "Veterinária", 1, 1, 0],
    ]


def test_cli_resumes_from_and_overwrites_report_file(
    spark, data, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    report_path = tmp_path / "report.json"
    report_path.write_text(
        json.dumps({"setores": [{"id": "agro", "teses": ["irrigação 😀"]}]})
    )
    common_args = [
        "--data",
        str(data),
        "--out",
        str(tmp_path / "out"),
        "--now",
        "2026-07-20T06:00",
    ]

    assert (
        cli.main(
            [
                "refresh",
                *common_args,
                "--only",
                "registry",
                "--previous",
                str(report_path),
                "--export",
                str(report_path),
            ]
        )
        == 0
    )
    assert "irrigação 😀" in report_path.read_text("utf-8")
    assert (
        json.loads(report_path.read_bytes())["setores"][0]["estrutura"]["ativas"] == 3
    )
    assert (
        cli.main(["refresh", *common_args, "--table", f"sectors={tmp_path}/absent"])
        == 1
    )
    assert cli.main(["query", "snapshot_provenance", *common_args]) == 0
    assert "jul/2026" in capsys.readouterr().out


def test_non_utf8_jvm_charset_fails_without_publishing(data, tmp_path):
    args = [
        "refresh",
        "--only",
        "news",
        "--master",
        "local[1]",
        "--data",
        str(data),
        "--out",
        str(tmp_path),
    ]
    process = subprocess.run(
        [sys.executable, "-m", "sector_signals", *args],
        cwd=Path(cli.__file__).parents[1],
        env=os.environ | {"JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        capture_output=True,
        timeout=300,
    )
    assert (
        process.returncode != 0 and b"default charset must be UTF-8" in process.stderr
    )
    assert not (tmp_path / "reports").exists()
