"""Tests for the registry pipeline against manually calculated results."""

import json
from datetime import date

import pyarrow as pa
import pytest

from sector_signals.clock import DEFAULT_CLOCK
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.jobs import registry_load
from sector_signals.jobs.report_refresh import RegistryOptions, refresh_report
from sector_signals.operators import registry, structure
from sector_signals.plans import registry_sql
from sector_signals.plans.registry import company_changes, establishment_versions
from sector_signals.sources.releases import MissingColumnsError
from sector_signals.sources.schemas import SCHEMAS
from sector_signals.sources.tables import Tables
from tests.awkward_tables import ESTABLISHMENTS
from tests.builders import (
    PREFIX_RULES,
    make_establishment,
    make_company,
    version,
    write_tables,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    frame,
    write_input_file,
    collect_sorted_rows,
)


def get_health_sector_structure(
    spark, establishments: list[dict], companies: list[dict]
) -> dict:
    structure_df = structure.build_sector_structure(
        registry.latest_snapshot(
            registry.normalize_establishments(
                frame(spark, establishments, "establishments")
            )
        ),
        registry.latest_snapshot(
            registry.normalize_companies(frame(spark, companies, "companies"))
        ),
        PrefixLookup(PREFIX_RULES),
        DEFAULT_CLOCK,
    )
    return dict(collect_sorted_rows(structure_df))["saude"]


def test_mean_capital_weights_each_size_code_variant_by_total_row_count(spark):
    size_capital_pairs = [
        ("1", "100"),
        ("1", None),
        ("1", None),
        ("01", "400"),
        ("5", "1000"),
        ("3", None),
    ]
    companies = [
        make_company(str(key), size, capital)
        for key, (size, capital) in enumerate(size_capital_pairs)
    ]
    actual = get_health_sector_structure(
        spark, [make_establishment(key, str(key)) for key in range(6)], companies
    )
    assert (actual["capitalMedio"], actual["porte"]) == (
        340,
        {"ME": 0.67, "EPP": 0.17, "DEMAIS": 0.17},
    )


def test_aggregates_per_establishment_and_counts_unmatched_ones_as_active(spark):
    establishments = [
        make_establishment(establishment_id, company_id)
        for establishment_id, company_id in enumerate("aaabc")
    ] + [make_establishment(9, "a", "2026-06-13")]
    actual = get_health_sector_structure(
        spark, establishments, [make_company("a"), make_company("b", capital="500")]
    )
    assert (actual["ativas"], actual["capitalMedio"], actual["fonte"]) == (
        5,
        200,
        "RFB/CNPJ · jul/2026",
    )


def test_counts_openings_since_one_year_before_run_regardless_of_status(spark):
    establishments = [
        make_establishment(1, opened="2025-07-19", status="02"),
        make_establishment(2, opened="2025-07-20", status="8", since="2025-07-20"),
        make_establishment(3, opened="2026-12-01"),
    ]
    (bucket,) = get_health_sector_structure(spark, establishments, [])["cnae"]
    assert bucket == {
        "code": "86.10",
        "label": "Internação",
        "ativas": 1,
        "aberturas": 2,
        "baixas": 1,
    }


def test_empty_registry_returns_zeros(spark):
    actual = get_health_sector_structure(spark, [], [])
    assert (
        actual["fonte"],
        actual["ativas"],
        actual["capitalMedio"],
        actual["cnae"],
    ) == ("RFB/CNPJ · n.d.", 0, 0, [])


def test_loads_release_with_numeric_codes(spark, tmp_path):
    def write_numeric_release(
        table_name: str, row: dict, **numeric_values: float
    ) -> None:
        columns = (
            make_arrow_table([row], SCHEMAS[table_name]).select(list(row)).to_pydict()
        )
        write_input_file(
            tmp_path,
            table_name,
            pa.table(
                columns | {column: [value] for column, value in numeric_values.items()}
            ),
        )

    write_numeric_release(
        "establishments",
        make_establishment(1),
        cnae_fiscal_principal=111301,
        situacao_cadastral=2,
    )
    write_numeric_release(
        "companies",
        make_company("unused"),
        cnpj_basico=1,
        porte=1.0,
        capital_social=1.5e7,
    )
    output_dir = str(tmp_path / "out")
    quality_metrics_df = registry_load.load_registry(
        Tables(spark, str(tmp_path)), output_dir
    )
    assert {
        measure
        for measure, n in collect_sorted_rows(quality_metrics_df, "measure", "n")
        if n
    } == {"rows", "padded_code"}
    establishments_df = registry_load.open_registry_table(
        spark, output_dir, "establishments"
    ).read()
    companies_df = registry_load.open_registry_table(
        spark, output_dir, "companies"
    ).read()
    assert collect_sorted_rows(
        establishments_df, "activity", "status", "nome_fantasia"
    ) == [("0111301", "2", None)]
    assert collect_sorted_rows(companies_df, "cnpj_basico", "porte", "capital") == [
        ("00000001", "1", 1.5e7)
    ]


def test_reads_release_from_catalog_regardless_of_file_format(spark, tmp_path):
    (tmp_path / "release.csv").write_text(
        "data,cnpj_basico,porte,capital_social\n2026-06-13,42,3,1500.5\n"
    )
    spark.read.csv(
        str(tmp_path), header=True, inferSchema=True
    ).createOrReplaceTempView("csv_release")
    companies_df = Tables(
        spark, str(tmp_path), {"companies": "table:csv_release"}
    ).read_release("companies")
    assert collect_sorted_rows(companies_df) == [
        ("00000042", date(2026, 6, 13), "3", "1500.5", None)
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    write_input_file(
        tmp_path,
        "companies",
        make_arrow_table([make_company("a")], SCHEMAS["companies"]).drop_columns(
            "porte"
        ),
    )
    with pytest.raises(MissingColumnsError, match="lacks: porte"):
        Tables(spark, str(tmp_path)).read_release("companies")


def test_reloading_a_snapshot_replaces_only_that_snapshot(spark, tmp_path):
    for release in (
        [make_company("a", snapshot="2026-03-14"), make_company("b")],
        [make_company("c")],
    ):
        table = registry_load.load_snapshots(
            frame(spark, release, "companies"), str(tmp_path), "companies"
        )
    assert collect_sorted_rows(table.read(), "cnpj_basico", "data") == [
        ("a", date(2026, 3, 14)),
        ("c", date(2026, 6, 13)),
    ]


def test_incremental_snapshot_merges_produce_full_history(spark, tmp_path):
    def merge_snapshot(rows: list[dict]):
        normalized_df = registry.normalize_establishments(
            frame(spark, rows, "establishments")
        )
        return registry_load.update_version_history(
            normalized_df, str(tmp_path / "out")
        )

    snapshot_dates = sorted({row["data"] for row in ESTABLISHMENTS})
    for snapshot_date in (*snapshot_dates, snapshot_dates[-1]):
        history_df = merge_snapshot(
            [row for row in ESTABLISHMENTS if row["data"] == snapshot_date]
        )
    data_dir = write_tables(tmp_path / "data", establishments=ESTABLISHMENTS)
    assert_matches_sql(history_df, registry_sql.ESTABLISHMENT_VERSIONS, data_dir)
    with pytest.raises(ValueError, match="precedes"):
        merge_snapshot([make_establishment(1, snapshot="2026-05-09")])


def test_report_and_queries_read_mixed_string_and_numeric_releases(spark, tmp_path):
    establishments = [
        make_establishment(1, snapshot="2026-03-14"),
        make_establishment(1),
        make_establishment(2),
    ]
    string_release = [make_company("00000001", snapshot="2026-03-14")]
    report_versions = [version(1, [{"id": "saude"}])]
    data_dir = write_tables(
        tmp_path / "data",
        establishments=establishments,
        companies=string_release,
        report_versions=report_versions,
    )
    numeric_columns = {
        "cnpj_basico": [1, 123456789],
        "porte": [3.0, 1.5],
        "capital_social": [250.0, None],
    }
    write_input_file(
        data_dir,
        "companies",
        pa.table(numeric_columns | {"data": [date(2026, 6, 13)] * 2}),
    )
    tables = Tables(spark, str(data_dir))
    output_dir = str(tmp_path / "out")
    sizes = collect_sorted_rows(
        tables.read_release("companies"), "cnpj_basico", "porte"
    )
    assert sizes == [("00000001", "1"), ("00000001", "3"), ("123456789", "1.5")]

    def refresh_health_sector_metrics(**options) -> tuple:
        run = refresh_report(
            tables,
            output_dir,
            DEFAULT_CLOCK,
            ["registry"],
            registry=RegistryOptions(**options),
        )
        sector_structure = json.loads(run.version.body)["setores"][0]["estrutura"]
        return sector_structure["ativas"], sector_structure["capitalMedio"]

    assert refresh_health_sector_metrics(load=True) == (2, 250)
    assert refresh_health_sector_metrics(load=True, until=date(2026, 6, 13)) == (1, 250)
    assert refresh_health_sector_metrics(
        snapshots={"companies": date(2026, 3, 14)}
    ) == (2, 100)
    assert (
        registry_load.open_registry_table(spark, output_dir, "companies").version == 1
    )
    assert (
        collect_sorted_rows(company_changes(spark, output_dir))
        == collect_sorted_rows(company_changes(spark, str(data_dir)))
        != []
    )
    with pytest.raises(FileNotFoundError, match="no companies snapshot of 2026-01-01"):
        refresh_health_sector_metrics(snapshots={"companies": date(2026, 1, 1)})


def test_rebuilds_history_when_files_are_added_to_merged_snapshot(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        establishments=[
            make_establishment(1, snapshot="2026-06-13"),
            make_establishment(1),
        ],
    )
    establishment_versions(spark, str(data_dir), str(tmp_path))
    write_input_file(
        data_dir, "establishments", [make_establishment(2, snapshot="2026-06-13")]
    )
    history_df = establishment_versions(spark, str(data_dir), str(tmp_path))
    assert collect_sorted_rows(history_df, "establishment_id", "valid_to") == [
        (1, None),
        (2, date(2026, 7, 11)),
    ]
