"""Every query with a SQL equivalent returns the same rows as DuckDB on sample, edge-case and empty tables."""

import pytest

from sector_signals.plans.catalog import QUERIES
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.builders import write_tables
from tests.support import (
    LOW_THRESHOLDS,
    SQL_STATEMENTS,
    assert_matches_sql,
    run_checks_in_background,
)

# Queries that choose an execution strategy based on input size or skew.
ADAPTIVE_QUERIES = """
    archive_entities capital_percentiles classify_headlines company_mentions company_momentum company_name_linking
    deal_flow deal_networks distress_exposure near_duplicate_headlines organization_pairs rolling_dedup_48h
    source_lead_lag story_clusters stream_deal_alerts target_screen merger_overlap
""".split()


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_data, tmp_path_factory):
    data_dirs = {
        "sample": sample_data / "sf0.01",
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"),
            report_versions=EDGE_CASE_TABLES["report_versions"][4:5],
        ),
    }

    low_threshold_session = spark.newSession()
    for key, value in LOW_THRESHOLDS.items():
        low_threshold_session.conf.set(key, value)

    def check_query(name: str, tables: str, large: bool = False) -> None:
        result_df = QUERIES[name](
            low_threshold_session if large else spark, str(data_dirs[tables])
        )
        if name in SQL_STATEMENTS:
            assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dirs[tables])
        else:
            result_df.toArrow()

    # Warm up first: PySpark initializes foreachBatch support on first use, and that setup is not thread-safe.
    check_query("stream_articles", "empty")
    yield from run_checks_in_background(request, check_query)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward", "empty", "sample"])
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes(name=name, tables=tables)


@pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
@pytest.mark.parametrize(("tables", "large"), [("sample", True)])
def test_large_input_strategy_matches_reference_sql(outcomes, name, tables, large):
    outcomes(name=name, tables=tables, large=large)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_reference_sql_runs_on_edge_case_and_empty_tables(
    outcomes, name, tables
):
    outcomes(name=name, tables=tables)
