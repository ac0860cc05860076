"""Compare every report that has a SQL equivalent with that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowsieve.plans.index import REPORTS
from rowsieve.plans.sql import load_statements
from tests.support import assert_matches_sql, paths_for_large_data, get_physical_plan

STATEMENTS = load_statements()

# These have no SQL equivalent; test_estimates.py, test_catalog.py and test_json.py cover them.
REPORTS_WITHOUT_SQL = {
    "approx_key_distinctness",
    "catalog_rule_dry_run",
    "cross_column_rule_discovery",
    "json_drift_repair",
    "json_evolving_load",
    "review_reject_model",
    "sampled_compliance_estimate",
}


@pytest.fixture(scope="module")
def compare_all(spark, request):
    """Compare the selected reports concurrently, since query planning dominates on small tables.

    The returned function maps each report name to a future, which raises on a mismatch and
    otherwise holds the result DataFrame and its row count.
    """
    selected_reports = {
        item.callspec.params["name"]
        for item in request.session.items
        if "compare_all" in item.fixturenames
    }

    def run_comparisons(data_dir):
        def compare_report(name):
            result_df = REPORTS[name](spark, str(data_dir))
            return result_df, assert_matches_sql(result_df, data_dir, STATEMENTS[name])

        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(compare_report, name)
                for name in sorted(selected_reports)
            }

    return run_comparisons


@pytest.fixture(scope="module")
def on_sample_feeds(compare_all, sample_data):
    return compare_all(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def on_empty_tables(compare_all, empty_data):
    return compare_all(empty_data)


@pytest.fixture(scope="module")
def on_odd_tables(spark, compare_all, odd_data):
    with paths_for_large_data(spark):
        return compare_all(odd_data)


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_sql_on_sample_feeds(on_sample_feeds, name):
    on_sample_feeds[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_sql_on_edge_cases_with_large_data_code_paths(
    on_odd_tables, name
):
    result_df, n_rows = on_odd_tables[name].result()
    assert n_rows > 0

    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "EvalPython")
        if operator in plan
    ]
