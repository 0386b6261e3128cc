"""Every plan with a SQL equivalent must match DuckDB on both realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from porchlight.plans.catalog import PLANS, duckdb_sql
from tests.comparing import assert_same_rows, run_duckdb

# These plans involve approximation, randomness or timing and are tested separately.
PLANS_WITHOUT_SQL = {
    "approx_heavy_searchers",
    "generate_activity",
    "generate_profiles",
    "generate_suppressions",
    "top_up_searches",
    "train_conversion_model",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Provide a future per selected case. Plans run concurrently because each one mostly waits."""

    def run_plan(name, data_dir):
        return PLANS[name](spark, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            run_plan, name, request.getfixturevalue(tables).root
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("audience_threshold_sweep", 48),
        ("eligibility_funnel", 7),
        ("export_tables_csv", 18),
        ("input_quality_report", 4),
        ("scored_campaign_run", 3),
        ("deliver_audience", 0),
        ("score_drift", 0),
        ("stream_latest_scores", 0),
    ],
)
def test_empty_tables_produce_only_fixed_rows(spark, make_tables, name, rows):
    data_dir = make_tables().root
    actual = PLANS[name](spark, data_dir).toArrow()
    assert actual.num_rows == rows
    assert_same_rows(actual, run_duckdb(duckdb_sql(name), data_dir))
