"""Check each job's output against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.errors import RunError
from tablewright.jobs import all_jobs, expected_sql, metrics
from tablewright.jobs.restaurant import get_published_totals, run_restaurant_project
from tablewright.plans import TimeRange
from tests.support import assert_matches_sql, run_duckdb

JOBS = all_jobs()
JOBS_WITH_EXPECTED_SQL = sorted(name for name in JOBS if expected_sql(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data_dir):
    """Run the selected comparisons concurrently, since a single job leaves most cores idle."""

    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, odd_data_dir), expected_sql(name), odd_data_dir
        )

    tests = [t for t in request.session.items if t.function is test_job_matches_its_sql]
    with ThreadPoolExecutor(4) as pool:
        job_names = (test.callspec.params["name"] for test in tests)
        yield {name: pool.submit(compare, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_restaurant_run_resumes_after_failure(spark, data_dir, tmp_path, monkeypatch):
    def run_project():
        return run_restaurant_project(
            spark, data_dir, str(tmp_path), "2024-01-01", "2024-04-01"
        )

    original_write = TimeRange.write

    def write_then_fail(kind, table, batch, run):
        original_write(kind, table, batch, run)
        if table.name.startswith("order_lines__") and run.period.start.month == 3:
            raise OSError("made to stop")

    with monkeypatch.context() as patch:
        patch.setattr(TimeRange, "write", write_then_fail)
        with pytest.raises(RunError) as exc_info:
            run_project()

    production, rerun_loads = run_project()
    incomplete_models = {"order_lines", *exc_info.value.held_back}
    assert {load.model for load in rerun_loads} - incomplete_models == {"demographics"}
    assert {
        load.period.start.month for load in rerun_loads if load.model == "order_lines"
    } == {3}
    totals_df = get_published_totals(production)
    assert_matches_sql(totals_df, expected_sql("restaurant_project_run"), data_dir)

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    run_project()
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_duckdb(
        """
        SELECT 'day', event_date, count(*), count(DISTINCT customer_id)
        FROM dine_orders GROUP BY 2
        UNION ALL
        SELECT 'month', date_trunc('month', event_date)::DATE, count(*), count(DISTINCT customer_id)
        FROM dine_orders GROUP BY 2
        UNION ALL
        SELECT 'all', min(event_date), count(*), count(DISTINCT customer_id) FROM dine_orders
        """,
        data_dir,
    )
    expected = {
        row[:3]: row[3]
        for row in zip(*(column.to_pylist() for column in exact.columns))
    }
    approx_rows = metrics.approx_distinct_metric(spark, data_dir).collect()
    assert sorted(row[:3] for row in approx_rows) == sorted(expected)
    for row in approx_rows:
        assert row.customers == pytest.approx(expected[row[:3]], rel=0.05, abs=2)
