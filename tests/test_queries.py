"""Compare each built-in query with its reference SQL and check its plan for operators that scale poorly."""

import importlib
import pkgutil

import pytest

import landfall.queries
from landfall.queries import extraction, reports, reports_sql, series, summaries
from tests.compare import assert_matches_sql, connect, collect_rows


def _discover_sql_queries():
    for module_info in pkgutil.iter_modules(
        landfall.queries.__path__, "landfall.queries."
    ):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "shared_sql"
        ):
            sql_module = importlib.import_module(module_info.name)
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, query in vars(query_module).items():
                defined_in_module = (
                    getattr(query, "__module__", None) == query_module.__name__
                )
                if (
                    defined_in_module
                    and not name.startswith("_")
                    and hasattr(sql_module, name.upper())
                ):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.fixture(scope="module")
def duck(landing):
    return connect(landing)


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(("query", "sql"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(spark, landing, duck, plan, query, sql):
    result_df = query(spark, landing)
    physical_plan = plan(result_df)
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "EvalPython")
        if operator in physical_plan
    ]
    assert_matches_sql(result_df, duck, sql)


def test_approximate_user_counts_are_within_tolerance(spark, landing, duck):
    exact_counts = {
        row[:3]: row[3] for row in duck.sql(reports_sql.EXACT_USERS).fetchall()
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_rows(reports.report_users_approx(spark, landing))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_latest_state_deduplicates_before_shuffle_and_prunes_columns(
    spark, landing, plan
):
    physical_plan = plan(summaries.top_recent(spark, landing))
    assert "row_number(), 1, Partial" in physical_plan
    assert "reactions" not in physical_plan


def test_time_filters_are_pushed_down_to_scan(spark, landing, plan):
    assert "GreaterThanOrEqual(reading_time" in plan(series.series_plot(spark, landing))
    assert "GreaterThan(updated_at" in plan(extraction.limit_batch(spark, landing))
