"""Physical plan shape: the properties that keep the jobs cheap at scale."""

import contextlib
import io

import pytest

from marketlake import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _shuffles(text: str) -> int:
    return sum(1 for line in text.splitlines() if line.strip().startswith("(") and "Exchange" in line and "Broadcast" not in line and "Reused" not in line)


def test_daily_mart_limits_copies_before_its_two_shuffles(spark, tables_small):
    text = plan_text(jobs._daily(jobs._tables(spark, tables_small)))
    # One shuffle on (ticker, date) for de-duplication, one on ticker for the windows.
    assert _shuffles(text) == 2
    assert "WindowGroupLimit" in text and "Partial" in text


def test_currency_mart_has_no_nested_loop_join(spark, tables_small):
    t = jobs._tables(spark, tables_small)
    text = plan_text(jobs._currency_impact(t))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_summary_over_the_written_daily_mart_needs_no_shuffle(spark, tables_small):
    from marketlake.operators import quality
    from marketlake.plans import marts

    t = jobs._tables(spark, tables_small)
    daily = jobs._warehouse(spark, tables_small).write_mart("mart_daily_performance", jobs._daily(t), **marts.DAILY_LAYOUT)
    summary = plan_text(marts.mart_executive_summary(daily, t.instruments, "2025-01-01 00:00:00"))
    assert "Bucketed: true" in summary
    assert _shuffles(summary) == 0
    assert _shuffles(plan_text(quality.check_unique_combination(daily, ("ticker", "price_date")))) == 0


@pytest.mark.parametrize(
    "name",
    [
        "mart_currency_impact",
        "usd_daily_performance",
        "benchmark_correlation",
        "quality_report",
        "parse_fx_payloads",
        "load_counts",
        "indexed_performance",
    ],
)
def test_no_python_in_plans(spark, tables_small, name):
    text = plan_text(getattr(jobs, name)(spark, tables_small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in text


def test_ingest_window_filter_reaches_the_scan(spark, tables_small):
    text = plan_text(jobs.select_ingest_window(spark, tables_small))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "ts" in line]
    assert scan and "GreaterThanOrEqual(ts" in scan[0] and "LessThan(ts" in scan[0]


def test_scans_read_only_needed_columns(spark, tables_small):
    text = plan_text(jobs.fx_trend(spark, tables_small))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("ingested_at" not in line for line in schemas)
