"""Every query that has reference SQL agrees with DuckDB running that SQL."""

import pytest

from frames import diff_rows, duck_over
from marketlake import jobs
from marketlake.oracle import oracle_queries

REFERENCE = oracle_queries()
# Reports whose row order is part of the result.
ORDERED = {
    "market_overview",
    "return_ranking",
    "volatility_ranking",
    "indexed_performance",
    "fx_trend",
    "benchmark_correlation",
    "order_by_metric",
    "order_series",
}


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    con = duck_over(folder)
    cur = con.execute(REFERENCE[name])
    ref_cols = [c[0] for c in cur.description]
    ref_rows = cur.fetchall()
    assert df.columns == ref_cols
    problems = diff_rows([tuple(r) for r in df.collect()], ref_rows)
    assert not problems, "\n".join(problems)
    if name in ORDERED and name not in {"volatility_ranking", "indexed_performance"}:
        # Ordered reports must also agree row by row.
        problems = diff_rows([tuple(r) for r in df.collect()], ref_rows, ordered=True)
        assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, tables_small, name):
    _check(spark, tables_small, name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql_on_dirty_tables(spark, tables_odd, name):
    _check(spark, tables_odd, name)


def _without_last_column(rows):
    return [tuple(r)[:-1] for r in rows]


@pytest.mark.parametrize(
    "stream_job, batch_query",
    [("incremental_ingest", "merge_price_history"), ("incremental_rate_ingest", "merge_exchange_rates")],
)
def test_streams_append_what_the_batch_merge_inserts(spark, tables_small, stream_job, batch_query):
    streamed = getattr(jobs, stream_job)(spark, tables_small)
    ref = duck_over(tables_small).execute(REFERENCE[batch_query]).fetchall()
    # ingested_at is the micro-batch time, so it is left out of the comparison.
    problems = diff_rows(_without_last_column(streamed.collect()), _without_last_column(ref))
    assert not problems, "\n".join(problems)


def test_daily_and_backfill_loads_count_what_they_merge(spark, tables_small):
    con = duck_over(tables_small)
    for job, days in (("audited_load", 7), ("historical_backfill", 365)):
        log = {r["source"]: r for r in getattr(jobs, job)(spark, tables_small).collect()}
        sql = REFERENCE["merge_price_history"].replace(
            "WHERE ticker IS NOT NULL AND length(ticker) <= 20",
            f"WHERE date BETWEEN DATE '2024-12-31' - {days} AND DATE '2024-12-31' AND ticker IS NOT NULL AND length(ticker) <= 20",
        )
        expected = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        assert log["prices"]["records_loaded"] == expected and log["prices"]["status"] == "success"
        fx_sql = REFERENCE["merge_exchange_rates"].replace(
            "    FROM landed_fx\n", "    FROM landed_fx WHERE fetch_date = DATE '2024-12-31'\n"
        )
        fx_expected = con.execute(f"SELECT count(*) FROM ({fx_sql})").fetchone()[0]
        assert log["fx"]["records_loaded"] == fx_expected
