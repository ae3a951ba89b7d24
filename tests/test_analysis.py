"""Drawdowns, the ranking's backtest, restatements and delivery lags, worked out
by hand. All tickers, prices and deliveries are made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from builders import d
from marketlake import schemas
from marketlake.plans import analysis, monitoring


def closes(spark, series):
    """Daily rows of each ticker from 1 March 2024 on; None leaves a day out."""
    rows = [(t, d("2024-03-01") + dt.timedelta(i), c) for t, cs in series.items() for i, c in enumerate(cs) if c is not None]
    return spark.createDataFrame(rows, "ticker string, price_date date, close_price double")


def test_drawdowns_start_at_a_peak_and_end_with_recovery(spark):
    nan, inf = float("nan"), float("inf")
    series = {"A": [10.0, 8.0, None, 6.0, 6.0, 10.0, 9.0], "RISING": [1.0, 1.0, 2.0], "ODD": [inf, 4.0, nan, 0.0, -1.0, 3.0, 5.0], "ONE": [7.0]}
    found = sorted(tuple(x) for x in analysis.drawdown_history(closes(spark, series)).collect() if x.recovery_date)
    assert found == [
        ("A", d("2024-03-01"), 10.0, d("2024-03-04"), 6.0, d("2024-03-06"), 3, -40.0),
        ("ODD", d("2024-03-02"), 4.0, d("2024-03-06"), 3.0, d("2024-03-07"), 1, -25.0),
    ]
    (last,) = analysis.drawdown_history(closes(spark, series)).where("recovery_date is null").collect()
    assert tuple(last) == ("A", d("2024-03-06"), 10.0, d("2024-03-07"), 9.0, None, 1, pytest.approx(-10.0))


def test_equal_returns_share_a_decile_and_later_prices_move_none(spark):
    # T0 to T9 gain 0, 0, 2, 3, ... 9 % in the 30 days to 30 April; T9 has no row in May.
    gains = [0, 0, *range(2, 10)]
    rows = [(f"T{i}", d(day), c) for i, g in enumerate(gains) for day, c in (("2024-03-31", 100.0), ("2024-04-30", 100.0 + g))]

    def deciles(may):
        daily = spark.createDataFrame(rows + [(f"T{i}", d("2024-05-02"), may) for i in range(9)], "ticker string, price_date date, close_price double")
        usd = daily.withColumnRenamed("close_price", "close_usd")
        benchmark = spark.createDataFrame([("T0",)], "ticker string")
        return {x.decile: x for x in analysis.ranking_backtest(daily, usd, benchmark).where("month = '2024-04-01'").collect()}

    found = deciles(150.0)
    assert {k: x.members for k, x in found.items()} == {**{k: 1 for k in range(1, 9)}, 9: 2}
    assert (found[1].followed, found[1].mean_return_30d, found[1].mean_next_return) == (0, 9.0, None)
    assert (found[9].followed, found[9].mean_return_30d, found[9].mean_next_return) == (2, 0.0, 50.0)
    assert found[2].mean_next_return == pytest.approx((150 - 108) / 108 * 100)
    assert {x.benchmark_next_return for x in found.values()} == {50.0}
    assert {k: x.members for k, x in deciles(1.0).items()} == {k: x.members for k, x in found.items()}


def test_only_changed_closes_and_returns_are_listed(spark):
    columns = "ticker string, price_date date, close_price double, daily_return_pct double, rolling_30d_volatility double"
    nan = float("nan")
    day = [d(f"2024-03-0{i}") for i in range(1, 8)]
    before = [("A", day[0], 1.0, None, None), ("A", day[1], 2.0, 100.0, 1.0), ("A", day[2], 3.0, 50.0, 2.0), ("A", day[3], nan, nan, 2.0), ("A", day[4], 5.0, None, 2.0)]
    after = [("A", day[0], 1.0, None, None), ("A", day[1], 2.5, 150.0, 1.5), ("A", day[2], 3.0, 50.0, 2.5), ("A", day[3], nan, nan, 3.0), ("a", day[4], 5.0, None, 2.0)]
    found = analysis.restatement_impact(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns)).collect()
    assert {tuple(x) for x in found} == {
        ("A", day[1], "changed", 2.0, 2.5, 100.0, 150.0, 1.0, 1.5),
        ("A", day[4], "removed", 5.0, None, None, None, 2.0, None),
        ("a", day[4], "added", None, 5.0, None, None, None, 2.0),
    }


def test_bars_settle_with_their_last_change(spark):
    def bar(day, landed, close):
        return ("A", "A", d(day), None, None, None, close, 5, dt.datetime.fromisoformat(landed).replace(tzinfo=dt.timezone.utc))

    rows = [
        bar("2024-03-01", "2024-03-04T22:00:00", 9.0),  # backfill
        bar("2024-03-04", "2024-03-04T22:00:00", 1.0), bar("2024-03-04", "2024-03-05T22:00:00", 2.0), bar("2024-03-04", "2024-03-06T22:00:00", 2.0),
        bar("2024-03-05", "2024-03-05T22:00:00", 3.0), bar("2024-03-05", "2024-03-06T22:00:00", 3.0),
        # Two values at once, then one of them again: settled with the last.
        bar("2024-03-06", "2024-03-06T22:00:00", 4.0), bar("2024-03-06", "2024-03-06T22:00:00", 5.0), bar("2024-03-06", "2024-03-09T22:00:00", 5.0),
        # It changes and changes back.
        bar("2024-03-07", "2024-03-07T22:00:00", 6.0), bar("2024-03-07", "2024-03-08T22:00:00", 7.0), bar("2024-03-07", "2024-03-09T01:00:00", 6.0),
    ]
    want = [(0, 4, 1, 0.25), (1, 0, 1, 0.5), (2, 0, 1, 0.75), (3, 0, 1, 1.0)]
    for copies in (1, 2):
        found = monitoring.delivery_lags(spark.createDataFrame(rows * copies, schemas.PRICE_BATCH)).orderBy("lag_days").collect()
        assert [tuple(x) for x in found] == want


def test_volatility_forecasts_beat_the_latest_volatility(spark):
    days = [d("2023-01-02") + dt.timedelta(i) for i in range(260)]

    def forecasts(change):
        rows = []
        for t in range(120):
            moves = np.random.default_rng(t).normal(size=260) * (0.5 + t / 40)
            moves[-30:] *= change
            rows += [(f"T{t:03d}", day, m, s) for day, m, s in zip(days, moves.tolist(), pd.Series(moves).rolling(30, 2).std().tolist())]
        rows += [("SHORT", day, 1.0, 1.0) for day in days[:59]] + [("STILL", day, 0.0, 0.0) for day in days[:60]] + [("EMPTY", day, None, None) for day in days[:60]]
        return analysis.volatility_forecast(spark.createDataFrame(rows, "ticker string, price_date date, daily_return_pct double, rolling_30d_volatility double")).toPandas().set_index("ticker")

    found = forecasts(1.0)
    assert len(found) == 122 and "SHORT" not in found.index and found.forecast["STILL"] == found.forecast["EMPTY"] == 0
    assert (found.test_date["T000"], found.latest_date["T000"]) == (days[-31], days[-1])
    tickers = found.filter(like="T0", axis=0)
    assert (tickers.test_forecast - tickers.actual).abs().median() < 0.9 * (tickers.naive - tickers.actual).abs().median()
    assert np.allclose(forecasts(5.0).test_forecast, found.test_forecast)
