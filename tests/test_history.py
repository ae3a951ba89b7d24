"""Adjusted and restated price history, missing days and market indices, worked
out by hand. All tickers, prices and splits are made up for the tests."""

import datetime as dt

import pytest

from builders import d
from marketlake import schemas
from marketlake.plans import history, marts

SPLIT = d("2024-03-08")  # a Friday: the first day at half the price


def stored(spark, rows):
    """(ticker, day, close, volume, loaded at) as stored price rows."""
    full = [(t, t, d(day), c, c + 1, c - 1, c, v, at and dt.datetime.fromisoformat(at)) for t, day, c, v, at in rows]
    return spark.createDataFrame(full, schemas.PRICE_HISTORY)


def bars(spark, rows):
    """(ticker, day, close, volume, landed at, factor of the other prices) as normalised bars."""
    full = [
        (t, t, d(day), c, c + 1 * f, c - 1 * f, c, v, dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)) for t, day, c, v, at, f in rows
    ]
    return spark.createDataFrame(full, schemas.PRICE_BATCH)


def _split_tables(spark):
    days = [f"2024-03-0{i}" for i in range(1, 9)]
    rows = [("OLD", "2023-01-02", 40.0, 7, "2023-01-02T23:30:00"), ("OLD", "2023-01-03", 41.0, None, None)]
    rows += [("OLD", day, 100.0 + i, 10, f"{day}T23:30:00") for i, day in enumerate(days[:7])]
    rows += [("OLD", "2024-03-08", 52.0, 20, "2024-03-08T23:30:00"), ("OTHER", "2024-03-07", 9.0, 3, "2024-03-07T23:30:00")]
    # A gap that was filled after the split, so at the new price already.
    rows += [("OLD", "2024-02-28", 49.0, 18, "2024-03-10T23:30:00")]
    again = [("OLD", day, (100.0 + i) / 2, 20, f"2024-03-08T23:4{i}:00", 0.5) for i, day in enumerate(days[:7])]
    # The next night every bar lands once more, and one is only corrected.
    again += [("OLD", day, (100.0 + i) / 2, 20, f"2024-03-09T23:2{9 - i}:00", 0.5) for i, day in enumerate(days[:7])]
    again += [("OTHER", "2024-03-07", 9.5, 4, "2024-03-08T23:40:00", 1.0)]
    return stored(spark, rows), bars(spark, again)


def _by_key(rows):
    return {(r.ticker, r.date.isoformat()): r for r in rows}


def test_a_split_halves_all_earlier_prices_once(spark):
    prices, landed = _split_tables(spark)
    out = history.readjust_price_history(prices, landed)
    rows = _by_key(out.collect())
    assert len(rows) == prices.count()
    assert [rows["OLD", x].close for x in ("2023-01-02", "2023-01-03", "2024-03-01", "2024-03-07")] == [20.0, 20.5, 50.0, 53.0]
    assert [rows["OLD", x].volume for x in ("2023-01-02", "2023-01-03", "2024-03-01", "2024-03-08")] == [14, None, 20, 20]
    first = rows["OLD", "2024-03-01"]
    assert (first.open, first.high, first.low, first.adjustment) == (50.0, 50.5, 49.5, 0.5)
    assert [rows[k].adjustment for k in (("OLD", "2024-03-08"), ("OLD", "2024-02-28"), ("OTHER", "2024-03-07"))] == [1.0, 1.0, 1.0]
    again = _by_key(history.readjust_price_history(out, landed).collect())
    assert all(again[k].close == pytest.approx(rows[k].close) and again[k].volume == rows[k].volume for k in rows)


def test_two_dividends_multiply_and_leave_volumes(spark):
    rows = [("X", f"2024-03-{i:02d}", 100.0, 10, f"2024-03-{i:02d}T23:30:00") for i in range(1, 13)]
    landed = []
    for night in range(5, 13):
        for day in range(max(1, night - 7), night + 1):
            factor = (0.98 if day < 5 else 1.0) * (0.95 if day < 10 <= night else 1.0)  # first days of the 5th and the 10th
            landed.append(("X", f"2024-03-{day:02d}", 100.0 * factor, 10, f"2024-03-{night:02d}T23:{30 + day}:00", factor))
    out = _by_key(history.readjust_price_history(stored(spark, rows), bars(spark, landed)).collect())
    want = {**{i: 98.0 * 0.95 for i in range(1, 5)}, **{i: 95.0 for i in range(5, 10)}, 10: 100.0, 11: 100.0, 12: 100.0}
    for i, close in want.items():
        assert out["X", f"2024-03-{i:02d}"].close == pytest.approx(close) and out["X", f"2024-03-{i:02d}"].volume == 10


def test_latest_values_win_whole(spark):
    prices = stored(spark, [("A", "2024-03-01", 1.0, 5, None), ("A", "2024-03-01", 2.0, 5, "2024-03-01T23:00:00"), ("B", "2024-03-01", 3.0, 5, None), ("A", "2024-03-04", 4.0, 5, None)])
    landed = bars(spark, [("A", "2024-03-01", 8.0, None, "2024-03-02T00:00:00", 1.0), ("A", "2024-03-01", 7.0, 6, "2024-03-01T00:00:00", 1.0), ("A", "2024-03-05", 6.0, 1, "2024-03-05T00:00:00", 1.0)])
    rows = history.restate_price_history(prices.repartition(3), landed.repartition(2)).collect()
    assert sorted((r.ticker, r.date.day, r.close, r.volume, r.origin) for r in rows) == [
        ("A", 1, 8.0, None, "landed"), ("A", 4, 4.0, 5, "stored"), ("A", 5, 6.0, 1, "landed"), ("B", 1, 3.0, 5, "stored"),
    ]


def test_missing_days_span_weekends_but_never_count_them(spark):
    week = ["2024-03-07", "2024-03-08", "2024-03-11", "2024-03-12", "2024-03-13"]  # Thursday to Wednesday
    held = {"A.JO": week, "B.JO": week, "C.JO": [week[0], week[4]], "D.JO": ["2024-03-07", "2024-03-12"], "E": ["2024-03-01", "2024-03-13"]}
    prices = stored(spark, [(t, day, 1.0, 1, None) for t, days in held.items() for day in days])
    landed = bars(spark, [("C.JO", day, 1.0, 1, "2024-03-20T00:00:00", 1.0) for day in ("2024-03-08", "2024-03-09", "2024-03-08")])
    rows = history.history_gaps(prices, landed).collect()
    assert sorted((r.ticker, r.gap_start.day, r.gap_end.day, r.missing_days, r.landed_days) for r in rows) == [("C.JO", 8, 12, 3, 1), ("D.JO", 8, 11, 2, 0)]


def test_index_of_one_ticker_moves_as_its_price(spark):
    schema = "ticker string, price_date date, currency string, close_price double, fx_rate double"
    rows = [("A", d("2024-03-01"), "ZAR", 180.0, 18.0), ("A", d("2024-03-04"), "ZAR", 100.0, None), ("A", d("2024-03-05"), "ZAR", 240.0, 16.0), ("A", d("2024-03-06"), "ZAR", 90.0, 18.0)]
    rows += [("B", d("2024-03-01"), "USD", 4.0, None), ("B", d("2024-03-04"), "USD", 0.0, None), ("B", d("2024-03-05"), "USD", 6.0, None), ("C", d("2024-03-01"), "USD", 5.0, None), ("C", d("2024-03-05"), "USD", 2.5, None)]
    out = marts.market_index(spark.createDataFrame(rows, schema), spark.createDataFrame([("B",)], "ticker string")).collect()
    found = {(r.market, r.price_date.day): (r.members, r.mean_step, r.index_level) for r in out}
    assert found == {("ZAR", 5): (1, 1.5, 150.0), ("ZAR", 6): (1, pytest.approx(1 / 3), pytest.approx(50.0)), ("USD", 5): (2, 1.0, 100.0), ("benchmark", 5): (1, 1.5, 150.0)}
