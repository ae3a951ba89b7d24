"""Small hand-built tables for the tests. All names, prices and rates are
made up for the tests."""

import datetime as dt

from marketlake import schemas


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


LOADED = dt.datetime(2024, 2, 10, 0, 0)


def _price_rows():
    rows = []

    def add(ticker, day, close, volume=10):
        rows.append((ticker, ticker, d(day), close, close, close, close, volume, LOADED))

    for day, close, vol in [
        ("2024-01-02", 100.00004, 10),
        ("2024-01-03", 110.0, 10),
        ("2024-01-04", None, 10),
        ("2024-01-05", 120.0, 0),
        ("2024-01-08", 99.0, 10),
        ("2024-01-26", 105.0, 10),
        ("2024-02-02", 126.0, 10),
        ("2024-02-05", 119.7, 10),
    ]:
        add("AAA.JO", day, close, vol)
    for day, close in [
        ("2024-01-02", 400.0),
        ("2024-01-03", 404.0),
        ("2024-01-08", 399.96),
        ("2024-01-26", 410.0),
        ("2024-02-02", 420.0),
        ("2024-02-05", 415.8),
    ]:
        add("IDX", day, close)
    for day in ("2024-01-26", "2024-02-02", "2024-02-05"):
        add("FLAT", day, 10.0)
    for day, close in [("2024-01-29", 0.0), ("2024-02-02", 5.0), ("2024-02-05", 6.0)]:
        add("ZERO", day, close)
    add("NEW", "2024-02-02", 49.0, None)
    add("NEW", "2024-02-05", 50.0)
    add("STEP", "2024-01-01", 100.0)
    day = d("2024-01-02")
    while day <= d("2024-02-04"):
        add("STEP", day.isoformat(), 200.0)
        day += dt.timedelta(days=1)
    return rows


def price_history(spark):
    return spark.createDataFrame(_price_rows(), schemas.PRICE_HISTORY)


def exchange_rates(spark):
    rows = [
        ("USD", "ZAR", 18.5000004, d("2024-01-03"), LOADED),
        ("USD", "ZAR", 19.0, d("2024-01-27"), LOADED),
        ("USD", "ZAR", 18.0, d("2024-02-05"), LOADED),
        ("USD", "ZAR", 17.0, d("2024-02-06"), LOADED),
        ("USD", "KES", 160.0, d("2024-01-02"), LOADED),
        ("EUR", "ZAR", 20.0, d("2024-01-08"), LOADED),
    ]
    return spark.createDataFrame(rows, schemas.EXCHANGE_RATES)


def instruments(spark):
    rows = [
        ("AAA.JO", "AAA.JO", "ZAR"),
        ("IDX", "IDX", "USD"),
        ("FLAT", "FLAT", "USD"),
        ("ZERO", "ZERO", None),
        ("NEW", "NEW", "USD"),
        ("STEP", "STEP", "USD"),
    ]
    return spark.createDataFrame(rows, schemas.INSTRUMENTS)


def watchlist(spark):
    rows = [
        ("core", "IDX", "benchmark"),
        ("core", "AAA.JO", "member"),
        ("core", "STEP", "member"),
        ("core", "GONE", "member"),
    ]
    return spark.createDataFrame(rows, schemas.WATCHLIST)
