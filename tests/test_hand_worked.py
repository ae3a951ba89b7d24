"""Small cases with expected values worked out by hand."""

import datetime as dt

from marketlake.operators import merge
from marketlake.plans import monitoring
from marketlake.sources import landed


def day(n):
    return dt.date(2024, 1, n)


def test_only_whole_json_objects_give_rates(spark):
    # Payloads damaged on purpose for the test.
    payloads = {
        '{"result": "success", "rates": {"ZAR": 18.5}}': "ok",
        "{'result': 'success', 'rates': {'ZAR': 18.5}}": "malformed",
        '{"result": "success", "rates": {"ZAR": 18.5}} more': "malformed",
        '{"result": "success", "rates": {"ZAR": 18.5}}, {}': "malformed",
        '{"result": "success", "rates": {"ZAR": NaN}}': "malformed",
        '{"result": "success", "rates": "{\\"ZAR\\": 18.5}"}': "ok",
        '{"result": "error"}': "not_success",
        "[1]": "malformed",
        "": "malformed",
        None: "malformed",
    }
    rows = spark.createDataFrame([(x, day(1), None) for x in payloads], "payload string, fetch_date date, fetched_at timestamp")
    assert {x.payload: x._status for x in landed.parse_payloads(rows, ["ZAR"]).collect()} == payloads
    assert [x.rate for x in landed.parse_fx_payloads(rows, ["ZAR"]).collect()] == [18.5]


def test_currency_part_needs_returns_over_the_same_days(spark):
    daily = spark.createDataFrame([("A", day(1), None), ("A", day(2), 10.0), ("A", day(3), 10.0), ("A", day(4), 0.0)], "ticker string, price_date date, daily_return_pct double")
    # No usable rate on the second day.
    usd = spark.createDataFrame([("A", day(1), "X", None), ("A", day(3), "X", 21.0), ("A", day(4), "X", 5.0)], "ticker string, price_date date, currency string, daily_return_usd_pct double")
    found = monitoring.usd_return_attribution(daily, usd).collect()
    assert [(x.price_date, x.currency_return_pct) for x in found] == [(day(4), 5.0)]


def test_fills_lie_inside_the_stored_history(spark):
    rows = lambda *days: spark.createDataFrame([("A", day(x)) for x in days], "ticker string, date date")
    found = monitoring.late_fills(rows(1, 3, 9), rows(2, 5)).first()
    assert (found.gap_fills, found.new_days, found.earliest_fill, found.latest_fill) == (1, 2, day(3), day(3))


def test_counts_of_an_empty_batch_are_zero(spark):
    bars = spark.createDataFrame([], "ticker string, ticker_name string, date date")
    assert [tuple(x) for x in merge.load_counts(bars, bars).collect()] == [(None, 0, 0, 0)]
