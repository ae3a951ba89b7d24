"""Landed vendor deliveries: price bars and FX rate payloads.

Bars arrive one row per delivery, with prices as full-precision doubles
(NaN when unknown), a zone-aware timestamp of the trading day and the
exchange's zone. Rate payloads arrive as JSON text, one per fetch. These
functions turn both into rows of the raw layouts and return, separately,
the input that cannot load with the reason why.
"""

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BASE_CURRENCY, TRACKED_CURRENCIES
from ..functions import as_date, local_date, nan_to_null, whole_units
from ..operators.merge import PRICE_KEY, PRICE_PREFERENCE, broken_rules, first_per_key

# A rate value is usable when it is a JSON number or a string holding a
# decimal number (optionally signed, optionally with an exponent).
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exchange zones lie within these offsets of UTC; the ingest window widens
# its timestamp pre-filter by them so that no local date is cut off.
_ZONE_SLACK = _dt.timedelta(days=2)


def normalize_price_bars(landed_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Landed bars of tracked tickers in the raw price layout.

    Only bars whose ticker equals an instrument's ticker exactly are kept
    (case and spaces count). The date is the trading day on the exchange's
    own wall clock; NaN prices become NULL; volume is truncated toward zero.
    Repeated rows and repeated keys all stay.
    """
    return _named(_typed(landed_bars), instruments)


def first_bars(landed_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """The normalised bar that a merge keeps for each ticker and day.

    The same as the first of ``normalize_price_bars`` per key, but chosen before
    the join with the instruments: that join may shuffle by ticker, and a ticker
    polled all day then brings one row a day to its task, not every delivery.
    """
    order = [x for x in PRICE_PREFERENCE if x != "ticker_name"]  # one name per ticker
    return _named(first_per_key(_typed(landed_bars), PRICE_KEY, order), instruments)


def _named(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    names = instruments.select("ticker", "ticker_name")
    return bars.join(names, "ticker", "inner").select("ticker", "ticker_name", *[x for x in bars.columns if x != "ticker"])


def _typed(landed_bars: DataFrame) -> DataFrame:
    return landed_bars.select(
        "ticker",
        local_date(F.col("ts"), F.col("exchange_tz")).alias("date"),
        nan_to_null(F.col("open")).alias("open"),
        nan_to_null(F.col("high")).alias("high"),
        nan_to_null(F.col("low")).alias("low"),
        nan_to_null(F.col("close")).alias("close"),
        whole_units(F.col("volume")).alias("volume"),
        "landed_at",
    )


def _utc_instant(moment: _dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, whatever the session zone."""
    return F.timestamp_micros(F.lit(int((moment - _dt.datetime(1970, 1, 1)) / _dt.timedelta(microseconds=1))))


def select_ingest_window(landed_bars: DataFrame, instruments: DataFrame, as_of, lookback_days: int) -> DataFrame:
    """Normalised bars with ``as_of - lookback_days <= date <= as_of``."""
    return normalize_price_bars(bars_in_window(landed_bars, as_of, lookback_days), instruments)


def bars_in_window(landed_bars: DataFrame, as_of, lookback_days: int) -> DataFrame:
    """Landed bars with ``as_of - lookback_days <= local date <= as_of``.

    A coarse filter on the bar timestamp, widened by the largest zone
    offsets, is applied first so that the Parquet scan can skip row groups;
    the exact filter on the local date follows. Nothing else is filtered.
    """
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    lo = _dt.datetime.combine(day - _dt.timedelta(days=lookback_days), _dt.time()) - _ZONE_SLACK
    hi = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time()) + _ZONE_SLACK
    coarse = landed_bars.where((F.col("ts") >= _utc_instant(lo)) & (F.col("ts") < _utc_instant(hi)))
    date = local_date(F.col("ts"), F.col("exchange_tz"))
    return coarse.where(date.between(F.date_sub(as_date(day), lookback_days), as_date(day)))


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def parse_payloads(landed_fx: DataFrame, currencies=TRACKED_CURRENCIES) -> DataFrame:
    """Each payload with its parse outcome.

    A payload must be one JSON object and nothing else: single quotes, NaN,
    text after the object or an object that names a key twice make it
    malformed. Only the tracked codes are taken from ``rates``, each as text,
    so that one quoted or odd value never hides the others; a ``rates`` that is
    not an object, text holding JSON included, has no usable rate. Adds
    ``_status`` ('malformed', 'not_success' or 'ok') and ``_rates`` (the
    tracked values as text).
    """
    # Within brackets, text after the object breaks the array or adds to it.
    values = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]"))).try_cast("array<variant>")
    parsed = landed_fx.withColumn("_values", values)
    parsed = parsed.withColumn("_json", F.when(F.size("_values") == 1, F.col("_values")[0]))
    parsed = parsed.withColumn("_found", F.try_variant_get("_json", "$.rates", "variant"))
    status = (
        F.when(~_is_object(F.col("_json")), F.lit("malformed"))
        .when(F.try_variant_get("_json", "$.result", "string").eqNullSafe(F.lit("success")), F.lit("ok"))
        .otherwise(F.lit("not_success"))
    )
    rates = F.struct(
        *[F.when(_is_object(F.col("_found")), F.try_variant_get("_found", f"$.{code}", "string")).alias(code) for code in currencies]
    )
    return parsed.withColumn("_status", status).withColumn("_rates", rates).drop("_values", "_json", "_found")


def _rate_entries(parsed: DataFrame, currencies) -> DataFrame:
    """One row per (successful payload, tracked code) with the value's usability."""
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(code).alias("quote_currency"), F.col("_rates").getField(code).alias("text"))
                for code in currencies
            ]
        )
    )
    rows = parsed.where(F.col("_status") == "ok").select("fetched_at", "fetch_date", entries.alias("_e"))
    value = F.col("_e.text").try_cast("double")
    usable = F.col("_e.text").rlike(DECIMAL_NUMBER) & value.isNotNull() & ~F.isnan(value)
    return rows.select(
        "fetched_at",
        "fetch_date",
        F.col("_e.quote_currency").alias("quote_currency"),
        F.when(usable, value).alias("rate"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )


def parse_fx_payloads(landed_fx: DataFrame, currencies=TRACKED_CURRENCIES) -> DataFrame:
    """One USD rate row per tracked currency with a usable value in each
    successful payload; the rate date is the collector's fetch date."""
    entries = _rate_entries(parse_payloads(landed_fx, currencies), currencies)
    return entries.where(F.col("usable")).select(
        F.lit(BASE_CURRENCY).alias("base_currency"),
        "quote_currency",
        "rate",
        F.col("fetch_date").alias("rate_date"),
        "fetched_at",
    )


def untracked_bars(landed_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars whose ticker matches no instrument exactly, as rejects."""
    return landed_bars.join(instruments.select("ticker"), "ticker", "left_anti").select(
        F.lit("prices").alias("source"),
        F.col("ticker").alias("item"),
        F.col("landed_at").alias("at"),
        F.lit("untracked_ticker").alias("reason"),
    )


def tickers_without_bars(landed_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Tracked tickers that got no bars at all, as rejects."""
    # Distinct landed tickers first: the aggregate runs partially on the map
    # side, so a ticker polled all day sends one row per task, not every bar.
    landed_tickers = landed_bars.select("ticker").distinct()
    return instruments.select("ticker").join(landed_tickers, "ticker", "left_anti").select(
        F.lit("prices").alias("source"),
        F.col("ticker").alias("item"),
        F.lit(None).cast("timestamp").alias("at"),
        F.lit("no_bars").alias("reason"),
    )


def price_rejects(landed_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars of untracked tickers, and tracked tickers that got no bars."""
    return untracked_bars(landed_bars, instruments).unionByName(tickers_without_bars(landed_bars, instruments))


def rule_breaking_bars(landed_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars of tracked tickers that the raw price table refuses, as rejects with
    the rule as reason."""
    return normalize_price_bars(landed_bars, instruments).select(
        F.lit("prices").alias("source"),
        F.col("ticker").alias("item"),
        F.col("landed_at").alias("at"),
        F.explode(broken_rules()).alias("reason"),
    )


def fx_rejects(landed_fx: DataFrame, currencies=TRACKED_CURRENCIES) -> DataFrame:
    """Payloads that cannot load and tracked currencies without a usable rate."""
    parsed = parse_payloads(landed_fx, currencies)
    bad = parsed.where(F.col("_status") != "ok").select(
        F.lit("fx").alias("source"),
        F.lit(None).cast("string").alias("item"),
        F.col("fetched_at").alias("at"),
        F.when(F.col("_status") == "malformed", F.lit("malformed_payload"))
        .otherwise(F.lit("not_success"))
        .alias("reason"),
    )
    missing = (
        _rate_entries(parsed, currencies)
        .where(~F.col("usable"))
        .select(
            F.lit("fx").alias("source"),
            F.col("quote_currency").alias("item"),
            F.col("fetched_at").alias("at"),
            F.lit("missing_rate").alias("reason"),
        )
    )
    return bad.unionByName(missing)


def quarantine_bad_input(
    landed_bars: DataFrame, landed_fx: DataFrame, instruments: DataFrame, currencies=TRACKED_CURRENCIES
) -> DataFrame:
    """Every rejected landed item with its source, time and reason."""
    return price_rejects(landed_bars, instruments).unionByName(fx_rejects(landed_fx, currencies))
