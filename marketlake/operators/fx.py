"""Currency: as-of rate lookup and conversion of closes to USD.

The as-of lookup never puts price rows into a window. It works on the
distinct (currency, date) probes instead, whose number is bounded by the
calendar (366 a year per currency) however many tickers and rows there are;
that small result is then broadcast back to the price rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import BASE_CURRENCY
from ..functions import round_half_away, safe_ratio

USD_PLACES = 4

_FX = T.StructType([T.StructField("rate", T.DoubleType()), T.StructField("rate_date", T.DateType())])


def asof_rates(probes: DataFrame, rates: DataFrame, keys=()) -> DataFrame:
    """Backward as-of lookup of ``rates`` for every (keys, price_date) probe.

    ``probes`` holds ``keys`` and ``price_date``; ``rates`` holds ``keys``,
    ``rate`` and ``rate_date``. Each probe gets the rate with the greatest
    rate_date on or before its date, however old; probes before the first
    rate get NULLs. Probes and rates are merged into one date-ordered stream
    per key, rates ahead of probes on the same day, and the last rate seen is
    carried forward.
    """
    keys = list(keys)
    p = probes.select(
        *keys,
        F.col("price_date").alias("_day"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(_FX).alias("_fx"),
    )
    r = rates.select(
        *keys,
        F.col("rate_date").alias("_day"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("rate").cast("double").alias("rate"), F.col("rate_date").alias("rate_date")).alias("_fx"),
    )
    window = Window.partitionBy(*keys) if keys else Window
    running = window.orderBy("_day", "_kind", "_fx").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last("_fx", ignorenulls=True).over(running)
    return (
        p.unionByName(r)
        .withColumn("_asof", carried)
        .where(F.col("_kind") == 1)
        .select(
            *keys,
            F.col("_day").alias("price_date"),
            F.col("_asof.rate").alias("fx_rate"),
            F.col("_asof.rate_date").alias("fx_rate_date"),
        )
    )


def pair_rates(staged_rates: DataFrame, quote: str, base: str = BASE_CURRENCY) -> DataFrame:
    return staged_rates.where(
        (F.col("base_currency") == F.lit(base)) & (F.col("quote_currency") == F.lit(quote))
    ).select("rate", "rate_date")


def asof_pair_rate(staged_prices: DataFrame, staged_rates: DataFrame, quote: str, base: str = BASE_CURRENCY) -> DataFrame:
    """For each distinct price date, the newest ``base``/``quote`` rate on or before it.

    Keyed by the quote currency like the multi-currency lookup, so the one
    window partition holds that currency's dates and rates only.
    """
    dates = staged_prices.select(F.lit(quote).alias("currency"), "price_date").distinct()
    rates = pair_rates(staged_rates, quote, base).withColumn("currency", F.lit(quote))
    return asof_rates(dates, rates, keys=["currency"]).drop("currency")


def attach_rate(rows: DataFrame, by_date: DataFrame, on=("price_date",)) -> DataFrame:
    """Left-join the per-date (or per currency and date) rate table to ``rows``.

    ``by_date`` has one row per calendar date and currency, so broadcasting
    it is bounded by the calendar, not by the data volume.
    """
    return rows.join(F.broadcast(by_date), list(on), "left")


def tag_currency(df: DataFrame, instruments: DataFrame, name: str = "currency", default: str = BASE_CURRENCY) -> DataFrame:
    """Add the instrument's quote currency; ``default`` when NULL or unknown.

    Instruments hold one row per ticker, so the left join never repeats rows.
    """
    cur = instruments.select("ticker", F.col("currency").alias("_currency"))
    return df.join(cur, "ticker", "left").withColumn(name, F.coalesce(F.col("_currency"), F.lit(default))).drop("_currency")


def convert_close(close, currency, rate, converted: str = BASE_CURRENCY, place_currency: str | None = None):
    """Close in ``converted`` currency.

    A close already in that currency passes through. A close in
    ``place_currency`` (every other currency when None) is divided by its
    rate and rounded to 4 places, NULL without a rate or with a zero rate.
    Any other currency gives NULL.
    """
    divided = round_half_away(safe_ratio(close, rate), USD_PLACES)
    if place_currency is None:
        return F.when(currency == F.lit(converted), close).otherwise(divided)
    return F.when(currency == F.lit(converted), close).when(currency == F.lit(place_currency), divided)


def usd_closes(daily: DataFrame, instruments: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Every daily close with its currency, its own as-of USD rate and USD value."""
    tagged = tag_currency(daily.select("ticker", "price_date", "close_price"), instruments)
    foreign = tagged.where(F.col("currency") != F.lit(BASE_CURRENCY))
    probes = foreign.select("currency", "price_date").distinct()
    usd_rates = staged_rates.where(F.col("base_currency") == F.lit(BASE_CURRENCY)).select(
        F.col("quote_currency").alias("currency"), "rate", "rate_date"
    )
    by_day = asof_rates(probes, usd_rates, keys=["currency"])
    joined = attach_rate(tagged, by_day, on=("currency", "price_date"))
    is_usd = F.col("currency") == F.lit(BASE_CURRENCY)
    return joined.select(
        "ticker",
        "price_date",
        "currency",
        "close_price",
        F.when(~is_usd, F.col("fx_rate")).alias("fx_rate"),
        F.when(~is_usd, F.col("fx_rate_date")).alias("fx_rate_date"),
        convert_close(F.col("close_price"), F.col("currency"), F.col("fx_rate")).alias("close_usd"),
    )
