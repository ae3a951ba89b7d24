"""Staging: typed, rounded, filtered views over the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BASE_CURRENCY, IMPACT_QUOTE_CURRENCY
from ..functions import round_half_away

PRICE_PLACES = 4
RATE_PLACES = 6


def stg_price_history(price_history: DataFrame) -> DataFrame:
    """Raw prices renamed, typed and rounded to 4 places.

    Keeps rows with a close and a strictly positive volume: NULL, zero and
    negative volumes drop, a zero close stays. Repeats stay; de-duplication
    is the daily mart's job.
    """
    return price_history.where(F.col("close").isNotNull() & (F.col("volume") > 0)).select(
        "ticker",
        "ticker_name",
        F.col("date").cast("date").alias("price_date"),
        round_half_away(F.col("open"), PRICE_PLACES).alias("open_price"),
        round_half_away(F.col("high"), PRICE_PLACES).alias("high_price"),
        round_half_away(F.col("low"), PRICE_PLACES).alias("low_price"),
        round_half_away(F.col("close"), PRICE_PLACES).alias("close_price"),
        F.col("volume").cast("long").alias("volume"),
        "ingested_at",
    )


def stg_exchange_rates(exchange_rates: DataFrame) -> DataFrame:
    """Raw rates with the rate rounded to 6 places; rows without a rate drop."""
    return exchange_rates.where(F.col("rate").isNotNull()).select(
        "base_currency",
        "quote_currency",
        round_half_away(F.col("rate"), RATE_PLACES).alias("rate"),
        F.col("rate_date").cast("date").alias("rate_date"),
        "ingested_at",
    )


def filter_currency_pair(
    rates: DataFrame, base: str = BASE_CURRENCY, quote: str = IMPACT_QUOTE_CURRENCY
) -> DataFrame:
    """Rates of one currency pair, compared exactly."""
    return rates.where((F.col("base_currency") == F.lit(base)) & (F.col("quote_currency") == F.lit(quote)))


def distinct_price_dates(staged_prices: DataFrame) -> DataFrame:
    """The dates on which any staged price exists."""
    return staged_prices.select("price_date").distinct()
