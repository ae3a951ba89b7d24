"""Declared schemas of the raw, landed and reference tables.

Reads always pass these schemas so that no job depends on schema inference,
and writes produce exactly these types.
"""

from pyspark.sql import types as T

PRICE_HISTORY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ticker_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

EXCHANGE_RATES = T.StructType(
    [
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

INGESTION_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("records_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ticker_name", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

LANDED_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("exchange_tz", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LANDED_FX = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("payload", T.StringType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

# Normalised landed bars: the raw price layout, with the landing time kept
# instead of the load time.
PRICE_BATCH = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ticker_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Parsed rate payloads: the raw rate layout, with the fetch time kept.
RATE_BATCH = T.StructType(
    [
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Stored tables by name, as they are laid out in a tables folder.
TABLES = {
    "price_history": PRICE_HISTORY,
    "exchange_rates": EXCHANGE_RATES,
    "ingestion_log": INGESTION_LOG,
    "instruments": INSTRUMENTS,
    "landed_bars": LANDED_BARS,
    "landed_fx": LANDED_FX,
    "watchlist": WATCHLIST,
}

# Column limits of the raw price table: maximum lengths in characters.
PRICE_HISTORY_LENGTHS = {"ticker": 20, "ticker_name": 100}
# Column limits of the raw rate table.
EXCHANGE_RATES_LENGTHS = {"base_currency": 10, "quote_currency": 10}
