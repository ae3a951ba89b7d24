"""The three marts and the series derived from them.

``mart_daily_performance`` is the core model: one row per ticker and trading
day with previous close, daily return, 7-row average and 30-row volatility.
``mart_currency_impact`` converts closes to USD with the as-of USD/ZAR rate;
``mart_executive_summary`` keeps each ticker's latest row with calendar
period returns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BASE_CURRENCY, IMPACT_QUOTE_CURRENCY
from ..functions import as_date, as_timestamp_ntz, percent_change, round_half_away
from ..operators import fx, series

SUMMARY_RETURN_PLACES = 2

DAILY_COLUMNS = (
    "ticker",
    "ticker_name",
    "price_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "prev_close_price",
    "daily_return_pct",
    "rolling_7d_avg_price",
    "rolling_30d_volatility",
)

# How the daily mart is laid out when written: bucketed by ticker and sorted
# by date within each bucket, so that the summary and the key checks read it
# already partitioned.
DAILY_LAYOUT = {"bucket_by": ("ticker",), "sort_by": ("ticker", "price_date")}

SUMMARY_COLUMNS = (
    "ticker",
    "ticker_name",
    "price_currency",
    "latest_price_date",
    "latest_close",
    "return_1d_pct",
    "return_7d_pct",
    "return_30d_pct",
    "rolling_7d_avg_price",
    "volatility_30d",
    "summary_generated_at",
)


def mart_daily_performance(staged_prices: DataFrame) -> DataFrame:
    """Per ticker and trading day: prices, previous close, return, average, volatility."""
    daily = series.one_row_per_day(staged_prices)
    return series.add_daily_metrics(
        daily,
        value="close_price",
        prev_name="prev_close_price",
        return_name="daily_return_pct",
        average_name="rolling_7d_avg_price",
        volatility_name="rolling_30d_volatility",
    ).select(*DAILY_COLUMNS)


def mart_executive_summary(daily: DataFrame, instruments: DataFrame, now, as_of=None) -> DataFrame:
    """One row per ticker: latest close and date, currency, 1/7/30-day returns.

    With ``as_of`` the summary is taken from the daily rows up to that date
    only; the window values need no recomputation since they look backwards.
    Stale tickers stay with their own latest date.
    """
    if as_of is not None:
        daily = daily.where(F.col("price_date") <= as_date(as_of))
    latest = series.latest_with_lookbacks(daily, lookbacks=(7, 30))
    latest = fx.tag_currency(latest, instruments, name="price_currency")
    return latest.select(
        "ticker",
        "ticker_name",
        "price_currency",
        "latest_price_date",
        "latest_close",
        round_half_away(F.col("daily_return_pct"), SUMMARY_RETURN_PLACES).alias("return_1d_pct"),
        percent_change(F.col("latest_close"), F.col("close_7d_ago"), SUMMARY_RETURN_PLACES).alias("return_7d_pct"),
        percent_change(F.col("latest_close"), F.col("close_30d_ago"), SUMMARY_RETURN_PLACES).alias("return_30d_pct"),
        "rolling_7d_avg_price",
        F.col("rolling_30d_volatility").alias("volatility_30d"),
        as_timestamp_ntz(now).alias("summary_generated_at"),
    )


def lookback_close(daily: DataFrame, lookbacks=(7, 30)) -> DataFrame:
    """(ticker, days, lookback_date, lookback_close) for each lookback that exists."""
    latest = series.latest_with_lookbacks(daily, lookbacks)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).cast("int").alias("days"),
                    F.col(f"date_{n}d_ago").alias("lookback_date"),
                    F.col(f"close_{n}d_ago").alias("lookback_close"),
                )
                for n in lookbacks
            ]
        )
    )
    return (
        latest.select("ticker", rows.alias("_lb"))
        .select("ticker", "_lb.*")
        .where(F.col("lookback_date").isNotNull())
    )


def join_lookbacks(daily: DataFrame) -> DataFrame:
    """One row per ticker with its latest close and 7- and 30-day lookback closes."""
    return series.latest_with_lookbacks(daily, (7, 30)).select(
        "ticker", "latest_price_date", "latest_close", "close_7d_ago", "close_30d_ago"
    )


def period_returns_history(daily: DataFrame) -> DataFrame:
    """The 7- and 30-calendar-day returns on every trading day."""
    d = series.calendar_lookback_closes(daily.select("ticker", "price_date", "close_price"), (7, 30))
    return d.select(
        "ticker",
        "price_date",
        "close_price",
        percent_change(F.col("close_price"), F.col("close_price_7d_ago"), SUMMARY_RETURN_PLACES).alias("return_7d_pct"),
        percent_change(F.col("close_price"), F.col("close_price_30d_ago"), SUMMARY_RETURN_PLACES).alias("return_30d_pct"),
    )


def asof_fx_rate(staged_prices: DataFrame, staged_rates: DataFrame, quote: str = IMPACT_QUOTE_CURRENCY) -> DataFrame:
    """Per distinct price date: the newest USD/``quote`` rate on or before it."""
    return fx.asof_pair_rate(staged_prices, staged_rates, quote).select(
        "price_date", F.col("fx_rate").alias("zar_rate"), "fx_rate_date"
    )


def attach_fx_rate(staged_prices: DataFrame, staged_rates: DataFrame, quote: str = IMPACT_QUOTE_CURRENCY) -> DataFrame:
    """Every staged price row, repeats included, with the as-of rate of its date."""
    by_date = asof_fx_rate(staged_prices, staged_rates, quote)
    return fx.attach_rate(staged_prices.select("ticker", "price_date", "close_price"), by_date).select(
        "ticker", "price_date", "close_price", "zar_rate", "fx_rate_date"
    )


def mart_currency_impact(
    staged_prices: DataFrame, staged_rates: DataFrame, instruments: DataFrame, quote: str = IMPACT_QUOTE_CURRENCY
) -> DataFrame:
    """Native and USD close of every staged row, with the rate used and its date.

    Closes in ``quote`` are divided by the as-of rate; USD closes pass
    through; closes in any other currency have no USD value here.
    """
    by_date = asof_fx_rate(staged_prices, staged_rates, quote)
    rows = fx.tag_currency(
        staged_prices.select("ticker", "ticker_name", "price_date", "close_price"),
        instruments,
        name="original_currency",
    )
    joined = fx.attach_rate(rows, by_date)
    return joined.select(
        "ticker",
        "ticker_name",
        "price_date",
        "original_currency",
        F.col("close_price").alias("original_close"),
        fx.convert_close(
            F.col("close_price"), F.col("original_currency"), F.col("zar_rate"), BASE_CURRENCY, quote
        ).alias("close_price_usd"),
        "zar_rate",
        "fx_rate_date",
    )


def convert_to_usd(currency_impact: DataFrame) -> DataFrame:
    return currency_impact.select(
        "ticker", "price_date", "original_currency", "original_close", "zar_rate", "close_price_usd"
    )


def usd_close_all_currencies(daily: DataFrame, instruments: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Every daily close in USD, using the as-of rate of the instrument's own currency."""
    return fx.usd_closes(daily, instruments, staged_rates)


def usd_daily_performance(daily: DataFrame, instruments: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Daily return, 7-row average and 30-row volatility of USD closes.

    Rows without a USD close are dropped before any window.
    """
    usd = usd_close_all_currencies(daily, instruments, staged_rates).where(F.col("close_usd").isNotNull())
    return series.add_daily_metrics(
        usd.select("ticker", "price_date", "currency", "close_usd"),
        value="close_usd",
        prev_name="prev_close_usd",
        return_name="daily_return_usd_pct",
        average_name="rolling_7d_avg_usd",
        volatility_name="rolling_30d_volatility_usd",
    ).select(
        "ticker",
        "price_date",
        "currency",
        "close_usd",
        "prev_close_usd",
        "daily_return_usd_pct",
        "rolling_7d_avg_usd",
        "rolling_30d_volatility_usd",
    )


def currency_impact_summary(summary: DataFrame, usd_daily: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per ticker: 30-day return in native currency and in USD, and the difference."""
    usd = usd_daily.select(
        "ticker", "price_date", F.col("close_usd").alias("close_price")
    )
    d = usd.withColumn("_latest", F.max("price_date").over(Window.partitionBy("ticker")))
    day = series.on_or_before(F.col("price_date"), F.col("_latest"), 30)
    usd_latest = d.groupBy("ticker").agg(
        F.max("price_date").alias("usd_latest_date"),
        F.max_by("close_price", "price_date").alias("_u"),
        F.max_by("close_price", day).alias("_c"),
    )
    base = fx.tag_currency(summary.select("ticker", "return_30d_pct"), instruments)
    joined = base.join(usd_latest, "ticker", "left")
    usd_return = percent_change(F.col("_u"), F.col("_c"), SUMMARY_RETURN_PLACES)
    return joined.select(
        "ticker",
        "currency",
        "return_30d_pct",
        "usd_latest_date",
        usd_return.alias("return_30d_usd_pct"),
    ).withColumn(
        "fx_effect_pct",
        round_half_away(F.col("return_30d_usd_pct") - F.col("return_30d_pct"), SUMMARY_RETURN_PLACES),
    )


def market_index(usd_closes: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Equal-weighted daily index in USD of each quote currency's tickers, and of
    the ``benchmark`` ticker alone.

    ``usd_closes`` is the output of ``usd_close_all_currencies``. Days on which a
    ticker has no positive, finite USD price are left out, so its next step spans
    them. A day's ``mean_step`` is the mean of its tickers' price ratios, and
    ``index_level`` multiplies them up from 100. Nothing is rounded. The last
    window runs over one row per market and day.
    """
    price = F.when(F.col("currency") == BASE_CURRENCY, F.col("close_price")).otherwise(F.try_divide("close_price", "fx_rate"))
    priced = usd_closes.withColumn("price", price).where((F.col("price") > 0) & (F.col("price") < float("inf")))
    previous = F.lag("price").over(Window.partitionBy("ticker").orderBy("price_date"))
    steps = priced.withColumn("step", F.col("price") / previous).where(F.col("step").isNotNull())
    marked = steps.join(benchmark.select("ticker").distinct().withColumn("is_benchmark", F.lit(True)), "ticker", "left")
    markets = F.explode(F.when(F.col("is_benchmark"), F.array("currency", F.lit("benchmark"))).otherwise(F.array("currency")))
    days = marked.select(markets.alias("market"), "price_date", "step").groupBy("market", "price_date").agg(
        F.count("step").alias("members"), F.avg("step").alias("mean_step")
    )
    level = F.product("mean_step").over(Window.partitionBy("market").orderBy("price_date"))
    return days.withColumn("index_level", level * 100)
