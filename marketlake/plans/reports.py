"""Dashboard reports over the marts.

Each report returns snake_case columns whose report header is kept in the
column metadata (see ``functions.labels``); ``with_report_labels`` renames
them for display.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CORRELATION_WINDOW_DAYS, DEFAULT_WATCHLIST, FX_TREND_WINDOW_DAYS, INDEX_WINDOW_DAYS
from ..functions import labelled, round_half_away, safe_ratio
from ..operators import correlation, filters, ranking

INDEX_PLACES = 2


def display_labels(summary: DataFrame) -> DataFrame:
    """The executive summary under the market overview's report headers."""
    return summary.select(
        labelled(F.col("ticker_name"), "asset", "Asset"),
        labelled(F.col("ticker"), "ticker", "Ticker"),
        labelled(F.col("latest_close"), "latest_price", "Latest Price"),
        labelled(F.col("return_1d_pct"), "return_1d_pct", "1D Return %"),
        labelled(F.col("return_7d_pct"), "return_7d_pct", "7D Return %"),
        labelled(F.col("return_30d_pct"), "return_30d_pct", "30D Return %"),
        labelled(F.col("volatility_30d"), "volatility_30d", "30D Volatility"),
        labelled(F.col("latest_price_date"), "as_of", "As Of"),
    )


def market_overview(summary: DataFrame) -> DataFrame:
    """Every asset's latest price, returns and volatility; best 1-day return first."""
    return display_labels(summary).orderBy(F.col("return_1d_pct").desc_nulls_last(), F.col("ticker").asc())


def order_by_metric(summary: DataFrame) -> DataFrame:
    """Summary rows with their place by 1-day return, highest first, NULLs last."""
    rows = summary.select("ticker", "return_1d_pct")
    return ranking.with_positions(rows, [F.col("return_1d_pct").desc_nulls_last(), F.col("ticker").asc()])


def return_ranking(summary: DataFrame) -> DataFrame:
    """Assets by 30-day return, best first."""
    return summary.select(
        labelled(F.col("ticker_name"), "asset", "Asset"),
        labelled(F.col("ticker"), "ticker", "Ticker"),
        labelled(F.col("return_30d_pct"), "return_30d_pct", "30D Return %"),
    ).orderBy(F.col("return_30d_pct").desc_nulls_last(), F.col("ticker").asc())


def volatility_ranking(summary: DataFrame) -> DataFrame:
    """Assets that have a 30-row volatility, most volatile first."""
    rows = filters.filter_defined_metric(summary, "volatility_30d")
    return rows.select(
        labelled(F.col("ticker_name"), "asset", "Asset"),
        labelled(round_half_away(F.col("volatility_30d"), 4), "volatility_30d", "30D Volatility (Daily Return Std Dev)"),
        labelled(F.col("latest_price_date"), "as_of", "As Of"),
    ).orderBy(F.col("volatility_30d").desc(), F.col("asset").asc_nulls_last())


def rebase_to_100(daily: DataFrame, days: int = INDEX_WINDOW_DAYS, as_of=None) -> DataFrame:
    """Closes in the trailing window rebased to 100 at each ticker's first row in it.

    The base is chosen after the date filter; a zero base gives NULL.
    """
    window = filters.filter_trailing_days(daily, days, as_of)
    whole = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    based = window.withColumn("base", F.first("close_price").over(whole))
    return based.withColumn(
        "index", round_half_away(safe_ratio(F.col("close_price"), F.col("base")) * F.lit(100.0), INDEX_PLACES)
    )


def indexed_performance(
    daily: DataFrame, watchlist: DataFrame, list_name: str = DEFAULT_WATCHLIST, days: int = INDEX_WINDOW_DAYS, as_of=None
) -> DataFrame:
    """A watchlist's trailing closes rebased to 100, in native currency."""
    as_of = filters.resolve_as_of(daily, as_of)
    listed = filters.filter_watchlist(daily, watchlist, list_name)
    return (
        rebase_to_100(listed, days, as_of)
        .select(
            labelled(F.col("price_date"), "price_date", "Date"),
            labelled(F.col("ticker_name"), "asset", "Asset"),
            labelled(F.col("index"), "indexed_price", "Indexed Price (Base=100)"),
        )
        .orderBy(F.col("price_date").asc(), F.col("asset").asc_nulls_last(), F.col("indexed_price").asc_nulls_last())
    )


def order_series(indexed: DataFrame) -> DataFrame:
    """The indexed chart's rows with their place by date, asset, then value."""
    return ranking.with_positions(
        indexed,
        [F.col("price_date").asc(), F.col("asset").asc_nulls_last(), F.col("indexed_price").asc_nulls_last()],
    )


def fx_trend(staged_rates: DataFrame, days: int = FX_TREND_WINDOW_DAYS, as_of=None) -> DataFrame:
    """The trailing window of every staged rate, all base currencies."""
    rows = filters.filter_trailing_days(staged_rates, days, as_of, column="rate_date")
    return rows.select(
        labelled(F.col("rate_date"), "rate_date", "Date"),
        labelled(F.col("quote_currency"), "currency", "Currency"),
        labelled(F.col("rate"), "usd_rate", "USD Rate"),
    ).orderBy("rate_date", "currency", "usd_rate")


def benchmark_correlation(
    daily: DataFrame, watchlist: DataFrame, days: int = CORRELATION_WINDOW_DAYS, as_of=None, list_name: str = DEFAULT_WATCHLIST
) -> DataFrame:
    """Correlation of each asset's daily returns with the benchmark's, by display name."""
    pairs = correlation.pair_with_benchmark(daily, correlation.benchmark_tickers(watchlist, list_name), days, as_of)
    grouped = correlation.grouped_correlation(pairs)
    return grouped.select(
        labelled(F.col("ticker_name"), "asset", "Asset"),
        labelled(F.col("correlation"), "correlation_vs_benchmark", "Correlation vs Benchmark"),
    ).orderBy(F.col("correlation_vs_benchmark").desc_nulls_last(), F.col("asset").asc_nulls_last())
