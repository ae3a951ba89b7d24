"""Per-ticker daily time series: de-duplication, returns, rolling windows,
latest rows and calendar lookbacks.

Every window here is partitioned by ticker and ordered by date. After
de-duplication a ticker holds at most one row per calendar day, so a
partition is bounded by the length of its history (366 rows a year)
whatever the number of tickers or the volume of raw rows; the hash
partitioning on ticker spreads tickers over tasks. De-duplication itself
runs on (ticker, date) keys with a map-side limit, so repeated copies of a
key are cut down before any shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import percent_change, round_half_away

# Which staged row represents a (ticker, price_date) seen more than once:
# earliest load first, then the smallest values, NULLs last in each.
DAY_PREFERENCE = (
    "ingested_at",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "volume",
    "ticker_name",
)

AVERAGE_ROWS = 7
VOLATILITY_ROWS = 30
RETURN_PLACES = 4
METRIC_PLACES = 4


def by_ticker(order: str = "price_date"):
    return Window.partitionBy("ticker").orderBy(order)


def one_row_per_day(staged: DataFrame) -> DataFrame:
    """One staged row per (ticker, price_date), chosen by ``DAY_PREFERENCE``.

    Spark limits each (ticker, price_date) group to its first row on the map
    side before the shuffle, so copies of one key, however many, never reach
    a single task together. The daily windows then shuffle the de-duplicated
    rows by ticker.
    """
    per_day = Window.partitionBy("ticker", "price_date").orderBy(
        *[F.col(c).asc_nulls_last() for c in DAY_PREFERENCE]
    )
    return staged.withColumn("_day_rank", F.row_number().over(per_day)).where(F.col("_day_rank") == 1).drop("_day_rank")


def add_daily_metrics(
    df: DataFrame,
    value: str,
    prev_name: str,
    return_name: str,
    average_name: str,
    volatility_name: str,
    order: str = "price_date",
) -> DataFrame:
    """Previous value, percent change, 7-row mean and 30-row return volatility.

    Frames count rows, not days: gaps in the calendar are ignored and partial
    frames at the start of a series count. Volatility is the sample standard
    deviation of the already rounded returns, NULL until two are present.
    """
    w = by_ticker(order)
    prev = F.lag(value).over(w)
    with_returns = df.withColumns(
        {
            prev_name: prev,
            return_name: percent_change(F.col(value), prev, RETURN_PLACES),
            average_name: round_half_away(
                F.avg(value).over(w.rowsBetween(-(AVERAGE_ROWS - 1), 0)), METRIC_PLACES
            ),
        }
    )
    volatility = F.stddev_samp(return_name).over(w.rowsBetween(-(VOLATILITY_ROWS - 1), 0))
    return with_returns.withColumn(volatility_name, round_half_away(volatility, METRIC_PLACES))


def previous_close(daily_rows: DataFrame) -> DataFrame:
    """Close of each ticker's previous surviving row, whatever the gap."""
    return daily_rows.withColumn("prev_close_price", F.lag("close_price").over(by_ticker()))


def latest_row_per_key(df: DataFrame, key: str = "ticker", order: str = "price_date") -> DataFrame:
    """Each key's row with the greatest ``order`` value.

    The ``row_number() == 1`` filter lets Spark limit each group on both sides
    of the shuffle, so a key with many rows sends one row per map task.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_recency", F.row_number().over(w)).where(F.col("_recency") == 1).drop("_recency")


def on_or_before(day: Column, latest: Column, days: int) -> Column:
    """``day`` when it lies at least ``days`` calendar days before ``latest``."""
    return F.when(day <= F.date_sub(latest, days), day)


def latest_with_lookbacks(daily: DataFrame, lookbacks=(7, 30)) -> DataFrame:
    """One row per ticker: its latest row's values and calendar lookbacks.

    For each n in ``lookbacks`` the close and date of the ticker's last row
    on or before (latest date - n days). One window for the latest date and
    one aggregate on the same ticker partitioning: a single shuffle, no join.
    """
    d = daily.withColumn("_latest", F.max("price_date").over(Window.partitionBy("ticker")))
    def latest_value(c: str) -> Column:
        return F.max_by(c, "price_date").alias(c)

    aggs = [
        F.max("price_date").alias("latest_price_date"),
        latest_value("ticker_name"),
        F.max_by("close_price", "price_date").alias("latest_close"),
        latest_value("daily_return_pct"),
        latest_value("rolling_7d_avg_price"),
        latest_value("rolling_30d_volatility"),
    ]
    for n in lookbacks:
        day = on_or_before(F.col("price_date"), F.col("_latest"), n)
        aggs.append(F.max_by("close_price", day).alias(f"close_{n}d_ago"))
        aggs.append(F.max(day).alias(f"date_{n}d_ago"))
    return d.groupBy("ticker").agg(*aggs)


def calendar_lookback_closes(daily: DataFrame, lookbacks=(7, 30), value: str = "close_price") -> DataFrame:
    """For every row, ``value`` of the same ticker's last row at least n days earlier.

    A RANGE frame over the day number reaches back to exactly n days before
    each row; the last value of that frame is the as-of lookback. Columns
    ``<value>_<n>d_ago`` are added.
    """
    d = daily.withColumn("_day", F.unix_date("price_date"))
    w = Window.partitionBy("ticker").orderBy("_day")
    for n in lookbacks:
        d = d.withColumn(
            f"{value}_{n}d_ago", F.last(value).over(w.rangeBetween(Window.unboundedPreceding, -n))
        )
    return d.drop("_day")
