"""Questions about the prices themselves: how deep and long they fell, whether
past returns say anything about later ones, what late corrections change, and how
volatile prices will be."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.series import by_ticker
from .marts import period_returns_history

DECILES = 10
#: Rows that a volatility forecast looks ahead, and those that a ticker needs for one.
AHEAD = 30
FORECAST_ROWS = 60
#: The logarithm of the largest forecast, so that none is infinite.
LARGEST_LOG = 700.0
#: Columns of the daily mart that a correction can change, and their short names.
RESTATED_METRICS = {"close_price": "close", "daily_return_pct": "return", "rolling_30d_volatility": "volatility"}


def _finite(x: Column) -> Column:
    return (x > float("-inf")) & (x < float("inf"))  # NaN is greater than infinity


def drawdown_history(daily: DataFrame) -> DataFrame:
    """One row per fall of a ticker below its highest close so far.

    A drawdown runs from the row after a peak to the last row below it; missing
    days don't end it, and one that still lasts has no ``recovery_date``. Closes
    that are not positive and finite are left out. Each row at a new high (or back
    at the old one) opens a group, so one shuffle by ticker serves all steps.
    """
    closes = daily.select("ticker", "price_date", "close_price").where((F.col("close_price") > 0) & _finite(F.col("close_price")))
    highest = F.max("close_price").over(by_ticker().rowsBetween(Window.unboundedPreceding, -1))
    rows = closes.select("*", F.coalesce(F.col("close_price") < highest, F.lit(False)).alias("under"), F.lead("price_date").over(by_ticker()).alias("next_date"))
    rows = rows.withColumn("peak", F.count_if(~F.col("under")).over(by_ticker()))
    lowest = F.min(F.when(F.col("under"), F.struct("close_price", "price_date")))
    falls = rows.groupBy("ticker", "peak").agg(
        F.min("price_date").alias("peak_date"),
        F.min_by("close_price", "price_date").alias("peak_close"),
        lowest.alias("trough"),
        F.max_by("next_date", "price_date").alias("recovery_date"),
        F.count_if("under").alias("rows_under"),
    )
    return falls.where("rows_under > 0").select(
        "ticker", "peak_date", "peak_close",
        F.col("trough.price_date").alias("trough_date"),
        F.col("trough.close_price").alias("trough_close"),
        "recovery_date", "rows_under",
        ((F.col("trough.close_price") - F.col("peak_close")) / F.col("peak_close") * 100).alias("depth_pct"),
    )


def ranking_backtest(daily: DataFrame, usd_closes: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per month and decile of the 30-day return: the USD return of the month after.

    Tickers are ranked on their last row of a month, best first; equal returns
    share a decile. Members without a row in the following month count, but have
    no return. ``benchmark`` holds the ticker to compare with.

    Tickers with equal returns are added up before they are ranked. Returns have
    two decimals, so a month's window holds some ten thousand rows at most times,
    however many tickers there are.
    """
    month = F.trunc("price_date", "month").alias("month")
    returns = period_returns_history(daily).groupBy("ticker", month).agg(F.max_by("return_30d_pct", "price_date").alias("past"))
    closes = usd_closes.groupBy("ticker", month).agg(F.max_by("close_usd", "price_date").alias("close"))
    months = by_ticker("month")
    later = F.when(F.lead("month").over(months) == F.add_months("month", 1), F.lead("close").over(months))
    sound = _finite(F.col("close")) & (F.col("close") > 0) & _finite(F.col("later"))
    followed = closes.withColumn("later", later).select("ticker", "month", F.when(sound, (F.col("later") - F.col("close")) / F.col("close") * 100).alias("next"))

    ends = returns.join(followed, ["ticker", "month"])
    alike = ends.where(_finite(F.col("past"))).groupBy("month", "past").agg(
        F.count("*").alias("members"), F.count("next").alias("followed"), F.sum("next").alias("next")
    )
    better = F.sum("members").over(Window.partitionBy("month").orderBy(F.col("past").desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranked = alike.withColumns({"better": F.coalesce(better, F.lit(0)), "all": F.sum("members").over(Window.partitionBy("month"))})
    decile = F.floor(F.lit(DECILES) * F.col("better") / F.col("all")) + 1
    deciles = ranked.groupBy("month", decile.alias("decile")).agg(
        F.sum("members").alias("members"),
        F.sum("followed").alias("followed"),
        (F.sum(F.col("past") * F.col("members")) / F.sum("members")).alias("mean_return_30d"),
        F.try_divide(F.sum("next"), F.sum("followed")).alias("mean_next_return"),
    )
    # One row a month, which bounds the broadcast.
    beside = followed.join(F.broadcast(benchmark.select("ticker").distinct()), "ticker", "left_semi").groupBy("month").agg(F.max("next").alias("benchmark_next_return"))
    return deciles.join(F.broadcast(beside), "month", "left")


def restatement_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the daily mart that differ once late corrections count.

    ``before`` and ``after`` are two builds of the mart. A row is listed if only
    one of them has it, or if its close or its daily return differ; a corrected
    close also changes the next row's return. A change in volatility alone is not
    listed. Missing values equal each other.
    """
    def side(daily: DataFrame, name: str) -> DataFrame:
        metrics = [F.col(x).alias(f"{short}_{name}") for x, short in RESTATED_METRICS.items()]
        return daily.select("ticker", "price_date", F.lit(True).alias(name), *metrics)

    both = side(before, "before").join(side(after, "after"), ["ticker", "price_date"], "full")
    same = F.col("close_before").eqNullSafe(F.col("close_after")) & F.col("return_before").eqNullSafe(F.col("return_after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(~same, "changed")
    metrics = [f"{short}_{name}" for short in RESTATED_METRICS.values() for name in ("before", "after")]
    return both.select("ticker", "price_date", change.alias("change"), *metrics).where("change is not null")


def volatility_forecast(daily: DataFrame) -> DataFrame:
    """Per ticker: its 30-row volatility as expected ``AHEAD`` rows after its last
    one, and the same forecast made ``AHEAD`` rows ago beside what came true.

    Volatility returns to a ticker's usual level, the geometric mean of its daily
    moves so far, which a few wrong prices hardly change. How much of the distance
    lasts is fitted for all tickers together, by a regression on logarithms over
    the whole history. The forecast of the past is fitted without the last
    ``AHEAD`` rows of any ticker. Tickers with fewer than ``FORECAST_ROWS`` rows
    are left out; those that never moved are expected at 0.
    """
    def log(x: Column) -> Column:
        return F.when((x > 0) & _finite(x), F.ln(x))  # else NULL, which the sums skip

    so_far = by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    rows = daily.select(
        "ticker", "price_date",
        F.col("rolling_30d_volatility").alias("volatility"),
        F.avg(log(F.abs("daily_return_pct"))).over(so_far).alias("level"),
        (F.count("*").over(Window.partitionBy("ticker")) - F.row_number().over(by_ticker())).alias("left"),
        F.lead("rolling_30d_volatility", AHEAD).over(by_ticker()).alias("outcome"),
    )
    rows = rows.withColumn("distance", log(F.col("volatility")) - F.col("level"))

    def fitted(left: int) -> Column:
        """Slope and intercept over the rows whose outcome has ``left`` rows after it."""
        known = rows.where(F.col("left") >= left + AHEAD).withColumn("later", log(F.col("outcome")) - F.col("level"))
        slope, start = (F.coalesce(f("later", "distance"), F.lit(0.0)) for f in (F.regr_slope, F.regr_intercept))
        return known.agg(F.struct(slope.alias("slope"), start.alias("start"))).scalar()

    def row_with(left: int) -> Column:
        return F.max(F.when(F.col("left") == left, F.struct("price_date", "volatility", "level", "distance")))

    def expected(row: str, fit: str) -> Column:
        distance = F.col(f"{fit}.start") + F.col(f"{fit}.slope") * F.coalesce(f"{row}.distance", F.lit(0.0))
        forecast = F.col(f"{row}.level") + distance
        return F.when(forecast.isNull(), 0.0).otherwise(F.exp(F.least(forecast, F.lit(LARGEST_LOG))))

    ends = rows.groupBy("ticker").agg(F.count("*").alias("rows"), row_with(0).alias("last"), row_with(AHEAD).alias("test"))
    ends = ends.where(F.col("rows") >= FORECAST_ROWS).withColumns({"fit": fitted(0), "test_fit": fitted(AHEAD)})
    return ends.select(
        "ticker",
        F.col("last.price_date").alias("latest_date"),
        expected("last", "fit").alias("forecast"),
        F.col("test.price_date").alias("test_date"),
        expected("test", "test_fit").alias("test_forecast"),
        F.col("test.volatility").alias("naive"),
        F.col("last.volatility").alias("actual"),
    )
