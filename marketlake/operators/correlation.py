"""Benchmark pairing and grouped Pearson correlation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_WATCHLIST
from ..functions import round_half_away
from .filters import filter_trailing_days, watchlist_tickers

CORRELATION_PLACES = 3


def benchmark_tickers(watchlist: DataFrame, list_name: str = DEFAULT_WATCHLIST) -> DataFrame:
    return watchlist_tickers(watchlist, list_name, role="benchmark")


def pair_with_benchmark(daily: DataFrame, benchmark: DataFrame, days: int, as_of=None) -> DataFrame:
    """Each non-benchmark daily return in the window beside the benchmark's.

    Returns come from the full history; the window is applied afterwards.
    The benchmark side holds one row per date of the window (at most
    ``days + 1`` rows), which bounds its broadcast.
    """
    eligible = filter_trailing_days(daily, days, as_of).where(F.col("daily_return_pct").isNotNull())
    bench_keys = F.broadcast(benchmark.select("ticker").distinct())
    bench = eligible.join(bench_keys, "ticker", "left_semi").select(
        "price_date", F.col("daily_return_pct").alias("benchmark_return")
    )
    others = eligible.join(bench_keys, "ticker", "left_anti")
    return others.join(F.broadcast(bench), "price_date", "inner").select(
        "ticker",
        "ticker_name",
        "price_date",
        F.col("daily_return_pct").alias("asset_return"),
        "benchmark_return",
    )


def grouped_correlation(pairs: DataFrame, group: str = "ticker_name", x: str = "asset_return", y: str = "benchmark_return") -> DataFrame:
    """Sample Pearson correlation per group, 3 places.

    NULL with fewer than two pairs or zero variance on either side. The
    moments aggregate partially before the shuffle, so a group holding a
    large share of the pairs costs no more than any other.
    """
    pairs = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = pairs.groupBy(group).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    ratio = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    # greatest/least skip NULLs, so the clamp stays inside the guard.
    corr = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return g.select(group, "pairs", round_half_away(corr, CORRELATION_PLACES).alias("correlation"))
