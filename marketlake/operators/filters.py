"""Row filters of the reports: trailing windows, watchlists, defined metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_WATCHLIST
from ..functions import as_date


def latest_date(df: DataFrame, column: str = "price_date") -> Column:
    """The greatest ``column`` value of ``df`` as a scalar subquery.

    The value stays inside the plan: Spark evaluates it once, before the
    filter that uses it, and nothing passes through the driver.
    """
    return df.select(F.max(column)).scalar()


def resolve_as_of(df: DataFrame, as_of=None, column: str = "price_date") -> Column:
    return latest_date(df, column) if as_of is None else as_date(as_of)


def filter_trailing_days(df: DataFrame, days: int, as_of=None, column: str = "price_date") -> DataFrame:
    """Rows with ``column >= as_of - days``, inclusive, with no upper bound.

    ``as_of`` defaults to the latest date in ``df``. Window values computed
    earlier are kept as they are, not recomputed inside the window.
    """
    bound = F.date_sub(resolve_as_of(df, as_of, column), days)
    return df.where(F.col(column) >= bound)


def watchlist_tickers(watchlist: DataFrame, list_name: str = DEFAULT_WATCHLIST, role: str | None = None) -> DataFrame:
    """Distinct tickers of one watchlist, optionally of one role."""
    cond = F.col("list_name") == F.lit(list_name)
    if role is not None:
        cond = cond & (F.col("role") == F.lit(role))
    return watchlist.where(cond).select("ticker").distinct()


def filter_watchlist(df: DataFrame, watchlist: DataFrame, list_name: str = DEFAULT_WATCHLIST) -> DataFrame:
    """Rows whose ticker is exactly a ticker of the list, whatever its role.

    A watchlist is a hand-kept dashboard list of a few dozen names at most,
    so it is broadcast to a semi join instead of shuffling the series.
    """
    return df.join(F.broadcast(watchlist_tickers(watchlist, list_name)), "ticker", "left_semi")


def filter_defined_metric(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is defined; zero counts as defined."""
    return df.where(F.col(column).isNotNull())
