"""Price history put right after the fact.

The raw price table keeps the first row it ever got for a ticker and day. Three
jobs make up for what that leaves open, each in a table of its own: putting old
prices on the vendor's latest split and dividend adjustment, taking every bar's
latest delivered values, and finding the trading days that never arrived.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.merge import PRICE_KEY, conforms
from ..schemas import PRICE_HISTORY

PRICES = ("open", "high", "low", "close")
#: Relative differences up to this are rounding.
TOLERANCE = 1e-6
#: A volume that moves against the prices within this share was split with them.
VOLUME_TOLERANCE = 0.01

# How restated and re-adjusted histories are laid out when written.
HISTORY_LAYOUT = {"bucket_by": ("ticker",), "sort_by": PRICE_KEY}
RESTATED_COLUMNS = ("ticker", "ticker_name", "date", *PRICES, "volume", "origin")


# -- vendor adjustments -------------------------------------------------------
def _stored_seconds() -> Column:
    """When a stored row was loaded, in seconds of UTC; without a load time, at
    the end of its trading day."""
    at = F.col("ingested_at")
    clock = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    return F.coalesce(F.unix_date(at.cast("date")) * F.lit(86400).cast("long") + clock, (F.unix_date("date") + 1) * F.lit(86400).cast("long"))


def _product(events: Column) -> Column:
    return F.aggregate(events, F.lit(1.0), lambda x, e: x * e["factor"])


def price_adjustments(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """(ticker, events): the splits and dividends that the vendor has worked into
    its prices since the stored rows were loaded.

    ``bars`` are normalised landed bars. An adjustment multiplies open, high, low
    and close of every earlier day by one factor, so it shows wherever two
    versions of a bar differ in just that way; a partial bar or a correction does
    not. Each event has the last ``date`` that it changes, the ``factor``, the
    seconds ``since`` and ``until`` between which the vendor applied it, and
    whether volumes were ``split`` with the prices.

    One event shows on all bars of a delivery. They are taken from the latest day
    backwards, and a bar adds an event only for what the events found so far in
    the same stretch of time do not explain. A ticker has a few events a year.
    """
    columns = ["ticker", "date", *PRICES, "volume"]
    versions = stored.select(*columns, _stored_seconds().alias("at")).unionByName(
        bars.select(*columns, F.floor(F.unix_micros("landed_at") / 1_000_000).alias("at"))
    )
    for price in PRICES:
        versions = versions.where((F.col(price) > 0) & (F.col(price) < float("inf")))
    order = Window.partitionBy(*PRICE_KEY).orderBy("at", *PRICES, "volume")
    pairs = versions.withColumn("old", F.lag(F.struct("at", *PRICES, "volume")).over(order)).where("old.at < at")
    factor = F.col("close") / F.col("old.close")
    for price in PRICES[:3]:
        pairs = pairs.where(F.abs(F.col(price) / F.col(f"old.{price}") / factor - 1) <= TOLERANCE)
    volumes = F.try_divide(F.col("volume"), F.col("old.volume"))
    split = F.coalesce((F.abs(volumes * factor - 1) <= VOLUME_TOLERANCE) & (F.abs(volumes * factor - 1) < F.abs(volumes - 1)), F.lit(False))
    changes = pairs.where(F.abs(factor - 1) > TOLERANCE).select(
        "ticker", F.struct((-F.unix_date("date")).alias("order"), F.col("at").alias("until"), F.col("old.at").alias("since"), "date", factor.alias("factor"), split.alias("split")).alias("change")
    )

    def shared(e: Column, x: Column) -> Column:
        """Whether two changes fall in the same stretch of time, for the most part."""
        both = F.least(e["until"], x["until"]) - F.greatest(e["since"], x["since"])
        return 2 * both > F.least(e["until"] - e["since"], x["until"] - x["since"])

    def add(events: Column, x: Column) -> Column:
        left = x["factor"] / _product(F.filter(events, lambda e: shared(e, x)))
        event = F.struct(x["date"].alias("date"), x["since"].alias("since"), x["until"].alias("until"), left.alias("factor"), x["split"].alias("split"))
        return F.when(F.abs(left - 1) > TOLERANCE, F.concat(events, F.array(event))).otherwise(events)

    none = F.array().cast("array<struct<date: date, since: bigint, until: bigint, factor: double, split: boolean>>")
    grouped = changes.groupBy("ticker").agg(F.array_sort(F.collect_list("change")).alias("changes"))
    return grouped.select("ticker", F.aggregate("changes", none, add).alias("events"))


def readjust_price_history(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Every stored row with its prices on the vendor's latest adjustment.

    A row is multiplied by all adjustments that concern its day and came after it
    was loaded (``adjustment``, 1 for most rows), and a split also divides its
    volume. Nothing else changes and no row is lost; ``ingested_at`` stays, so
    that adjusting the result once more with the same bars changes nothing.
    """
    rows = stored.select(*PRICE_HISTORY.names).join(price_adjustments(stored, bars), "ticker", "left")
    events = F.coalesce("events", F.array().cast("array<struct<date: date, since: bigint, until: bigint, factor: double, split: boolean>>"))
    due = F.filter(events, lambda e: (e["date"] >= F.col("date")) & (2 * _stored_seconds() < e["since"] + e["until"]))
    rows = rows.withColumn("due", due).withColumn("adjustment", _product(F.col("due")))
    splits = _product(F.filter("due", lambda e: e["split"]))
    adjusted = {price: F.col(price) * F.col("adjustment") for price in PRICES}
    volume = F.when(splits == 1, F.col("volume")).otherwise(F.round(F.col("volume") / splits).cast("long"))
    return rows.withColumns(adjusted | {"volume": volume}).select(*PRICE_HISTORY.names, "adjustment")


# -- latest values ------------------------------------------------------------
def restate_price_history(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per ticker and day with the latest values delivered for it.

    Any landed bar with a close that the raw table would take beats a stored
    row. Among landed bars the one that landed last wins, among stored rows the
    one loaded last; ties go to the smallest values. A row's values all come from
    the winner (``origin``), as delivered.
    """
    columns = ["ticker", "ticker_name", "date", *PRICES, "volume"]
    landed = conforms(bars).where(F.col("close").isNotNull()).select(*columns, F.lit("landed").alias("origin"), "landed_at")
    kept = stored.select(*columns, F.lit("stored").alias("origin"), "ingested_at")
    ties = [F.col(x).asc_nulls_last() for x in ("close", "open", "high", "low", "volume", "ticker_name")]
    latest = Window.partitionBy(*PRICE_KEY).orderBy("origin", F.col("landed_at").desc(), F.col("ingested_at").desc_nulls_last(), *ties)
    ranked = landed.unionByName(kept, allowMissingColumns=True).withColumn("place", F.row_number().over(latest))
    return ranked.where("place = 1").select(*RESTATED_COLUMNS)


# -- missing days -------------------------------------------------------------
def market_of(ticker: Column) -> Column:
    """A ticker's market: its suffix from the last dot on, ``-USD`` for crypto
    pairs, and the empty text for all others."""
    return (
        F.when(ticker.contains("."), F.concat(F.lit("."), F.substring_index(ticker, ".", -1)))
        .when(ticker.endswith("-USD"), F.lit("-USD"))
        .otherwise(F.lit(""))
    )


def trading_calendar(keys: DataFrame) -> DataFrame:
    """(market, date, trades, days) from distinct (ticker, date) pairs.

    A market trades on a date if at least half of its tickers that are active
    then have a row; a ticker is active from its first to its last row. ``days``
    counts the trading days up to the date. The windows run over dates, not rows.
    """
    spans = keys.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last")).withColumn("market", market_of(F.col("ticker")))
    zero = F.lit(0)
    counts = (
        keys.select(market_of(F.col("ticker")).alias("market"), "date", F.lit(1).alias("held"), zero.alias("change"))
        .unionByName(spans.select("market", F.col("first").alias("date"), zero.alias("held"), F.lit(1).alias("change")))
        .unionByName(spans.select("market", F.date_add("last", 1).alias("date"), zero.alias("held"), F.lit(-1).alias("change")))
        .groupBy("market", "date").agg(F.sum("held").alias("held"), F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("market").orderBy("date")
    trades = (F.col("held") > 0) & (2 * F.col("held") >= F.sum("change").over(so_far))
    dated = counts.withColumn("trades", trades)
    return dated.select("market", "date", "trades", F.count_if("trades").over(so_far).alias("days"))


def history_gaps(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Runs of trading days missing between two stored days of a ticker.

    The number of trading days before each stored day tells how many lie between
    it and the next one; only those missing are then looked up one by one.
    ``landed_days`` of them occur among ``bars`` and can be filled from there.
    """
    keys = stored.select(*PRICE_KEY).distinct()
    calendar = trading_calendar(keys)
    placed = keys.withColumn("market", market_of(F.col("ticker"))).join(calendar, ["market", "date"])
    before = F.col("days") - F.col("trades").cast("int")
    following = F.lead(before).over(Window.partitionBy("ticker").orderBy("date"))
    gaps = placed.select("ticker", "market", "days", following.alias("until")).where("until > days")
    missing = gaps.select("ticker", "market", F.col("days").alias("gap"), F.explode(F.sequence(F.col("days") + 1, F.col("until"))).alias("days"))
    dated = missing.join(calendar.where("trades").select("market", "days", "date"), ["market", "days"])
    landed = bars.select(*PRICE_KEY).distinct().withColumn("landed", F.lit(True))
    return dated.join(landed, list(PRICE_KEY), "left").groupBy("ticker", "gap").agg(
        F.min("date").alias("gap_start"),
        F.max("date").alias("gap_end"),
        F.count("date").alias("missing_days"),
        F.count("landed").alias("landed_days"),
    ).drop("gap")
