"""Monitoring of loads and conversions: how stale the rates behind USD
closes are, how much late deliveries backfill, which vendor revisions the
insert-only merge leaves out, how much of a USD return is currency, and how the
loads of each day went."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BASE_CURRENCY, TRACKED_CURRENCIES
from ..functions import local_date, round_half_away
from ..operators import merge
from ..sources import landed

STALE_AFTER_DAYS = 3


def fx_rate_staleness(usd_closes: DataFrame, stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per non-USD currency: how old the as-of rates behind its USD closes are.

    ``usd_closes`` is the output of ``usd_close_all_currencies``. Age is
    price date minus rate date in days; a close with no rate counts as
    missing. One partial aggregate per currency.
    """
    foreign = usd_closes.where(F.col("currency") != F.lit(BASE_CURRENCY))
    age = F.datediff("price_date", "fx_rate_date")
    return foreign.groupBy("currency").agg(
        F.count("fx_rate_date").alias("conversions"),
        F.count_if(F.col("fx_rate_date").isNull()).alias("missing_rate"),
        F.max(age).alias("max_age_days"),
        round_half_away(F.avg(age), 2).alias("mean_age_days"),
        F.count_if(age > stale_after_days).alias("stale_conversions"),
    )


def late_fills(inserted: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ticker: merged rows that fill gaps in the stored history versus new days.

    A merged row fills a gap when its date lies between the ticker's first and
    last stored dates; otherwise it extends the history, at either end. Tickers
    with no stored history only extend it.
    """
    known = stored.groupBy("ticker").agg(F.min("date").alias("_stored_from"), F.max("date").alias("_stored_until"))
    rows = inserted.select("ticker", "date").join(known, "ticker", "left")
    fills = F.coalesce(F.col("date").between(F.col("_stored_from"), F.col("_stored_until")), F.lit(False))
    return rows.groupBy("ticker").agg(
        F.count_if(fills).alias("gap_fills"),
        F.count_if(~fills).alias("new_days"),
        F.min(F.when(fills, F.col("date"))).alias("earliest_fill"),
        F.max(F.when(fills, F.col("date"))).alias("latest_fill"),
    )


def revision_summary(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ticker and month: landed revisions the merge ignored, and the
    largest close move they carried (percent of the stored close, 4 places)."""
    pairs = merge.ignored_revisions(batch, stored)
    move = F.abs(F.try_divide(F.col("landed_close") - F.col("stored_close"), F.col("stored_close"))) * F.lit(100.0)
    return pairs.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("revisions"),
        round_half_away(F.max(F.when(F.col("stored_close") != 0, move)), 4).alias("max_close_move_pct"),
    )


def usd_return_attribution(daily: DataFrame, usd_daily: DataFrame) -> DataFrame:
    """Per ticker and day: the USD return split into price and currency parts.

    Over the days that have both a native and a USD daily return:
    ``(1 + usd) = (1 + native) * (1 + currency)``, so the currency part is
    ``((1 + usd/100) / (1 + native/100) - 1) * 100``, 4 places; NULL when the
    native return is -100%. After days without a usable rate the USD return
    spans more days than the native one; such days are left out. Both inputs
    are partitioned by ticker already, so the join adds no shuffle of its own
    when they come from one plan.
    """
    since = F.lag("price_date").over(Window.partitionBy("ticker").orderBy("price_date"))
    native = daily.select("ticker", "price_date", F.col("daily_return_pct").alias("native_return_pct"), since.alias("_since"))
    usd = usd_daily.select(
        "ticker", "price_date", "currency", F.col("daily_return_usd_pct").alias("usd_return_pct"), since.alias("_usd_since")
    )
    both = native.join(usd, ["ticker", "price_date"], "inner").where(
        F.col("native_return_pct").isNotNull() & F.col("usd_return_pct").isNotNull() & (F.col("_since") == F.col("_usd_since"))
    )
    growth = F.try_divide(F.lit(1.0) + F.col("usd_return_pct") / F.lit(100.0), F.lit(1.0) + F.col("native_return_pct") / F.lit(100.0))
    currency_part = F.when(F.col("native_return_pct") != F.lit(-100.0), (growth - F.lit(1.0)) * F.lit(100.0))
    return both.select(
        "ticker",
        "price_date",
        "currency",
        "native_return_pct",
        "usd_return_pct",
        round_half_away(currency_part, 4).alias("currency_return_pct"),
    )


def ingestion_health(
    log: DataFrame, landed_bars: DataFrame, landed_fx: DataFrame, instruments: DataFrame, currencies=TRACKED_CURRENCIES
) -> DataFrame:
    """Per source and UTC day: the loads run and what they inserted, beside the
    input that landed and the share of it that was refused.

    Input that no load picked up shows 0 loads, and days without input have no
    share. Bars are refused if their ticker is not tracked or the raw table would
    not take them; since that depends on ticker and date only, bars are counted by
    ticker and day before they meet the instruments.
    """
    loads = log.groupBy("source", F.col("started_at").cast("date").alias("day")).agg(
        F.count("*").alias("loads"), F.count_if(F.col("status") == "error").alias("errors"), F.sum("records_loaded").alias("rows_inserted")
    )
    utc_day = lambda at: local_date(F.col(at), F.lit("UTC")).alias("day")
    dated = local_date(F.col("ts"), F.col("exchange_tz")).isNotNull().alias("dated")
    bars = landed_bars.groupBy("ticker", utc_day("landed_at"), dated).agg(F.count("*").alias("rows"))
    named = instruments.select("ticker", "ticker_name", F.lit(True).alias("tracked"))
    bars = bars.join(named, "ticker", "left").withColumn("date", F.when(F.col("dated"), F.col("day")))
    refused = F.col("tracked").isNull() | (F.size(merge.broken_rules()) > 0)
    prices = bars.select(F.lit("prices").alias("source"), "day", "rows", refused.alias("refused"))
    payloads = landed.parse_payloads(landed_fx, currencies)
    fx = payloads.select(F.lit("fx").alias("source"), utc_day("fetched_at"), F.lit(1).cast("long").alias("rows"), (F.col("_status") != "ok").alias("refused"))
    rejected = F.sum(F.when(F.col("refused"), F.col("rows")).otherwise(0))
    arrived = prices.unionByName(fx).groupBy("source", "day").agg(F.sum("rows").alias("input_rows"), rejected.alias("rejected_rows"))
    counts = ("loads", "errors", "rows_inserted", "input_rows", "rejected_rows")
    both = loads.unionByName(arrived, allowMissingColumns=True).groupBy("source", "day")
    return both.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(x) for x in counts]).withColumn(
        "rejected_share", F.try_divide("rejected_rows", "input_rows")
    )


def delivery_lags(bars: DataFrame) -> DataFrame:
    """Per number of days after the trading day: the bars that first landed then,
    and those that changed no more from then on.

    ``bars`` are normalised landed bars. Bars from before their ticker's first
    delivery are backfill and left out, as are rows without a landing time.
    ``settled_share`` is the share of bars settled so far: a load that looks back
    n days misses no correction for the share at lag n. Repeated deliveries are
    merged before the shuffle.
    """
    utc_day = lambda at: local_date(F.col(at), F.lit("UTC"))
    version = F.struct("open", "high", "low", "close", "volume")
    landed_bars = bars.where("landed_at is not null and date is not null")
    versions = landed_bars.groupBy("ticker", "date", "landed_at").agg(F.min(version).alias("least"), F.max(version).alias("most"))
    # A delivery starts a new state unless it and the one before hold one and the same version.
    order = Window.partitionBy("ticker", "date").orderBy("landed_at")
    same = F.col("least").eqNullSafe(F.col("most")) & F.lag("least").over(order).eqNullSafe(F.col("least")) & F.lag("most").over(order).eqNullSafe(F.col("least"))
    states = versions.withColumn("changed", F.lag("landed_at").over(order).isNull() | ~same)
    delivered = states.groupBy("ticker", "date").agg(F.min("landed_at").alias("first"), F.max(F.when(F.col("changed"), F.col("landed_at"))).alias("settled"))
    began = landed_bars.groupBy("ticker").agg(F.min("landed_at").alias("began"))
    current = delivered.join(began, "ticker").where(F.col("date") >= utc_day("began"))

    lag = lambda at: F.datediff(utc_day(at), "date").cast("long")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    events = F.array(
        F.struct(lag("first").alias("lag_days"), one.alias("first_delivered"), none.alias("settled")),
        F.struct(lag("settled").alias("lag_days"), none.alias("first_delivered"), one.alias("settled")),
    )
    lags = current.select(F.inline(events)).groupBy("lag_days").agg(F.sum("first_delivered").alias("first_delivered"), F.sum("settled").alias("settled"))
    # One row per lag, so a few thousand rows at most meet in these windows.
    so_far, all_lags = Window.partitionBy(F.lit(0)).orderBy("lag_days"), Window.partitionBy(F.lit(0))
    return lags.withColumn("settled_share", F.sum("settled").over(so_far) / F.sum("settled").over(all_lags))
