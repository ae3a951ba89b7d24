"""Layer builds: staging views, mart tables, checks, and the nightly run.

Models build in dependency order: the two staging views, then the daily and
currency-impact marts, then the executive summary from the *written* daily
mart. Marts are replaced in full each time, which keeps every window right
after late or backfilled rows arrive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DAILY_LOOKBACK_DAYS, TRACKED_CURRENCIES
from ..operators import quality, staging
from ..schemas import PRICE_HISTORY
from ..sources import landed
from ..sources.warehouse import Warehouse
from . import loads, marts

STAGING_VIEWS = ("stg_price_history", "stg_exchange_rates")
MART_TABLES = ("mart_daily_performance", "mart_currency_impact", "mart_executive_summary")


@dataclass
class LayerBuild:
    models: dict
    summary: DataFrame


def materialize_layers(wh: Warehouse, instruments: DataFrame, now) -> LayerBuild:
    """Publish staging views and replace the three marts; returns the models.

    The staging views and the written marts are also registered as session
    views under their model names, so SQL users can query them directly.
    ``summary`` holds one row per model: name, layer, kind and row count,
    computed lazily in one job when it is read.
    """
    stg_prices = staging.stg_price_history(wh.raw("price_history"))
    stg_rates = staging.stg_exchange_rates(wh.raw("exchange_rates"))
    stg_prices.createOrReplaceTempView("stg_price_history")
    stg_rates.createOrReplaceTempView("stg_exchange_rates")
    daily = wh.write_mart("mart_daily_performance", marts.mart_daily_performance(stg_prices), **marts.DAILY_LAYOUT)
    impact = wh.write_mart("mart_currency_impact", marts.mart_currency_impact(stg_prices, stg_rates, instruments))
    summary = wh.write_mart("mart_executive_summary", marts.mart_executive_summary(daily, instruments, now))
    for name, table in (
        ("mart_daily_performance", daily),
        ("mart_currency_impact", impact),
        ("mart_executive_summary", summary),
    ):
        table.createOrReplaceTempView(name)
    models = {
        "stg_price_history": stg_prices,
        "stg_exchange_rates": stg_rates,
        "mart_daily_performance": daily,
        "mart_currency_impact": impact,
        "mart_executive_summary": summary,
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"),
            F.lit("staging" if name in STAGING_VIEWS else "marts").alias("layer"),
            F.lit("view" if name in STAGING_VIEWS else "table").alias("kind"),
            "row_count",
        )
        for name, df in models.items()
    ]
    built = counts[0]
    for more in counts[1:]:
        built = built.unionByName(more)
    return LayerBuild(models, built)


@dataclass
class NightlyRun:
    load_log: DataFrame
    layers: LayerBuild
    report: DataFrame
    failed: list

    @property
    def passed(self) -> bool:
        return not self.failed


def nightly_run(
    wh: Warehouse,
    landed_bars: DataFrame,
    landed_fx: DataFrame,
    instruments: DataFrame,
    as_of,
    now,
    lookback_days: int = DAILY_LOOKBACK_DAYS,
    currencies=TRACKED_CURRENCIES,
) -> NightlyRun:
    """Daily load, then a full rebuild of staging and marts, then the checks.

    A load failure of one source is logged, not fatal. The run fails when
    any check fails; the marts are already replaced by then.
    """
    log = loads.audited_load(wh, landed_bars, landed_fx, instruments, as_of, now, lookback_days, currencies)
    built = materialize_layers(wh, instruments, now)
    models = {k: v for k, v in built.models.items() if k != "mart_currency_impact"}
    report = quality.quality_report(models)
    report = wh.spark.createDataFrame(report.collect(), report.schema)  # one row a check, run once
    return NightlyRun(log, built, report, quality.failed_checks(report))


def published_models(wh: Warehouse) -> dict:
    """The models that declare checks, marts as last published."""
    return {
        "stg_price_history": staging.stg_price_history(wh.raw("price_history")),
        "stg_exchange_rates": staging.stg_exchange_rates(wh.raw("exchange_rates")),
        "mart_daily_performance": wh.mart("mart_daily_performance"),
        "mart_executive_summary": wh.mart("mart_executive_summary"),
    }


def rebuild_daily_performance(wh: Warehouse, landed_bars: DataFrame, instruments: DataFrame, now) -> DataFrame:
    """Merge every landed bar, then rebuild the daily mart over the result.

    Late and backfilled rows take their place in every window, so rows of
    keys the merge did not touch can change too.
    """
    loads.merge_price_history(wh, landed.first_bars(landed_bars, instruments), now)
    stg_prices = staging.stg_price_history(wh.raw("price_history").select(*PRICE_HISTORY.names))
    return wh.write_mart("mart_daily_performance", marts.mart_daily_performance(stg_prices), **marts.DAILY_LAYOUT)
