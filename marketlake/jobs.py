"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stored and landed tables as Parquet
datasets named after the tables (``price_history.parquet`` and so on). Jobs
that only read return a lazy DataFrame. Jobs that write (loads, marts,
layer builds, streams) write into a fresh warehouse below the session's
``spark.checkpoint.dir``, treat the tables folder as the stored snapshot
it starts from, and return what they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config
from .operators import correlation, filters, fx, merge, quality, series, staging
from .plans import analysis, history, layers, loads, marts, monitoring, publishing, reports
from .session import new_run_folder, run_database
from .streaming import ingest
from .sources import landed
from .sources.tables import TableFolder
from .sources.warehouse import Warehouse


# -- shared building blocks ---------------------------------------------------
def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def _warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    root = new_run_folder(spark)
    return Warehouse(spark, root, seed=tables_dir, database=run_database(root))


def _staged_prices(t: TableFolder) -> DataFrame:
    return staging.stg_price_history(t.price_history)


def _staged_rates(t: TableFolder) -> DataFrame:
    return staging.stg_exchange_rates(t.exchange_rates)


def _daily(t: TableFolder) -> DataFrame:
    return marts.mart_daily_performance(_staged_prices(t))


def _latest_day(t: TableFolder):
    """The latest price date, as a scalar subquery over the staged rows.

    De-duplication keeps every (ticker, date) key, so this equals the daily
    mart's latest date, at the cost of one scan and a partial max instead of
    the mart's shuffles.
    """
    return filters.latest_date(_staged_prices(t))


def _summary(t: TableFolder, as_of=None) -> DataFrame:
    return marts.mart_executive_summary(_daily(t), t.instruments, config.DEFAULT_NOW, as_of=as_of)


# -- staging ---------------------------------------------------------------------
def stg_price_history(spark, tables_dir):
    """Staged prices, published as the ``stg_price_history`` view."""
    df = _staged_prices(_tables(spark, tables_dir))
    df.createOrReplaceTempView("stg_price_history")
    return df


def stg_exchange_rates(spark, tables_dir):
    """Staged rates, published as the ``stg_exchange_rates`` view."""
    df = _staged_rates(_tables(spark, tables_dir))
    df.createOrReplaceTempView("stg_exchange_rates")
    return df


def filter_currency_pair(spark, tables_dir):
    """Staged USD/ZAR rates, the pair the currency-impact mart converts with."""
    return staging.filter_currency_pair(_staged_rates(_tables(spark, tables_dir)))


def distinct_price_dates(spark, tables_dir):
    """Every date on which any staged price exists: the probes of the as-of rate lookup."""
    return staging.distinct_price_dates(_staged_prices(_tables(spark, tables_dir)))


def tag_currency(spark, tables_dir):
    """Each priced ticker's quote currency, USD when the instrument names none."""
    t = _tables(spark, tables_dir)
    tickers = _staged_prices(t).select("ticker").distinct()
    return fx.tag_currency(tickers, t.instruments)


# -- daily mart and its parts ---------------------------------------------------
def mart_daily_performance(spark, tables_dir):
    """The daily mart, written as a mart table and read back."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return wh.write_mart("mart_daily_performance", _daily(t), **marts.DAILY_LAYOUT)


def previous_close(spark, tables_dir):
    """Each de-duplicated daily row with the close of the ticker's previous surviving row."""
    t = _tables(spark, tables_dir)
    days = series.one_row_per_day(_staged_prices(t))
    return series.previous_close(days).select("ticker", "price_date", "close_price", "prev_close_price")


def percent_change(spark, tables_dir):
    """Each daily row's close against the previous close, as a 4-place percent change."""
    d = _daily(_tables(spark, tables_dir))
    return d.select(
        "ticker",
        "price_date",
        d["prev_close_price"].alias("then"),
        d["close_price"].alias("now"),
        d["daily_return_pct"].alias("pct"),
    )


def rolling_average(spark, tables_dir):
    """Each daily row's mean close over the ticker's last 7 rows."""
    return _daily(_tables(spark, tables_dir)).select("ticker", "price_date", "rolling_7d_avg_price")


def rolling_volatility(spark, tables_dir):
    """Each daily row's sample standard deviation of the last 30 daily returns."""
    return _daily(_tables(spark, tables_dir)).select("ticker", "price_date", "rolling_30d_volatility")


def latest_row_per_key(spark, tables_dir):
    """Each ticker's most recent daily row, stale tickers included."""
    return series.latest_row_per_key(_daily(_tables(spark, tables_dir)))


def lookback_close(spark, tables_dir):
    """Each ticker's last close at least 7 and 30 calendar days before its latest date."""
    return marts.lookback_close(_daily(_tables(spark, tables_dir)))


def join_lookbacks(spark, tables_dir):
    """One row per ticker: latest close and its 7- and 30-day lookback closes."""
    return marts.join_lookbacks(_daily(_tables(spark, tables_dir)))


def period_returns_history(spark, tables_dir):
    """The 7- and 30-calendar-day returns of every ticker on every trading day."""
    return marts.period_returns_history(_daily(_tables(spark, tables_dir)))


def filter_trailing_days(spark, tables_dir):
    """The daily rows of the last 90 days before the latest price date."""
    t = _tables(spark, tables_dir)
    return filters.filter_trailing_days(_daily(t), config.INDEX_WINDOW_DAYS, _latest_day(t))


def filter_watchlist(spark, tables_dir):
    """The daily rows of the tickers on the core watchlist."""
    t = _tables(spark, tables_dir)
    return filters.filter_watchlist(_daily(t), t.watchlist, config.DEFAULT_WATCHLIST)


# -- executive summary and reports ----------------------------------------------
def mart_executive_summary(spark, tables_dir):
    """The summary, built from the written daily mart and written as a mart table."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    daily = wh.write_mart("mart_daily_performance", _daily(t), **marts.DAILY_LAYOUT)
    summary = marts.mart_executive_summary(daily, t.instruments, config.DEFAULT_NOW)
    return wh.write_mart("mart_executive_summary", summary)


def executive_summary_as_of(spark, tables_dir):
    """The executive summary as it stood on 2024-06-30, from the rows up to then."""
    return _summary(_tables(spark, tables_dir), as_of=config.DEFAULT_SUMMARY_AS_OF)


def filter_defined_metric(spark, tables_dir):
    """Summary rows that have a 30-row volatility."""
    return filters.filter_defined_metric(_summary(_tables(spark, tables_dir)), "volatility_30d")


def display_labels(spark, tables_dir):
    """The summary under the market overview's report headers."""
    return reports.display_labels(_summary(_tables(spark, tables_dir)))


def market_overview(spark, tables_dir):
    """Every asset's latest price, returns and volatility, best 1-day return first."""
    return reports.market_overview(_summary(_tables(spark, tables_dir)))


def order_by_metric(spark, tables_dir):
    """Summary rows with their place by 1-day return, computed without one-task sorting."""
    return reports.order_by_metric(_summary(_tables(spark, tables_dir)))


def volatility_ranking(spark, tables_dir):
    """Assets with a 30-row volatility, most volatile first."""
    return reports.volatility_ranking(_summary(_tables(spark, tables_dir)))


def return_ranking(spark, tables_dir):
    """Assets by 30-day return, best first."""
    return reports.return_ranking(_summary(_tables(spark, tables_dir)))


def rebase_to_100(spark, tables_dir):
    """Every ticker's closes of the last 90 days rebased to 100 at its first day in the window."""
    t = _tables(spark, tables_dir)
    return reports.rebase_to_100(_daily(t), config.INDEX_WINDOW_DAYS, _latest_day(t)).select(
        "ticker", "price_date", "base", "index"
    )


def indexed_performance(spark, tables_dir):
    """The core watchlist's last 90 days rebased to 100, for the indexed chart."""
    t = _tables(spark, tables_dir)
    return reports.indexed_performance(
        _daily(t), t.watchlist, config.DEFAULT_WATCHLIST, config.INDEX_WINDOW_DAYS, _latest_day(t)
    )


def order_series(spark, tables_dir):
    """The indexed chart's rows with their place by date, asset and value."""
    t = _tables(spark, tables_dir)
    indexed = reports.indexed_performance(
        _daily(t), t.watchlist, config.DEFAULT_WATCHLIST, config.INDEX_WINDOW_DAYS, _latest_day(t)
    )
    return reports.order_series(indexed)


def fx_trend(spark, tables_dir):
    """Every staged rate of the last 30 days, for the FX trend chart."""
    return reports.fx_trend(_staged_rates(_tables(spark, tables_dir)))


def pair_with_benchmark(spark, tables_dir):
    """Each asset's daily return in the last 90 days beside the benchmark's of the same day."""
    t = _tables(spark, tables_dir)
    return correlation.pair_with_benchmark(
        _daily(t), correlation.benchmark_tickers(t.watchlist), config.CORRELATION_WINDOW_DAYS, _latest_day(t)
    )


def grouped_correlation(spark, tables_dir):
    """Pearson correlation with the benchmark per display name, with the pair count."""
    return correlation.grouped_correlation(pair_with_benchmark(spark, tables_dir))


def benchmark_correlation(spark, tables_dir):
    """Correlation of each asset's daily returns with the benchmark's, best first."""
    t = _tables(spark, tables_dir)
    return reports.benchmark_correlation(_daily(t), t.watchlist, config.CORRELATION_WINDOW_DAYS, _latest_day(t))


# -- currency ---------------------------------------------------------------------
def asof_fx_rate(spark, tables_dir):
    """For each traded date, the newest USD/ZAR rate on or before it."""
    t = _tables(spark, tables_dir)
    return marts.asof_fx_rate(_staged_prices(t), _staged_rates(t))


def attach_fx_rate(spark, tables_dir):
    """Every staged price row with the as-of USD/ZAR rate of its date."""
    t = _tables(spark, tables_dir)
    return marts.attach_fx_rate(_staged_prices(t), _staged_rates(t))


def _currency_impact(t: TableFolder) -> DataFrame:
    return marts.mart_currency_impact(_staged_prices(t), _staged_rates(t), t.instruments)


def mart_currency_impact(spark, tables_dir):
    """The currency-impact mart, written as a mart table and read back."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return wh.write_mart("mart_currency_impact", _currency_impact(t))


def convert_to_usd(spark, tables_dir):
    """Staged closes in USD through the as-of USD/ZAR rate, as the currency mart has them."""
    return marts.convert_to_usd(_currency_impact(_tables(spark, tables_dir)))


def usd_close_all_currencies(spark, tables_dir):
    """Every daily close in USD through the as-of rate of its own currency."""
    t = _tables(spark, tables_dir)
    return marts.usd_close_all_currencies(_daily(t), t.instruments, _staged_rates(t))


def usd_daily_performance(spark, tables_dir):
    """Daily return, 7-row average and 30-row volatility of the USD closes."""
    t = _tables(spark, tables_dir)
    return marts.usd_daily_performance(_daily(t), t.instruments, _staged_rates(t))


def market_index(spark, tables_dir):
    """Daily equal-weighted USD index per quote currency, and of the benchmark alone."""
    t = _tables(spark, tables_dir)
    closes = marts.usd_close_all_currencies(_daily(t), t.instruments, _staged_rates(t))
    return marts.market_index(closes, correlation.benchmark_tickers(t.watchlist))


def currency_impact_summary(spark, tables_dir):
    """Per ticker: 30-day return in native currency and in USD, and the currency's share."""
    t = _tables(spark, tables_dir)
    daily = _daily(t)
    summary = marts.mart_executive_summary(daily, t.instruments, config.DEFAULT_NOW)
    usd_daily = marts.usd_daily_performance(daily, t.instruments, _staged_rates(t))
    return marts.currency_impact_summary(summary, usd_daily, t.instruments)


# -- landed input -------------------------------------------------------------------
def _normalized(t: TableFolder) -> DataFrame:
    return landed.normalize_price_bars(t.landed_bars, t.instruments)


def normalize_price_bars(spark, tables_dir):
    """Landed bars of tracked tickers in the raw price layout."""
    return _normalized(_tables(spark, tables_dir))


def select_ingest_window(spark, tables_dir):
    """Normalised bars of the daily load's 7-day window before 2024-12-31."""
    t = _tables(spark, tables_dir)
    return landed.select_ingest_window(t.landed_bars, t.instruments, config.DEFAULT_LOAD_AS_OF, config.DAILY_LOOKBACK_DAYS)


def parse_fx_payloads(spark, tables_dir):
    """One USD rate row per tracked currency found in each successful payload."""
    return landed.parse_fx_payloads(_tables(spark, tables_dir).landed_fx)


def quarantine_bad_input(spark, tables_dir):
    """Landed input that cannot load, with the reason, while the rest loads."""
    t = _tables(spark, tables_dir)
    return landed.quarantine_bad_input(t.landed_bars, t.landed_fx, t.instruments)


def conform_raw_table(spark, tables_dir):
    """Rule violations of the normalised bars; the raw tables are created if absent."""
    t = _tables(spark, tables_dir)
    _warehouse(spark, tables_dir).ensure_raw_tables()
    return merge.price_rule_violations(_normalized(t))


def new_rows_only(spark, tables_dir):
    """Normalised bars whose (ticker, date) is not yet stored."""
    t = _tables(spark, tables_dir)
    return merge.new_rows_only(_normalized(t), t.price_history)


def load_counts(spark, tables_dir):
    """Per ticker and in total: bars fetched, keys a full merge inserts, rows already stored."""
    t = _tables(spark, tables_dir)
    return merge.load_counts(_normalized(t), t.price_history)


def ignored_revisions(spark, tables_dir):
    """Landed bars that differ from the stored row of their key, which the merge ignores."""
    t = _tables(spark, tables_dir)
    return merge.ignored_revisions(_normalized(t), t.price_history)


# -- loads -------------------------------------------------------------------------
def merge_price_history(spark, tables_dir):
    """Merge every landed bar; returns the rows appended to the raw prices."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return loads.merge_price_history(wh, landed.first_bars(t.landed_bars, t.instruments), config.DEFAULT_NOW).inserted


def merge_exchange_rates(spark, tables_dir):
    """Merge every landed rate payload; returns the rows appended to the raw rates."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return loads.merge_exchange_rates(wh, landed.parse_fx_payloads(t.landed_fx), config.DEFAULT_NOW).inserted


def audited_load(spark, tables_dir):
    """The daily load; returns its two audit rows."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return loads.audited_load(
        wh, t.landed_bars, t.landed_fx, t.instruments, config.DEFAULT_LOAD_AS_OF, config.DEFAULT_NOW
    )


def historical_backfill(spark, tables_dir):
    """The 365-day backfill load; returns its two audit rows."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return loads.historical_backfill(
        wh, t.landed_bars, t.landed_fx, t.instruments, config.DEFAULT_LOAD_AS_OF, config.DEFAULT_NOW
    )


def incremental_ingest(spark, tables_dir):
    """Stream the landed bars and payloads; returns the price rows appended."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    run = ingest.incremental_ingest(
        wh,
        ingest.LandingFiles(t.folder, "landed_bars.parquet"),
        ingest.LandingFiles(t.folder, "landed_fx.parquet"),
        t.instruments,
        f"{wh.root}/streams",
    )
    return run.prices


def incremental_rate_ingest(spark, tables_dir):
    """Stream the landed rate payloads; returns the rate rows appended."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    run = ingest.incremental_ingest(
        wh, None, ingest.LandingFiles(t.folder, "landed_fx.parquet"), t.instruments, f"{wh.root}/streams"
    )
    return run.rates


# -- history put right -------------------------------------------------------------
def readjust_price_history(spark, tables_dir):
    """The stored prices on the vendor's latest split and dividend adjustment, as a table of their own."""
    t = _tables(spark, tables_dir)
    adjusted = history.readjust_price_history(t.price_history, _normalized(t))
    return _warehouse(spark, tables_dir).write_mart("adjusted_price_history", adjusted, **history.HISTORY_LAYOUT)


def restate_price_history(spark, tables_dir):
    """Every bar's latest delivered values, as a table beside the raw prices."""
    t = _tables(spark, tables_dir)
    restated = history.restate_price_history(t.price_history, _normalized(t))
    return _warehouse(spark, tables_dir).write_mart("restated_price_history", restated, **history.HISTORY_LAYOUT)


def history_gaps(spark, tables_dir):
    """Runs of trading days missing in the stored history, and how many of them have landed."""
    t = _tables(spark, tables_dir)
    return history.history_gaps(t.price_history, _normalized(t))


def compact_raw_tables(spark, tables_dir):
    """Merge everything that has landed, then rewrite both raw tables into few files a month."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    loads.merge_price_history(wh, landed.first_bars(t.landed_bars, t.instruments), config.DEFAULT_NOW)
    loads.merge_exchange_rates(wh, landed.parse_fx_payloads(t.landed_fx), config.DEFAULT_NOW)
    return wh.compact("price_history").unionByName(wh.compact("exchange_rates"))


# -- layers, checks, runs ------------------------------------------------------------
def materialize_layers(spark, tables_dir):
    """Build staging views and replace the marts; returns one row per model with its count."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return layers.materialize_layers(wh, t.instruments, config.DEFAULT_NOW).summary


def published_reports(spark, tables_dir):
    """Build the layers once and write every dashboard report from them; returns all their numbers."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    built = layers.materialize_layers(wh, t.instruments, config.DEFAULT_NOW)
    return publishing.publish_reports(wh, built.models, t.watchlist)


def _built_models(t: TableFolder) -> dict:
    staged = _staged_prices(t)
    daily = marts.mart_daily_performance(staged)
    return {
        "stg_price_history": staged,
        "stg_exchange_rates": _staged_rates(t),
        "mart_daily_performance": daily,
        "mart_executive_summary": marts.mart_executive_summary(daily, t.instruments, config.DEFAULT_NOW),
    }


def quality_report(spark, tables_dir):
    """The 19 declared checks on the staged and mart models."""
    return quality.quality_report(_built_models(_tables(spark, tables_dir)))


def raw_quality_report(spark, tables_dir):
    """The declared key, NOT NULL and length checks on the stored raw tables."""
    t = _tables(spark, tables_dir)
    return quality.raw_quality_report({"price_history": t.price_history, "exchange_rates": t.exchange_rates})


def check_not_null(spark, tables_dir):
    """Staged price rows without a display name."""
    return quality.check_not_null(_staged_prices(_tables(spark, tables_dir)), "ticker_name")


def check_unique(spark, tables_dir):
    """Display names shared by more than one instrument, which merge assets in the correlation report."""
    return quality.check_unique(_tables(spark, tables_dir).instruments, "ticker_name")


def check_unique_combination(spark, tables_dir):
    """Staged (ticker, date) keys stored more than once."""
    return quality.check_unique_combination(_staged_prices(_tables(spark, tables_dir)), ("ticker", "price_date"))


def nightly_run(spark, tables_dir):
    """Load, rebuild and check; returns the check report of the run."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    run = layers.nightly_run(
        wh, t.landed_bars, t.landed_fx, t.instruments, config.DEFAULT_LOAD_AS_OF, config.DEFAULT_NOW
    )
    return run.report


def rebuild_daily_performance(spark, tables_dir):
    """Merge every landed bar, then rebuild the daily mart so late rows enter every window."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return layers.rebuild_daily_performance(wh, t.landed_bars, t.instruments, config.DEFAULT_NOW)


# -- monitoring ------------------------------------------------------------------
def fx_rate_staleness(spark, tables_dir):
    """Per currency: age of the as-of rates behind the USD closes."""
    t = _tables(spark, tables_dir)
    return monitoring.fx_rate_staleness(marts.usd_close_all_currencies(_daily(t), t.instruments, _staged_rates(t)))


def late_fills(spark, tables_dir):
    """Per ticker: merged landed rows that fill stored gaps versus new days."""
    t = _tables(spark, tables_dir)
    inserted = merge.price_inserts(landed.first_bars(t.landed_bars, t.instruments), t.price_history, config.DEFAULT_NOW)
    return monitoring.late_fills(inserted, t.price_history)


def revision_summary(spark, tables_dir):
    """Per ticker and month: vendor revisions the insert-only merge ignored."""
    t = _tables(spark, tables_dir)
    return monitoring.revision_summary(_normalized(t), t.price_history)


def usd_return_attribution(spark, tables_dir):
    """Per ticker and day: the USD return split into price and currency parts."""
    t = _tables(spark, tables_dir)
    daily = _daily(t)
    return monitoring.usd_return_attribution(daily, marts.usd_daily_performance(daily, t.instruments, _staged_rates(t)))


def ingestion_health(spark, tables_dir):
    """Per source and day: loads, rows inserted, errors, and the share of landed input refused."""
    t = _tables(spark, tables_dir)
    return monitoring.ingestion_health(t.ingestion_log, t.landed_bars, t.landed_fx, t.instruments)


def delivery_lags(spark, tables_dir):
    """How many days after its trading day a bar first lands and stops changing."""
    return monitoring.delivery_lags(_normalized(_tables(spark, tables_dir)))


# -- analysis ----------------------------------------------------------------------
def drawdown_history(spark, tables_dir):
    """Every fall of a ticker from its highest close: how deep, how long, and when it recovered."""
    return analysis.drawdown_history(_daily(_tables(spark, tables_dir)))


def ranking_backtest(spark, tables_dir):
    """USD return in the following month per decile of the 30-day return ranking."""
    t = _tables(spark, tables_dir)
    daily = _daily(t)
    closes = marts.usd_close_all_currencies(daily, t.instruments, _staged_rates(t))
    return analysis.ranking_backtest(daily, closes, correlation.benchmark_tickers(t.watchlist))


def restatement_impact(spark, tables_dir):
    """Daily prices and returns that change once late vendor corrections count."""
    t = _tables(spark, tables_dir)
    stored = t.price_history
    inserted = merge.price_inserts(landed.first_bars(t.landed_bars, t.instruments), stored, config.DEFAULT_NOW)
    restated = history.restate_price_history(stored, _normalized(t)).withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    before, after = (
        marts.mart_daily_performance(staging.stg_price_history(prices)) for prices in (stored.unionByName(inserted), restated)
    )
    return analysis.restatement_impact(before, after)


def volatility_forecast(spark, tables_dir):
    """Each ticker's volatility 30 rows ahead, and how the same forecast did 30 rows ago."""
    return analysis.volatility_forecast(_daily(_tables(spark, tables_dir)))


# -- layer scans and the audit log ----------------------------------------------------
def scan_layer_table(spark, tables_dir):
    """The raw price table as a layer scan: stored snapshot plus appended loads."""
    return _warehouse(spark, tables_dir).raw("price_history")


def append_ingestion_log(spark, tables_dir):
    """Run the daily load and read back the audit rows it appended."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    loads.audited_load(wh, t.landed_bars, t.landed_fx, t.instruments, config.DEFAULT_LOAD_AS_OF, config.DEFAULT_NOW)
    return wh.appended("ingestion_log")
