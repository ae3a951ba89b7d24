"""Command line: run the scheduled jobs with ``spark-submit`` or ``python -m``.

    python -m marketlake.cli nightly --tables DIR --warehouse DIR [--as-of 2024-12-31]
    python -m marketlake.cli load    --tables DIR --warehouse DIR [--as-of ...] [--backfill]
    python -m marketlake.cli build   --tables DIR --warehouse DIR
    python -m marketlake.cli publish --tables DIR --warehouse DIR [--as-of ...]
    python -m marketlake.cli compact --tables DIR --warehouse DIR
    python -m marketlake.cli check   --tables DIR --warehouse DIR
    python -m marketlake.cli report  --tables DIR --warehouse DIR --name market_overview [--as-of ...]

``--tables`` holds the stored snapshots and landed deliveries; the warehouse
(on shared storage) receives appended loads, mart tables and the audit log.
``nightly`` and ``check`` exit with status 1 when any data check fails, and
``load`` when a source could not load. ``publish`` is a ``build`` that also writes
every dashboard report; ``compact`` rewrites the raw tables into few files.
``check`` and ``report`` read the marts as ``nightly`` or ``build`` last published them.
"""

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from . import config
from .functions.labels import with_report_labels
from .operators import quality
from .plans import layers, loads
from .plans.publishing import REPORTS, publish_reports
from .sources.tables import TableFolder
from .sources.warehouse import Warehouse

def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketlake")
    p.add_argument("command", choices=["nightly", "load", "build", "publish", "compact", "check", "report"])
    p.add_argument("--tables", required=True, help="folder of stored and landed tables")
    p.add_argument("--warehouse", required=True, help="shared folder for raw loads, marts and logs")
    p.add_argument("--as-of", default=dt.datetime.now(dt.timezone.utc).date().isoformat(), help="run date (YYYY-MM-DD), by default today in UTC")
    p.add_argument("--backfill", action="store_true", help="load 365 days of bars instead of 7")
    p.add_argument("--name", choices=sorted(REPORTS), default="market_overview", help="the report to print")
    p.add_argument("--rows", type=int, default=100, help="rows of the report to print")
    p.add_argument("--database", default=None, help="catalog database for bucketed mart tables")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"marketlake-{args.command}").getOrCreate()
    as_of = dt.date.fromisoformat(args.as_of)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    t = TableFolder(spark, args.tables)
    wh = Warehouse(spark, args.warehouse, seed=args.tables, database=args.database)
    if args.command == "nightly":
        run = layers.nightly_run(wh, t.landed_bars, t.landed_fx, t.instruments, as_of, now)
        run.load_log.show(truncate=False)
        run.report.show(30, truncate=False)
        return 0 if run.passed else 1
    if args.command == "load":
        lookback = config.BACKFILL_LOOKBACK_DAYS if args.backfill else config.DAILY_LOOKBACK_DAYS
        log = loads.audited_load(wh, t.landed_bars, t.landed_fx, t.instruments, as_of, now, lookback)
        log.show(truncate=False)
        return 0 if log.where("status = 'error'").isEmpty() else 1
    if args.command in ("build", "publish"):
        built = layers.materialize_layers(wh, t.instruments, now)
        built.summary.show(truncate=False)
        if args.command == "publish":
            publish_reports(wh, built.models, t.watchlist, as_of).groupBy("report").count().show(truncate=False)
        return 0
    if args.command == "compact":
        for name in ("price_history", "exchange_rates"):
            wh.compact(name).show(1000, truncate=False)
        return 0
    if args.command == "report":
        with_report_labels(REPORTS[args.name](layers.published_models(wh), t.watchlist, as_of)).show(args.rows, truncate=False)
        return 0
    report = quality.quality_report(layers.published_models(wh))
    report.show(30, truncate=False)
    return 1 if quality.failed_checks(report) else 0


if __name__ == "__main__":
    sys.exit(main())
