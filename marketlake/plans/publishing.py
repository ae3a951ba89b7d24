"""The dashboard's reports, all computed from one published build.

A report that rebuilt the marts for itself could show other prices than the one
beside it. Here the layers are built once and every report reads that build, so
a load or another build in between changes none of them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.labels import with_report_labels
from ..sources.warehouse import Warehouse
from . import reports

# Each takes (models by name, watchlist, run date or None for the latest one).
REPORTS = {
    "market_overview": lambda m, watchlist, day: reports.market_overview(m["mart_executive_summary"]),
    "indexed_performance": lambda m, watchlist, day: reports.indexed_performance(m["mart_daily_performance"], watchlist, as_of=day),
    "fx_trend": lambda m, watchlist, day: reports.fx_trend(m["stg_exchange_rates"], as_of=day),
    "volatility_ranking": lambda m, watchlist, day: reports.volatility_ranking(m["mart_executive_summary"]),
    "benchmark_correlation": lambda m, watchlist, day: reports.benchmark_correlation(m["mart_daily_performance"], watchlist, as_of=day),
    "return_ranking": lambda m, watchlist, day: reports.return_ranking(m["mart_executive_summary"]),
}


def _measures(name: str, report: DataFrame, written: DataFrame) -> DataFrame:
    """One row per row and number of a written report, under the report's headers."""
    header = {f.name: f.metadata["label"] for f in report.schema.fields}
    column = lambda *names: next((F.col(f"`{header[x]}`") for x in names if x in header), F.lit(None))
    numbers = [header[f.name] for f in report.schema.fields if isinstance(f.dataType, DoubleType)]
    return written.select(
        F.lit(name).alias("report"),
        column("asset", "currency").alias("asset"),
        column("ticker").cast("string").alias("ticker"),
        column("price_date", "rate_date", "as_of").cast("date").alias("date"),
        F.inline(F.array(*[F.struct(F.lit(x).alias("measure"), F.col(f"`{x}`").alias("value")) for x in numbers])),
    )


def publish_reports(wh: Warehouse, models: dict, watchlist: DataFrame, as_of=None) -> DataFrame:
    """Writes every report of ``models`` as a mart table and returns their numbers.

    ``models`` are those of one layer build. A report's table ``report_<name>``
    has its headers as column names, and its rows are in order from file to file.
    The result has a row (report, asset, ticker, date, measure, value) for each
    number in them.
    """
    parts = []
    for name, make in REPORTS.items():
        report = make(models, watchlist, as_of)
        parts.append(_measures(name, report, wh.write_mart(f"report_{name}", with_report_labels(report))))
    return reduce(DataFrame.unionByName, parts)
