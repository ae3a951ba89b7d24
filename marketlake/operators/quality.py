"""Data-quality checks: each returns its violations and passes when empty.

The report evaluates many checks per model with one aggregate per model:
rows are grouped by the model's key once, the NULL counts ride along in the
same pass, and a second tiny aggregate turns the groups into failure counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, repeats included, all columns kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """(value, count) for each non-NULL value of ``column`` seen more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def check_unique_combination(df: DataFrame, columns) -> DataFrame:
    """Key combinations seen more than once, with their count; NULLs group together."""
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    )


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, unique, unique_combination or max_length."""

    kind: str
    columns: tuple
    limit: int | None = None

    @property
    def label(self) -> str:
        return ",".join(self.columns)


def _evaluate_model(df: DataFrame, checks, key_columns) -> DataFrame:
    """Failure counts of ``checks`` on one model as (check, columns, failures) rows.

    Grouping on ``key_columns`` (the widest key checked) carries NULL counts
    and length violations along, so the model is read and shuffled once.
    """
    per_check = []
    group_aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(checks):
        if c.kind == "not_null":
            group_aggs.append(F.count_if(F.col(c.columns[0]).isNull()).alias(f"_c{i}"))
        elif c.kind == "max_length":
            group_aggs.append(F.count_if(F.length(c.columns[0]) > c.limit).alias(f"_c{i}"))
    grouped = df.groupBy(*key_columns).agg(*group_aggs)
    totals = []
    for i, c in enumerate(checks):
        if c.kind in ("not_null", "max_length"):
            totals.append(F.sum(f"_c{i}").alias(f"_f{i}"))
        elif c.kind == "unique_combination":
            if tuple(c.columns) != tuple(key_columns):
                raise ValueError("one key per model: unique checks must use the grouping key")
            totals.append(F.count_if(F.col("_n") > 1).alias(f"_f{i}"))
        elif c.kind == "unique":
            if tuple(c.columns) != tuple(key_columns):
                raise ValueError("one key per model: unique checks must use the grouping key")
            totals.append(F.count_if((F.col("_n") > 1) & F.col(c.columns[0]).isNotNull()).alias(f"_f{i}"))
        else:
            raise ValueError(f"unknown check kind {c.kind}")
        per_check.append(F.struct(F.lit(c.kind).alias("check"), F.lit(c.label).alias("columns"), F.col(f"_f{i}").alias("failures")))
    return grouped.agg(*totals).select(F.explode(F.array(*per_check)).alias("_r")).select(
        "_r.check", "_r.columns", F.coalesce(F.col("_r.failures"), F.lit(0)).cast("long").alias("failures")
    )


def run_checks(models: dict, declared: dict, name_column: str = "model") -> DataFrame:
    """Evaluate declared checks on named models.

    ``models`` maps a name to its DataFrame; ``declared`` maps the same name
    to (key_columns, [Check, ...]). Returns one row per check in declared
    order: name, check, columns, failures, passed.
    """
    parts = []
    for name, (key_columns, checks) in declared.items():
        rows = _evaluate_model(models[name], checks, key_columns)
        parts.append(rows.withColumn(name_column, F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        name_column,
        "check",
        "columns",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


# The checks declared on the built models: NOT NULL columns and keys.
MODEL_CHECKS = {
    "stg_price_history": (
        ("ticker", "price_date"),
        [
            Check("not_null", ("ticker",)),
            Check("not_null", ("price_date",)),
            Check("not_null", ("close_price",)),
            Check("not_null", ("ticker_name",)),
            Check("unique_combination", ("ticker", "price_date")),
        ],
    ),
    "stg_exchange_rates": (
        ("base_currency", "quote_currency", "rate_date"),
        [
            Check("not_null", ("base_currency",)),
            Check("not_null", ("quote_currency",)),
            Check("not_null", ("rate",)),
            Check("not_null", ("rate_date",)),
            Check("unique_combination", ("base_currency", "quote_currency", "rate_date")),
        ],
    ),
    "mart_daily_performance": (
        ("ticker", "price_date"),
        [
            Check("not_null", ("ticker",)),
            Check("not_null", ("price_date",)),
            Check("not_null", ("close_price",)),
            Check("unique_combination", ("ticker", "price_date")),
        ],
    ),
    "mart_executive_summary": (
        ("ticker",),
        [
            Check("not_null", ("ticker",)),
            Check("not_null", ("ticker_name",)),
            Check("not_null", ("latest_close",)),
            Check("not_null", ("latest_price_date",)),
            Check("unique", ("ticker",)),
        ],
    ),
}

# The checks declared on the stored raw tables: keys, NOT NULL and lengths.
RAW_CHECKS = {
    "price_history": (
        ("ticker", "date"),
        [
            Check("not_null", ("ticker",)),
            Check("not_null", ("date",)),
            Check("unique_combination", ("ticker", "date")),
            Check("max_length", ("ticker",), 20),
            Check("max_length", ("ticker_name",), 100),
        ],
    ),
    "exchange_rates": (
        ("base_currency", "quote_currency", "rate_date"),
        [
            Check("not_null", ("base_currency",)),
            Check("not_null", ("quote_currency",)),
            Check("not_null", ("rate",)),
            Check("not_null", ("rate_date",)),
            Check("unique_combination", ("base_currency", "quote_currency", "rate_date")),
            Check("max_length", ("base_currency",), 10),
            Check("max_length", ("quote_currency",), 10),
        ],
    ),
}


def quality_report(models: dict) -> DataFrame:
    """The checks declared on the built models, one row each."""
    return run_checks(models, MODEL_CHECKS, "model")


def raw_quality_report(raw_tables: dict) -> DataFrame:
    """The checks declared on the stored raw tables, one row each."""
    return run_checks(raw_tables, RAW_CHECKS, "table")


def failed_checks(report: DataFrame) -> list:
    """Names of the failed checks of a report (a handful of rows at most)."""
    return [tuple(r) for r in report.where(~F.col("passed")).drop("passed", "failures").collect()]
