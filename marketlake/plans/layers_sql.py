"""Reference SQL (DuckDB) for the layer scan and the nightly run's checks."""

from ..operators.merge_sql import PRICE_MERGE, RATE_MERGE
from ..operators.quality_sql import MODEL_REPORT
from .marts_sql import STAGED_RATES, daily, summary_cte

AS_OF = "DATE '2024-12-31'"

# The daily load: bars dated within 7 days of the run date, and the payloads
# fetched on it, merged insert-only into the stored tables.
DAILY_LOAD = (
    PRICE_MERGE.replace(
        "WHERE ticker IS NOT NULL AND length(ticker) <= 20",
        f"WHERE date BETWEEN {AS_OF} - 7 AND {AS_OF} AND ticker IS NOT NULL AND length(ticker) <= 20",
    )
    + ","
    + RATE_MERGE.replace("    FROM landed_fx\n", f"    FROM landed_fx WHERE fetch_date = {AS_OF}\n")
    + """,
raw_after AS (SELECT * FROM price_history UNION ALL SELECT * FROM merged),
rates_after AS (SELECT * FROM exchange_rates UNION ALL SELECT * FROM rate_merged),"""
)

NIGHTLY = (
    DAILY_LOAD
    + daily("raw_after")
    + summary_cte()
    + ","
    + STAGED_RATES.replace("FROM exchange_rates", "FROM rates_after")
)

REFERENCE_SQL = {
    "scan_layer_table": "SELECT * FROM price_history\n",
    "nightly_run": (
        f"WITH {NIGHTLY.strip()}\n"
        f"SELECT model, \"check\", columns, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (\n{MODEL_REPORT}\n)\n"
    ),
}
