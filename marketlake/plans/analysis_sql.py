"""Reference SQL (DuckDB) for drawdowns, the ranking's backtest and restatements."""

from .history_sql import RESTATED
from .marts_sql import DAILY, PERIOD_RETURNS_HISTORY, USD_CLOSE_ALL_CURRENCIES, daily

# Peaks are looked up row by row: the last earlier row with the highest close.
DRAWDOWN_HISTORY = f"""WITH {DAILY.strip()},
closes AS (
    SELECT ticker, price_date, close_price, row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS n
    FROM mart_daily_performance WHERE close_price > 0 AND isfinite(close_price)
),
highs AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM closes
),
under AS (SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS run FROM highs WHERE close_price < high),
runs AS (
    SELECT ticker, min(n) - 1 AS peak, max(n) + 1 AS recovery, count(*) AS rows_under, min(close_price) AS trough_close,
           min(struct_pack(c := close_price, d := price_date)).d AS trough_date
    FROM under GROUP BY ticker, run
)
SELECT r.ticker, p.price_date AS peak_date, p.close_price AS peak_close, trough_date, trough_close, b.price_date AS recovery_date,
       rows_under, (trough_close - p.close_price) / p.close_price * 100 AS depth_pct
FROM runs r JOIN closes p ON p.ticker = r.ticker AND p.n = r.peak LEFT JOIN closes b ON b.ticker = r.ticker AND b.n = r.recovery
"""

RANKING_BACKTEST = f"""WITH past AS ({PERIOD_RETURNS_HISTORY}), usd AS ({USD_CLOSE_ALL_CURRENCIES}),
ends AS (
    SELECT ticker, date_trunc('month', price_date)::DATE AS month, close_usd, return_30d_pct AS r
    FROM usd JOIN past USING (ticker, price_date)
    QUALIFY price_date = max(price_date) OVER (PARTITION BY ticker, date_trunc('month', price_date))
),
followed AS (
    SELECT e.*, CASE WHEN isfinite(e.close_usd) AND isfinite(f.close_usd) AND e.close_usd > 0
                     THEN (f.close_usd - e.close_usd) / e.close_usd * 100 END AS next
    FROM ends e LEFT JOIN ends f ON f.ticker = e.ticker AND f.month = e.month + INTERVAL 1 MONTH
),
ranked AS (
    SELECT *, 1 + (10 * (rank() OVER (PARTITION BY month ORDER BY r DESC) - 1)) // count(*) OVER (PARTITION BY month) AS decile
    FROM followed WHERE isfinite(r)
),
benchmark AS (SELECT month, next FROM followed WHERE ticker IN (SELECT ticker FROM watchlist WHERE list_name = 'core' AND role = 'benchmark'))
SELECT month, decile, count(*) AS members, count(ranked.next) AS followed, avg(r) AS mean_return_30d, avg(ranked.next) AS mean_next_return,
       max(benchmark.next) AS benchmark_next_return
FROM ranked LEFT JOIN benchmark USING (month) GROUP BY month, decile
"""

_COLUMNS = "ticker, ticker_name, date, open, high, low, close, volume"
RESTATEMENT_IMPACT = f"""WITH {RESTATED.strip()},
stored_and_merged AS (SELECT {_COLUMNS}, ingested_at FROM price_history UNION ALL SELECT {_COLUMNS}, ingested_at FROM merged),
restated AS (
    SELECT {_COLUMNS}, NULL::TIMESTAMP AS ingested_at FROM latest_landed
    UNION ALL
    SELECT {_COLUMNS}, NULL FROM latest_stored s
    WHERE NOT EXISTS (SELECT 1 FROM latest_landed l WHERE l.ticker = s.ticker AND l.date = s.date)
),
b AS (WITH {daily("stored_and_merged").strip()} SELECT * FROM mart_daily_performance),
a AS (WITH {daily("restated").strip()} SELECT * FROM mart_daily_performance)
SELECT coalesce(b.ticker, a.ticker) AS ticker, coalesce(b.price_date, a.price_date) AS price_date,
       CASE WHEN b.ticker IS NULL THEN 'added' WHEN a.ticker IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.close_price AS close_before, a.close_price AS close_after, b.daily_return_pct AS return_before, a.daily_return_pct AS return_after,
       b.rolling_30d_volatility AS volatility_before, a.rolling_30d_volatility AS volatility_after
FROM b FULL JOIN a ON b.ticker = a.ticker AND b.price_date = a.price_date
WHERE b.ticker IS NULL OR a.ticker IS NULL OR b.close_price IS DISTINCT FROM a.close_price OR b.daily_return_pct IS DISTINCT FROM a.daily_return_pct
"""

REFERENCE_SQL = {
    "drawdown_history": DRAWDOWN_HISTORY,
    "ranking_backtest": RANKING_BACKTEST,
    "restatement_impact": RESTATEMENT_IMPACT,
}
