-- uses: silver
SELECT symbol, time_bucket(INTERVAL '1 hour', ingested_ts, TIMESTAMP '1970-01-01') AS window_start,
       CAST(count(*) AS BIGINT) AS trades,
       quantile_cont(ingested_at_ms - trade_time_ms, 0.95) AS p95_lag_ms,
       max(ingested_at_ms - trade_time_ms) AS max_lag_ms
FROM silver GROUP BY ALL
HAVING quantile_cont(ingested_at_ms - trade_time_ms, 0.95) > 5000
