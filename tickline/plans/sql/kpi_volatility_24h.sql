-- uses: candles
WITH b AS (
    SELECT symbol, time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') AS ts_15m, (max(high_price) - min(low_price)) / nullif(min(low_price), 0) * 100 AS range_pct
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 00:00:00'
    GROUP BY ALL
)
SELECT symbol, avg(range_pct) AS mean_range_pct, CAST(count(*) AS BIGINT) AS buckets FROM b GROUP BY symbol
