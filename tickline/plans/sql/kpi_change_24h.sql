-- uses: candles
WITH b AS (
    SELECT symbol, time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') AS ts_15m, first(open_price ORDER BY window_start) AS bucket_open, last(close_price ORDER BY window_start) AS bucket_close
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 00:00:00'
    GROUP BY ALL
)
SELECT symbol,
       (last(bucket_close ORDER BY ts_15m) - first(bucket_open ORDER BY ts_15m))
         / nullif(first(bucket_open ORDER BY ts_15m), 0) * 100 AS change_24h_pct
FROM b GROUP BY symbol
