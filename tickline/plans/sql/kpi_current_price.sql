-- uses: candles
WITH b AS (
    SELECT symbol, time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') AS ts_15m, last(close_price ORDER BY window_start) AS bucket_close
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 23:00:00'
    GROUP BY ALL
)
SELECT symbol, last(bucket_close ORDER BY ts_15m) AS current_price FROM b GROUP BY symbol
