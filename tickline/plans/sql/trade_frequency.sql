-- uses: candles
SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
       CAST(sum(trade_count) AS DOUBLE) / 60.0 AS trades_per_minute,
       CAST(sum(trade_count) AS BIGINT) AS trades
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-28'
GROUP BY ALL
