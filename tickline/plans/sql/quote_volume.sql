-- uses: candles
SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
       sum(notional_usd) AS volume_quote
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-24'
GROUP BY ALL
