-- uses: candles
SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
       max(high_price) AS high,
       min(low_price) AS low,
       (sum(notional_usd)) / nullif(sum(volume), 0) AS vwap
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-28'
GROUP BY ALL
