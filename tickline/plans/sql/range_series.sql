-- uses: candles
SELECT symbol, time_bucket(INTERVAL '4 hours', window_start, TIMESTAMP '1970-01-01') AS ts_4h,
       (max(high_price) - min(low_price)) / nullif(min(low_price), 0) * 100 AS range_pct,
       max(high_price) - min(low_price) AS range_abs
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-24'
GROUP BY ALL
