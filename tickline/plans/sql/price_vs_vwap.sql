-- uses: candles
SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
       last(close_price ORDER BY window_start) AS close,
       (sum(notional_usd)) / nullif(sum(volume), 0) AS vwap,
       (last(close_price ORDER BY window_start) - (sum(notional_usd)) / nullif(sum(volume), 0)) / nullif((sum(notional_usd)) / nullif(sum(volume), 0), 0) * 100 AS vwap_distance_pct
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-28'
GROUP BY ALL
