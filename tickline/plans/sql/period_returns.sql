-- uses: candles
SELECT symbol, time_bucket(INTERVAL '4 hours', window_start, TIMESTAMP '1970-01-01') AS ts_4h,
       (last(close_price ORDER BY window_start) - first(open_price ORDER BY window_start)) / nullif(first(open_price ORDER BY window_start), 0) * 100 AS return_pct
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-24'
GROUP BY ALL
