-- uses: candles
SELECT symbol, time_bucket(INTERVAL '4 hours', window_start, TIMESTAMP '1970-01-01') AS ts_4h,
       first(open_price ORDER BY window_start) AS open,
       max(high_price) AS high,
       min(low_price) AS low,
       last(close_price ORDER BY window_start) AS close
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-24'
GROUP BY ALL
