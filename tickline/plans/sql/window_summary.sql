-- uses: candles
SELECT symbol,
       first(open_price ORDER BY window_start) AS open,
       last(close_price ORDER BY window_start) AS close,
       (last(close_price ORDER BY window_start) - first(open_price ORDER BY window_start)) / nullif(first(open_price ORDER BY window_start), 0) * 100 AS return_pct,
       sum(volume) AS volume_base,
       CASE WHEN last(close_price ORDER BY window_start) > first(open_price ORDER BY window_start) THEN 'Bullish' WHEN last(close_price ORDER BY window_start) < first(open_price ORDER BY window_start) THEN 'Bearish' ELSE 'Doji' END AS candle_type
FROM candles
WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 23:00:00'
GROUP BY symbol
