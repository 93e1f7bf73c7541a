-- uses: candles
SELECT symbol, time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') AS ts_15m,
       sum(buy_volume) AS buy_volume,
       sum(sell_volume) AS sell_volume,
       sum(buy_volume) - sum(sell_volume) AS net_flow
FROM candles
WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 00:00:00'
GROUP BY ALL
