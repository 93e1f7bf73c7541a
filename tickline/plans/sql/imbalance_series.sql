-- uses: candles
SELECT symbol, time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') AS ts_15m,
       (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) AS taker_imbalance
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-30'
GROUP BY ALL
