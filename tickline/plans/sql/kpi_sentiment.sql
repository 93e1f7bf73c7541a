-- uses: candles
SELECT symbol,
       (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) AS taker_imbalance
FROM candles
WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 23:00:00'
GROUP BY symbol
