-- uses: candles
SELECT symbol, time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') AS ts_15m,
       (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) AS taker_imbalance,
       sum(volume) AS volume_base,
       CASE WHEN (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) > 0.5 THEN 'Buy' ELSE 'Sell' END AS pressure
FROM candles
WHERE volume > 0 AND trade_count > 0
GROUP BY ALL
HAVING (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) > 0.5 OR (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) < -0.5
