-- uses: candles
SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
       sum(volume) AS volume_base,
       sum(notional_usd) AS volume_quote,
       CAST(sum(trade_count) AS BIGINT) AS trades,
       sum(buy_volume) AS buy_volume,
       sum(sell_volume) AS sell_volume,
       (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) AS taker_imbalance,
       (sum(buy_volume)) / nullif(sum(volume), 0) * 100 AS buy_pressure_pct,
       (sum(sell_volume)) / nullif(sum(volume), 0) * 100 AS sell_pressure_pct,
       CAST(sum(block_trade_count) AS BIGINT) AS block_trades,
       (sum(block_trade_count)) / nullif(sum(trade_count), 0) * 100 AS block_share_pct,
       (sum(volume)) / nullif(sum(trade_count), 0) AS avg_trade_size,
       CAST(sum(trade_count) AS DOUBLE) / 60.0 AS trades_per_minute,
       sum(volume) * sum(trade_count) / 1000000.0 AS liquidity_score
FROM candles
WHERE volume > 0 AND trade_count > 0
GROUP BY ALL
