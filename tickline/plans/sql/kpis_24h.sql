-- uses: candles
SELECT symbol,
       last(close_price ORDER BY window_start) AS last_price,
       (last(close_price ORDER BY window_start) - first(open_price ORDER BY window_start)) / nullif(first(open_price ORDER BY window_start), 0) * 100 AS change_24h_pct,
       sum(notional_usd) AS volume_24h_quote,
       (sum(buy_volume)) / nullif(sum(volume), 0) * 100 AS buy_pressure_pct,
       (sum(sell_volume)) / nullif(sum(volume), 0) * 100 AS sell_pressure_pct,
       CAST(sum(trade_count) AS BIGINT) AS trades_24h
FROM candles
WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '5 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 00:00:00'
GROUP BY symbol
