-- uses: candles
SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
       CAST(sum(block_trade_count) AS BIGINT) AS block_trades,
       CAST(sum(trade_count) AS BIGINT) AS trades,
       sum(notional_usd) AS volume_quote
FROM candles
WHERE volume > 0 AND trade_count > 0
GROUP BY ALL
HAVING CAST(sum(block_trade_count) AS BIGINT) > 3
