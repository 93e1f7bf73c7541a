-- uses: candles
SELECT symbol,
       CAST(sum(block_trade_count) AS BIGINT) AS blocks_24h
FROM candles
WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 00:00:00'
GROUP BY symbol
