-- uses: candles
WITH c AS (
    SELECT *, CASE WHEN hour(window_start) BETWEEN 0 AND 7 THEN 'Asia' WHEN hour(window_start) BETWEEN 8 AND 15 THEN 'Europe' ELSE 'Americas' END AS market_session, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h FROM candles
    WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-24'
)
SELECT symbol, 'hour' AS level, market_session, ts_1h, sum(notional_usd) AS volume_quote, CAST(sum(trade_count) AS BIGINT) AS trades,
       (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) AS taker_imbalance
FROM c GROUP BY symbol, market_session, ts_1h
UNION ALL
SELECT symbol, 'session', market_session, NULL, sum(notional_usd), CAST(sum(trade_count) AS BIGINT), (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0)
FROM c GROUP BY symbol, market_session
UNION ALL
SELECT symbol, 'total', NULL, NULL, sum(notional_usd), CAST(sum(trade_count) AS BIGINT), (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0)
FROM c GROUP BY symbol
