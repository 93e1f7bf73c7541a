-- uses: candles
SELECT symbol, CASE WHEN hour(window_start) BETWEEN 0 AND 7 THEN 'Asia' WHEN hour(window_start) BETWEEN 8 AND 15 THEN 'Europe' ELSE 'Americas' END AS market_session,
       (sum(buy_volume) - sum(sell_volume)) / nullif(sum(volume), 0) AS taker_imbalance, sum(notional_usd) AS volume_quote, CAST(sum(block_trade_count) AS BIGINT) AS block_trades
FROM candles
WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-24'
GROUP BY ALL
ORDER BY symbol NULLS FIRST, volume_quote DESC
