-- uses: candles
SELECT symbol, CAST(window_start AS DATE) AS date, sum(notional_usd) AS volume_quote,
       sum(notional_usd) FILTER (WHERE hour(window_start) BETWEEN 0 AND 7) AS asia_volume_quote,
       sum(notional_usd) FILTER (WHERE hour(window_start) BETWEEN 8 AND 15) AS europe_volume_quote,
       sum(notional_usd) FILTER (WHERE hour(window_start) BETWEEN 16 AND 23) AS americas_volume_quote
FROM candles
WHERE volume > 0 AND trade_count > 0
GROUP BY ALL
