-- uses: candles
WITH i AS (
    SELECT symbol,
           CAST(window_start AS DATE) AS d,
           CASE WHEN hour(window_start) BETWEEN 0 AND 7 THEN 'Asia' WHEN hour(window_start) BETWEEN 8 AND 15 THEN 'Europe' ELSE 'Americas' END AS market_session,
           (max(high_price) - min(low_price)) / nullif(min(low_price), 0) * 100 AS range_pct,
           sum(notional_usd) AS volume_quote
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-01'
    GROUP BY ALL
)
SELECT symbol, market_session, avg(range_pct) AS mean_range_pct, max(range_pct) AS max_range_pct, min(range_pct) AS min_range_pct, sum(volume_quote) AS total_volume_quote
FROM i
GROUP BY symbol, market_session
ORDER BY symbol NULLS FIRST, mean_range_pct DESC
