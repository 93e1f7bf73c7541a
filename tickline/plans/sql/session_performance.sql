-- uses: candles
WITH i AS (
    SELECT symbol,
           CAST(window_start AS DATE) AS d,
           CASE WHEN hour(window_start) BETWEEN 0 AND 7 THEN 'Asia' WHEN hour(window_start) BETWEEN 8 AND 15 THEN 'Europe' ELSE 'Americas' END AS market_session,
           (last(close_price ORDER BY window_start) - first(open_price ORDER BY window_start)) / nullif(first(open_price ORDER BY window_start), 0) * 100 AS return_pct,
           sum(notional_usd) AS volume_quote
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-01'
    GROUP BY ALL
)
SELECT symbol, market_session, avg(return_pct) AS mean_return_pct, sum(volume_quote) AS total_volume_quote, CAST(count(*) AS BIGINT) AS periods
FROM i
GROUP BY symbol, market_session
