-- uses: candles
WITH i AS (
    SELECT symbol,
           CAST(window_start AS DATE) AS d,
           (last(close_price ORDER BY window_start) - first(open_price ORDER BY window_start)) / nullif(first(open_price ORDER BY window_start), 0) * 100 AS return_pct,
           sum(notional_usd) AS volume_quote
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT symbol, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday, ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dayofweek(d) + 1] AS weekday_name, avg(return_pct) AS mean_return_pct, sum(volume_quote) AS total_volume_quote
FROM i
GROUP BY symbol, weekday, weekday_name
ORDER BY symbol NULLS FIRST, weekday
