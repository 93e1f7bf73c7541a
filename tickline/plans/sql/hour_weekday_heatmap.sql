-- uses: candles
WITH i AS (
    SELECT symbol,
           time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
           sum(notional_usd) AS volume_quote,
           (max(high_price) - min(low_price)) / nullif(min(low_price), 0) * 100 AS range_pct
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-01'
    GROUP BY ALL
)
SELECT symbol, CAST(hour(ts_1h) AS INTEGER) AS hour_of_day, CAST(dayofweek(ts_1h) + 1 AS INTEGER) AS weekday, sum(volume_quote) AS total_volume_quote, avg(range_pct) AS mean_range_pct
FROM i
GROUP BY symbol, hour_of_day, weekday
