WITH f AS (
    SELECT *, (epoch_us(ds) - epoch_us(TIMESTAMP '2025-03-30 00:00:00')) // 60000000 AS ahead
    FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) x
    WHERE y_forecast IS NOT NULL AND y_forecast > 0
)
SELECT symbol,
       CASE WHEN ahead < 60 THEN '0-1h' WHEN ahead < 240 THEN '1-4h' WHEN ahead < 720 THEN '4-12h' ELSE '12-24h' END AS lead_bucket,
       avg(y_forecast) AS forecast_price,
       avg((y_upper - y_lower) / nullif(y_forecast, 0)) * 100 AS interval_width_pct,
       CAST(count(*) AS BIGINT) AS points
FROM f GROUP BY ALL
