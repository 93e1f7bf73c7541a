WITH f AS (
    SELECT *, (epoch_us((SELECT max(ds) FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) a)) - epoch_us(ds)) // 60000000 AS m
    FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) b
    WHERE y_forecast IS NOT NULL AND y_forecast > 0
), fb AS (SELECT *, CASE WHEN m >= 1380 THEN '0-1h' WHEN m >= 1200 THEN '1-4h' WHEN m >= 720 THEN '4-12h' ELSE '12-24h' END AS horizon_bucket FROM f)
SELECT symbol, horizon_bucket,
       avg(y_forecast) AS forecast_price,
       first(y_forecast ORDER BY ds) AS forecast_first,
       last(y_forecast ORDER BY ds) AS forecast_last,
       min(y_forecast) AS forecast_min, max(y_forecast) AS forecast_max,
       avg(y_lower) AS lower_bound, avg(y_upper) AS upper_bound,
       avg(y_upper - y_lower) AS interval_width,
       avg((y_upper - y_lower) / nullif(y_forecast, 0)) * 100 AS interval_width_pct,
       100 - avg((y_upper - y_lower) / nullif(y_forecast, 0)) * 100 AS confidence_score
FROM fb GROUP BY symbol, horizon_bucket
