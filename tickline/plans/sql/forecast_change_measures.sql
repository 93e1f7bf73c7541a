WITH f AS (SELECT * FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) x WHERE y_forecast IS NOT NULL AND y_forecast > 0),
g AS (
    SELECT symbol, avg(y_forecast) AS y, first(y_forecast ORDER BY ds) AS y0, last(y_forecast ORDER BY ds) AS y1,
           avg(y_lower) AS lo, avg(y_upper) AS hi, stddev_samp(y_forecast) AS sd, count(*) AS n,
           (epoch_us(max(ds)) - epoch_us(min(ds))) / 1e6 AS span_s
    FROM f GROUP BY symbol
)
SELECT symbol, (y1 - y0) / nullif(y0, 0) * 100 AS change_pct, y1 - y0 AS change_abs,
       CASE WHEN y1 > y0 THEN 'Up' WHEN y1 < y0 THEN 'Down' ELSE 'Flat' END AS trend,
       sd AS forecast_stddev, (hi - y) / nullif(y, 0) * 100 AS upside_pct, (y - lo) / nullif(y, 0) * 100 AS downside_pct,
       (hi - y) / nullif(y - lo, 0) AS risk_asymmetry, CAST(n AS BIGINT) AS points,
       span_s / 60.0 AS span_minutes, span_s / 3600.0 AS span_hours
FROM g
