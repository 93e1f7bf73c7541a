WITH g AS (
    SELECT symbol, first(y_forecast ORDER BY ds) AS forecast_first, last(y_forecast ORDER BY ds) AS forecast_last
    FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) f WHERE y_forecast IS NOT NULL AND y_forecast > 0 GROUP BY symbol
)
SELECT symbol, (forecast_last - forecast_first) / nullif(forecast_first, 0) * 100 AS change_pct,
       forecast_first, forecast_last,
       CASE WHEN (forecast_last - forecast_first) / nullif(forecast_first, 0) > 0 THEN 'Up'
            WHEN (forecast_last - forecast_first) / nullif(forecast_first, 0) < 0 THEN 'Down'
            ELSE 'Sideways' END AS direction
FROM g
