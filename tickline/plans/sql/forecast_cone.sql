SELECT symbol, time_bucket(INTERVAL '1 hour', ds, TIMESTAMP '1970-01-01') AS ts_1h, avg(y_forecast) AS forecast_price,
       avg(y_lower) AS lower_bound, avg(y_upper) AS upper_bound
FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) f WHERE y_forecast IS NOT NULL AND y_forecast > 0
GROUP BY ALL
