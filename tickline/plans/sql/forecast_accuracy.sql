-- uses: candles
WITH pairs AS (
    SELECT f.symbol, f.ds, c.close_price, f.y_forecast, f.y_lower, f.y_upper
    FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) f JOIN candles c ON f.symbol = c.symbol AND f.ds = c.window_start
    WHERE f.y_forecast IS NOT NULL AND f.y_forecast > 0
)
SELECT symbol, CAST(count(*) AS BIGINT) AS points, avg(abs(close_price - y_forecast)) AS mae,
       sqrt(avg((close_price - y_forecast) * (close_price - y_forecast))) AS rmse,
       avg(abs(close_price - y_forecast) / nullif(close_price, 0)) * 100 AS mape_pct,
       CAST(count(*) FILTER (WHERE y_lower IS NOT NULL AND y_upper IS NOT NULL) AS BIGINT) AS covered_points,
       CAST(count(*) FILTER (WHERE y_lower IS NOT NULL AND y_upper IS NOT NULL AND y_lower <= close_price AND close_price <= y_upper) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE y_lower IS NOT NULL AND y_upper IS NOT NULL), 0) * 100 AS coverage_pct
FROM pairs GROUP BY symbol
